"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Items and documents are normalized to templates (see `lobbyflow.llm.templates`), and their token
windows are joined on hash. Matches with the same offset between item and document form an alignment.
An alignment counts only if its slot values are consistent: values repeated in the item must be
repeated in the document, and values that differ in the item must differ in the document.

A Bloom filter of the benchmark windows selects candidates during the scan, so texts are not shuffled.
Its size is capped; a very large benchmark only sends more false positives to the exact join.

Boilerplate shared by many items, such as an instruction, would cause a join explosion: one row per item,
matching document and window. It is therefore joined once, and items that differ only in their rare windows
are evaluated together as a *family*. An item is evaluated individually if a document matches one of its rare windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    flatten,
    inline,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lobbyflow.llm.batches import map_texts
from lobbyflow.llm.columns import document_join_key, pack_docs, unpack_docs
from lobbyflow.llm.templates import WINDOWS_TYPE, windows
from lobbyflow.operators.lookup import lookup
from lobbyflow.storage import materialize

_BLOOM_BITS_PER_WINDOW = 1024
_MAX_FILTER_ADDRESS_BITS = 27
# Windows that are mostly slots would match tables and name lists, so they count only in a full-item match.
_MIN_PLAIN_WORDS = 3


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    The document's consistent alignments must cover ``min_coverage`` of the item's tokens, or a single
    one must cover ``min_aligned_tokens``. An alignment is consistent if the number of distinct values on
    each side is at least ``min_consistency`` times the number of distinct (item value, document value) pairs.
    Items shorter than a window must match in full, and items below ``min_item_tokens`` are skipped as too
    short to identify. Windows that are mostly slots count only if one consistent alignment spans the whole
    item. Items consisting entirely of slots have no literal words to match on, so they are matched verbatim.

    A window is common if it occurs in more than ``common_above`` distinct items. This only controls how
    much computation is shared between items and never affects results.
    """

    window_tokens: int = 8
    min_item_tokens: int = 4
    min_coverage: float = 0.7
    min_aligned_tokens: int = 13
    min_consistency: float = 0.9
    common_above: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window_tokens:
            raise ValueError("min_item_tokens must lie between 1 and window_tokens")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing each row's overlap with ``benchmark`` (``item_id``, ``text``).

    * ``contaminated``: whether the row contains any benchmark item
    * ``item_ids``: sorted IDs of the matched items. Items with the same text or template use their smallest ID.
    * ``coverage``: the highest fraction of any matched item found in the row, or 0
    * ``reworded``: whether the contamination was detected only by template matching

    Null and empty texts on either side never match, and an empty benchmark leaves all rows uncontaminated.
    Items with a null ID still count as contamination but are omitted from ``item_ids``.
    Duplicate rows and null IDs are preserved, and empty input gives empty output. Other columns pass
    through unless replaced by an added column of the same name.
    """
    contamination_df = (
        _find_contamination(docs, benchmark, config)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            expr("NOT bool_or(verbatim) AS reworded"),
        )
    )
    return unpack_docs(
        lookup(
            pack_docs(docs, key=document_join_key()), contamination_df, ["key"], "left"
        ),
        contaminated=col("coverage").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        coverage=coalesce("coverage", lit(0.0)),
        reworded=coalesce("reworded", lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the rest unchanged."""
    contaminated_keys = (
        _find_contamination(docs, benchmark, config).select("key").distinct()
    )
    return unpack_docs(
        lookup(
            pack_docs(docs, key=document_join_key()),
            contaminated_keys,
            ["key"],
            "left_anti",
        )
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``coverage`` of each matched item form per document ``key``."""
    benchmark_windows = materialize(_benchmark_windows(benchmark, config))
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    bloom_filter = _build_bloom_filter(
        benchmark_windows, sum(counts_by_length.values())
    )
    candidate_windows = map_texts(
        partial(
            windows,
            lengths={*counts_by_length, config.window_tokens},
            choose=bloom_filter,
        ),
        WINDOWS_TYPE,
    )
    doc_windows = (
        docs.select(
            document_join_key().alias("key"), candidate_windows.alias("windows")
        )
        .select("key", inline("windows"))
        .selectExpr("key", "window", "position AS found_at", "slots AS filled")
    )
    form_counts = benchmark_windows.groupBy("window").agg(
        count_distinct("form").alias("forms")
    )
    common_hashes = materialize(
        form_counts.where(col("forms") > config.common_above).select("window")
    )
    if not common_hashes.isEmpty():
        return _match_by_family(
            materialize(doc_windows), benchmark_windows, common_hashes, config
        )
    group_keys = ["key", "form", "item_id", "verbatim", "tokens"]
    return _filter_contaminated_pairs(
        _compute_alignments(
            _matches(materialize(doc_windows), benchmark_windows), group_keys
        ),
        group_keys,
        config,
    )


def _match_by_family(
    offered: DataFrame,
    wanted: DataFrame,
    common_hashes: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Return the same result as matching each form individually, but join common windows only once.

    Windows are joined in groups called *parts*. A form's rare windows make up one part, keyed by the
    form's hash. Common windows share a part if they occur in the same set of families.
    """
    window_keys = ["window", "position", "length", "slots"]
    common_windows = lookup(wanted, common_hashes, ["window"], "left_semi")
    families = common_windows.groupBy("form", "tokens").agg(
        xxhash64("tokens", sort_array(collect_list(struct(*window_keys)))).alias(
            "family"
        )
    )
    forms = wanted.select("form", "tokens", "item_id", "verbatim").distinct()
    forms = materialize(forms.join(families, ["form", "tokens"], "left"))
    family_windows = materialize(
        common_windows.join(forms, ["form", "tokens"])
        .select("family", "tokens", *window_keys)
        .distinct()
    )
    common_parts = materialize(
        family_windows.groupBy(*window_keys).agg(
            xxhash64(bit_xor("family")).alias("part"), F.min("tokens").alias("shortest")
        )
    )
    family_parts = materialize(
        lookup(family_windows, common_parts, window_keys)
        .select("family", "tokens", "part")
        .distinct()
    )
    rare_parts = lookup(wanted, common_hashes, ["window"], "left_anti").select(
        *window_keys, col("form").alias("part")
    )
    matches = _matches(
        offered, common_parts.unionByName(rare_parts, allowMissingColumns=True)
    )
    part_alignments = materialize(
        _compute_alignments(matches, ["key", "part", "shortest"])
    )
    common_alignments = part_alignments.where("shortest IS NOT NULL")

    form_keys = ["key", *forms.columns]
    rare_alignments = lookup(
        part_alignments.where("shortest IS NULL").withColumn("form", col("part")),
        forms,
        ["form"],
    )
    candidates = materialize(rare_alignments.select(*form_keys).distinct())
    form_alignments = rare_alignments.unionByName(
        lookup(candidates, family_parts, ["family", "tokens"]).join(
            common_alignments, ["key", "part"]
        )
    )
    form_matches = _filter_contaminated_pairs(
        _merge_alignments(form_alignments, form_keys), form_keys, config
    )

    family_keys = ["key", "family", "tokens"]
    family_matches = _filter_contaminated_pairs(
        _merge_alignments(
            lookup(
                _prune_candidates(common_alignments, config), family_parts, ["part"]
            ),
            family_keys,
        ),
        family_keys,
        config,
    )
    # A rare window can increase coverage but also break consistency, so per-form results override family results.
    member_matches = lookup(family_matches, forms, ["family", "tokens"]).join(
        candidates, ["key", "form"], "left_anti"
    )
    return form_matches.unionByName(member_matches).drop("family")


def _prune_candidates(
    common_alignments: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Drop documents whose combined common-window matches cannot reach the thresholds for any matching form."""
    spans = common_alignments.groupBy("key", "shift").agg(
        _collect_array_union("spanned").alias("covered"),
        F.min("shortest").alias("tokens"),
    )
    return common_alignments.join(
        _filter_by_coverage(spans, ["key"], config), "key", "left_semi"
    )


def _matches(offered: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join document windows (``offered``) to benchmark windows (``wanted``) on hash and add slot value ``pairs``."""
    pairs = expr("filter(arrays_zip(slots, filled), pair -> pair.slots > 0)")
    return lookup(offered, wanted, ["window"]).withColumn("pairs", pairs)


def _compute_alignments(matches: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate token positions (``spanned``) and slot value ``pairs`` per item-to-document offset (``shift``).

    ``worded`` and ``worded_pairs`` are the same aggregates, excluding windows that are mostly slots.
    """
    token_positions = expr("sequence(position, position + length - 1)")
    has_enough_words = expr(
        f"length - size(pairs) >= least({_MIN_PLAIN_WORDS}, length)"
    )
    columns = {
        "shift": expr("found_at - position"),
        "spanned": token_positions,
        "worded": when(has_enough_words, token_positions),
        "worded_pairs": when(has_enough_words, col("pairs")),
    }
    return _merge_alignments(matches.withColumns(columns), group_keys)


def _merge_alignments(alignments: DataFrame, group_keys: list[str]) -> DataFrame:
    array_columns = ("spanned", "pairs", "worded", "worded_pairs")
    return alignments.groupBy(*group_keys, "shift").agg(
        *(_collect_array_union(name).alias(name) for name in array_columns)
    )


def _filter_contaminated_pairs(
    alignments: DataFrame, group_keys: list[str], config: ContaminationConfig
) -> DataFrame:
    """Return the groups whose consistent alignments meet either coverage threshold."""
    is_full_match = (size("spanned") == col("tokens")) & _is_consistent("pairs", config)
    is_partial_match = (size("worded") > 0) & _is_consistent("worded_pairs", config)
    covered = when(is_full_match, col("spanned")).otherwise(col("worded"))
    return _filter_by_coverage(
        alignments.where(is_full_match | is_partial_match).withColumn(
            "covered", covered
        ),
        group_keys,
        config,
    )


def _is_consistent(pairs: str, config: ContaminationConfig) -> Column:
    min_distinct_count = least(
        *(size(array_distinct(f"{pairs}.{side}")) for side in ("slots", "filled"))
    )
    return min_distinct_count >= config.min_consistency * size(pairs)


def _filter_by_coverage(
    alignments: DataFrame, group_keys: list[str], config: ContaminationConfig
) -> DataFrame:
    return (
        alignments.groupBy(*group_keys)
        .agg(
            (size(_collect_array_union("covered")) / F.min("tokens")).alias("coverage"),
            expr("max(size(covered)) AS aligned"),
        )
        .where(
            (col("coverage") >= config.min_coverage)
            | (col("aligned") >= config.min_aligned_tokens)
        )
    )


def _collect_array_union(array_column: str) -> Column:
    return array_distinct(flatten(collect_set(array_column)))


def _benchmark_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return the windows of each distinct ``form``. Items generated from one template are deduplicated to its form."""
    all_windows = map_texts(
        partial(
            windows, lengths=range(config.min_item_tokens, config.window_tokens + 1)
        ),
        WINDOWS_TYPE,
    )
    longest_windows_sql = f"filter(windows, w -> w.verbatim = verbatim AND w.length = least(w.tokens, {config.window_tokens}))"
    return (
        benchmark.select("item_id", all_windows.alias("windows"))
        .withColumn("verbatim", expr("explode(array(true, false))"))
        .groupBy(expr(f"{longest_windows_sql} AS windows"))
        .agg(F.min("item_id").alias("item_id"))
        .where("exists(windows, w -> array_contains(w.slots, 0))")
        .select("item_id", xxhash64("windows").alias("form"), "windows")
        .select("item_id", "form", inline("windows"))
    )


def _build_bloom_filter(wanted: DataFrame, num_windows: int) -> partial[np.ndarray]:
    """Build a Bloom filter (at most 16 MiB) of the ``window`` hashes in ``wanted`` and return its probe function."""
    width = min(
        (max(num_windows, 1) * _BLOOM_BITS_PER_WINDOW).bit_length(),
        _MAX_FILTER_ADDRESS_BITS,
    )
    nonzero_words = (
        wanted.selectExpr(
            f"explode(array(shiftrightunsigned(window, {64 - width}), window & {2**width - 1})) AS bit"
        )
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(2**width // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return partial(_probe_bloom_filter, words=words, width=width)


def _probe_bloom_filter(
    hashes: np.ndarray, words: np.ndarray, width: int
) -> np.ndarray:
    def is_set(bits: np.ndarray) -> np.ndarray:
        return (words.take(bits >> 6) >> (bits & 63)) & 1 > 0

    candidates = np.flatnonzero(is_set((hashes >> (64 - width)).view(np.int64)))
    return candidates[is_set((hashes[candidates] & (2**width - 1)).view(np.int64))]
