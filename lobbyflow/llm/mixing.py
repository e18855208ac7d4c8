"""Resample the sources of a corpus to target weights, using only DataFrame functions.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remainder is a Pareto order sample (Rosén, "On sampling with probability proportional to size", 1997):
a document with inclusion probability p and uniform draw u is ranked by

    (u / (1 - u)) / (p / (1 - p))

and documents are selected in ascending order. The sample size is fixed in words, the same unit as the
targets, so a source deviates from its target by at most half a document regardless of sampling variance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from lobbyflow.llm.columns import pack_docs, unpack_docs, word_count
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import (
    SlicedOrder,
    key_total,
    running_count,
    running_max,
    running_sum,
    scan,
)
from lobbyflow.storage import materialize

_SAMPLE_HASH_BITS = 52
_RANK_BINS = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine how much each source contributes to the mix.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, with the null source last. The total
    budget is ``budget`` times the corpus size, and each source is capped at ``max_copies`` times its
    own size. Any excess is redistributed by weight among the sources with remaining capacity.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(f"not a usable mix: {self}")


def with_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    priority: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``size`` defaults to the word count of ``text``. Inclusion probabilities within a source are
    proportional to ``priority``, which defaults to log(1 + size) so that stubs are sampled less often than
    full documents. A null or negative size or priority is treated as 0. Rows with priority 0 rank last.
    Rows with size 0 get only the guaranteed copies, or none if their whole source has size 0.

    Null is treated as a regular source. The random draw is a hash of id, size and seed, so results are
    deterministic regardless of partitioning, and rows equal in these and in priority are sampled together.
    The texts are read twice, and shuffled only if there are too many sources to broadcast.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns pass
    through unless overwritten by an added column.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    # The prefix preserves the sort order and gives the null source a non-null join key that sorts last.
    source_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    priority_cols = (
        {}
        if priority is None
        else {"priority": greatest(priority.cast("double"), lit(0.0))}
    )
    rows = pack_docs(docs, pool=source_key, size=size, **priority_cols)
    if priority is None:
        rows = rows.withColumn("priority", log1p("size"))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc.doc_id", "size"), 64 - _SAMPLE_HASH_BITS
    )
    rows = rows.withColumn("draw", (sample_hash + 0.5) / 2**_SAMPLE_HASH_BITS)

    doc_stats = materialize(rows.drop("doc"))
    quotas = materialize(_compute_quotas(doc_stats, config))
    sampling_plan = quotas.join(
        _compute_rank_cutoffs(lookup(doc_stats, quotas, ["pool"])), "pool", "left"
    )
    is_sampled = coalesce(
        (col("size") > 0) & (_pareto_rank() <= col("last_rank")), lit(False)
    )
    return unpack_docs(
        lookup(rows, sampling_plan, ["pool"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("certain_copies") + is_sampled.cast("int"),
    )


def mixed(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    priority: Column | None = None,
) -> DataFrame:
    """Return the resampled corpus, with each row repeated unchanged according to `with_copy_counts`."""
    sampling_cols = {"size": word_count() if size is None else size} | (
        {} if priority is None else {"priority": priority}
    )
    rows = pack_docs(docs, doc_id=col("doc_id"), source=col("source"), **sampling_cols)
    copy_counts = with_copy_counts(
        rows, config, **{name: col(name) for name in sampling_cols}
    )
    return unpack_docs(
        copy_counts.select("doc", explode(array_repeat(lit(0), "copies")))
    )


def _compute_quotas(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into ``certain_copies`` of every row and a ``shortfall`` to sample.

    Uses water-filling: sources saturate in order of capacity per unit of weight. ``level`` is the words per unit
    of weight left for a source and its successors if all earlier ones saturate. It peaks at the first unsaturated one.
    """
    # Sum as decimals so that row order cannot affect floating-point rounding and change a rank.
    mass = expr("double(sum(cast(priority * size AS DECIMAL(28, 9)))) AS mass")
    sources = doc_stats.groupBy("pool").agg(expr("sum(size) AS source_size"), mass)
    sources = materialize(
        _with_weights(materialize(sources), config.weights)
        .withColumn("room", col("source_size") * config.max_copies)
        .withColumn("full_at", expr("if(weight > 0, room / weight, double('inf'))"))
    )
    order = SlicedOrder.sampled(sources, by=["full_at", "pool"])
    totals = order.scan(
        sources,
        corpus_size=key_total("source_size"),
        all_weight=key_total("weight"),
        room_so_far=running_sum("room"),
        weight_so_far=running_sum("weight"),
    )
    level_expr = f"try_divide({config.budget}D * corpus_size - (room_so_far - room), all_weight - weight_so_far + weight)"
    return (
        order.scan(totals, level=running_max(f"if(weight > 0, {level_expr}, 0)"))
        .selectExpr(
            "pool",
            "source_size",
            "mass",
            "least(double(room), level * weight) AS target",
        )
        .withColumn(
            "certain_copies",
            expr("int(coalesce(floor(try_divide(target, source_size)), 0))"),
        )
        .withColumn("shortfall", expr("target - certain_copies * source_size"))
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = map_from_arrays(
            lit(source_keys), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "pool"), lit(0.0))
        )
    index = ((col("place") - 1) % len(weights)).cast("int")
    numbered = scan(sources, by=["pool"], place=running_count())
    return numbered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), index)
    ).drop("place")


def _pareto_rank() -> Column:
    """Return the Pareto rank, using the draw to break ties at 0 (certain inclusion) and infinity (zero probability)."""
    inclusion_prob = "coalesce(try_divide(shortfall * priority, mass), 0)"
    odds_ratio = f"try_divide(draw * greatest(1 - {inclusion_prob}, 0), (1 - draw) * {inclusion_prob})"
    return expr(f"struct(coalesce({odds_ratio}, double('inf')) AS odds_ratio, draw)")


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Compute each source's ``last_rank``, the cutoff that brings its sample size closest to the shortfall.

    To avoid sorting a whole source, a histogram of ranks built with map-side aggregation locates the
    bin containing the cutoff. Only that bin's rows are sorted, in slices if there are many.
    """
    ranked = (
        candidates.where("size > 0 AND shortfall > 0")
        .select("pool", "shortfall", "size", _pareto_rank().alias("rank"))
        .withColumn(
            "bin", expr(f"int({_RANK_BINS} - {_RANK_BINS} / (1 + rank.odds_ratio))")
        )
    )
    histogram = materialize(
        ranked.groupBy("pool", "shortfall", "bin")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("pool").orderBy("bin")) - col("size"),
        )
    )
    cutoff_bins = histogram.where(
        "before <= shortfall AND shortfall < before + size"
    ).select("pool", "bin", "before")
    cutoff_candidates = materialize(
        lookup(ranked, cutoff_bins, ["pool", "bin"])
        .groupBy("pool", "shortfall", "before", "rank.odds_ratio", "rank.draw")
        .agg(F.sum("size").alias("size"))
    )
    return (
        scan(
            cutoff_candidates,
            key=["pool"],
            by=["odds_ratio", "draw"],
            so_far=running_sum("size"),
        )
        .where("before + so_far - size / 2 < shortfall")
        .selectExpr("pool", "struct(odds_ratio, draw) AS rank")
        .union(histogram.where("before + size <= shortfall").select("pool", "rank"))
        .groupBy("pool")
        .agg(F.max("rank").alias("last_rank"))
    )
