"""Near-duplicate document clustering with 64-bit SimHash and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, then one of their ``m`` segments differs in at most
``d // m`` (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing",
2012). Each fingerprint is therefore indexed in one bucket (``cell``) per segment and probes the buckets
within that Hamming radius. Full distances are computed only within buckets, and no match is missed.

Texts are never shuffled. Fingerprints are deduplicated before the search, oversized buckets are split
until they fit the size limit, and each task emits a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    to_json,
    xxhash64,
)

from lobbyflow.llm.arrays import lengths_to_offsets, local_positions, chunk_slices
from lobbyflow.llm.batches import map_texts
from lobbyflow.llm.columns import document_join_key, pack_docs, unpack_docs
from lobbyflow.operators.graph import connected_components
from lobbyflow.operators.lookup import lookup
from lobbyflow.storage import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_MEMBERS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. ``segments`` and ``max_cell_size`` affect performance, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    max_cell_size: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= _FINGERPRINT_BITS
        ):
            raise ValueError(f"not a usable setting: {self}")
        if self.max_cell_size < 2**self.max_distance:
            raise ValueError(
                "a cell cannot always be split below 2 ** max_distance fingerprints"
            )


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of ``text`` as a BIGINT: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: Sequence[str]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "bigint")


def near_duplicate_groups(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the connected component) per row.

    Texts without words form one group. ``component_id`` is null only if every id in the group is null.
    Duplicate rows share a group, extra columns are ignored, and empty input gives empty output.
    """
    return _with_representatives(docs, method).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the minimum id, with ties broken by row hash."""
    duplicate_keys = materialize(
        _with_representatives(docs, method)
        .groupBy("key")
        .agg(expr("bool_or(key = leader) AS leads"), count("*").alias("copies"))
        .where("copies > 1 OR NOT leads")
        .drop("copies")
    )
    packed_docs = pack_docs(docs, key=document_join_key())
    deduplicated = lookup(packed_docs, duplicate_keys, ["key"], "left_anti").select(
        "doc"
    )
    tied_keys = duplicate_keys.where("leads")
    if not tied_keys.isEmpty():
        tied_docs = lookup(packed_docs, tied_keys, ["key"], "left_semi")
        deduplicated = deduplicated.union(
            tied_docs.groupBy("key")
            .agg(min_by("doc", xxhash64(to_json("doc"))))
            .drop("key")
        )
    return unpack_docs(deduplicated)


def find_spanning_edges(fingerprints: DataFrame, method: SimHashConfig) -> DataFrame:
    """Return edges (``low``, ``high``) spanning each near-duplicate component of the distinct ``fingerprint`` values."""
    members = _assign_buckets(fingerprints, method)
    final_bucket_dfs = []
    while True:
        members = materialize(members)
        bucket_stats = materialize(
            members.groupBy("cell")
            .agg(
                count("*").alias("size"),
                bool_or("resident").alias("inhabited"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .where("size > 1 AND inhabited")
            .selectExpr("cell", "varying", f"size > {method.max_cell_size} AS crowded")
        )
        candidates = lookup(members, bucket_stats, ["cell"])
        final_bucket_dfs.append(
            candidates.where("NOT crowded")
            .groupBy("cell")
            .agg(
                expr("count_if(resident) AS residents"),
                expr(
                    "sort_array(collect_list(struct(resident, fingerprint)), false).fingerprint AS members"
                ),
            )
        )
        if bucket_stats.where("crowded").isEmpty():
            verify_candidates = partial(
                _iter_spanning_forests, max_distance=method.max_distance
            )
            return (
                reduce(DataFrame.union, final_bucket_dfs)
                .mapInArrow(verify_candidates, "low BIGINT, high BIGINT")
                .distinct()
            )
        members = _split_buckets(
            candidates.where("crowded"), parts=method.max_distance + 1
        )


def _with_representatives(docs: DataFrame, method: SimHashConfig) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``leader``."""
    doc_fingerprints = materialize(
        docs.select(
            document_join_key().alias("key"),
            fingerprint(method.shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(key.doc_id IS NULL AS nameless, key)) AS first"),
            count("*").alias("copies"),
        )
    )
    components = connected_components(
        materialize(
            find_spanning_edges(distinct_fingerprints.select("fingerprint"), method)
        )
    )
    grouped = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = lookup(
        grouped,
        grouped.groupBy("component").agg(expr("min(first).key AS leader")),
        ["component"],
    )
    joined = lookup(
        doc_fingerprints,
        representatives.select("fingerprint", "leader"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("leader", coalesce("leader", "key"))


def _assign_buckets(fingerprints: DataFrame, method: SimHashConfig) -> DataFrame:
    """Index each fingerprint in its own buckets (``resident``) and add it as a probe to nearby non-empty ones.

    Probes only go from the higher segment value to the lower, since each pair needs just one comparison.
    """
    index_dfs, probe_dfs = [], []
    for segment in range(method.segments):
        bits = range(
            segment * _FINGERPRINT_BITS // method.segments,
            (segment + 1) * _FINGERPRINT_BITS // method.segments,
        )
        segment_values = fingerprints.withColumn(
            "value", col("fingerprint").bitwiseAND(_bitmask(bits))
        )
        index_dfs.append(
            segment_values.selectExpr(
                f"xxhash64({segment}, value) AS cell", "fingerprint", "true AS resident"
            )
        )
        radii = range(1, method.max_distance // method.segments + 1)
        flip_masks = [
            _bitmask(flipped)
            for radius in radii
            for flipped in combinations(bits, radius)
        ]
        probe_dfs.append(
            segment_values.withColumn(
                "flip", explode(from_json(lit(str(flip_masks)), "array<bigint>"))
            )
            .where("value ^ flip < value")
            .selectExpr(
                f"xxhash64({segment}, value ^ flip) AS cell",
                "fingerprint",
                "false AS resident",
            )
        )
    index = reduce(DataFrame.union, index_dfs)
    return index.union(
        reduce(DataFrame.union, probe_dfs).join(
            index.select("cell").distinct(), "cell", "left_semi"
        )
    )


def _split_buckets(members: DataFrame, parts: int) -> DataFrame:
    """Split each bucket's varying bits round-robin into ``parts`` masks and rebucket its members by each masked value.

    Two members that differ in fewer than ``parts`` bits agree under at least one mask, so they still share a bucket.
    """
    varying_bits = f"filter(transform(sequence(0, {_FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit)), bit -> bit & varying != 0)"
    part_mask = f"aggregate(filter(bits, (bit, place) -> place % {parts} = part), 0L, (mask, bit) -> mask | bit)"
    return (
        members.withColumn("bits", expr(varying_bits))
        .withColumn("part", expr(f"explode(sequence(0, {parts - 1}))"))
        .selectExpr(
            f"xxhash64(cell, part, fingerprint & {part_mask}) AS cell",
            "fingerprint",
            "resident",
        )
    )


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in chunk_slices(bucket_sizes, _MEMBERS_PER_CHUNK):
            members = batch["members"][chunk].flatten().to_numpy()
            indexed_counts = batch["residents"][chunk].to_numpy()
            yield _build_spanning_forest(
                members, bucket_sizes[chunk], indexed_counts, max_distance
            )


def _build_spanning_forest(
    members: np.ndarray,
    bucket_sizes: np.ndarray,
    indexed_counts: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Compare each indexed fingerprint with the later members of its bucket and merge matches with union-find.

    Returns an edge from the minimum fingerprint of each component to each of its other members.
    """
    nodes, node_ids = np.unique(members, return_inverse=True)
    parent = np.arange(len(nodes))
    offsets = lengths_to_offsets(bucket_sizes)
    bucket_ends = np.repeat(offsets[1:], bucket_sizes)
    positions = np.flatnonzero(
        local_positions(offsets) < np.repeat(indexed_counts, bucket_sizes)
    )
    for gap in range(1, bucket_sizes.max()):
        positions = positions[positions + gap < bucket_ends[positions]]
        matches = positions[
            np.bitwise_count(
                (members[positions] ^ members[positions + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        left = node_ids[matches]
        right = node_ids[matches + gap]
        while len(left):
            left = _find_roots(parent, left)
            right = _find_roots(parent, right)
            left, right = (
                np.minimum(left, right)[left != right],
                np.maximum(left, right)[left != right],
            )
            np.minimum.at(parent, right, left)
    roots = nodes[_find_roots(parent, np.arange(len(nodes)))]
    return pa.record_batch(
        {"low": roots[roots != nodes], "high": nodes[roots != nodes]}
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to ``parent`` in place."""
    while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
        parent[nodes] = grandparents
        nodes = grandparents
    return nodes
