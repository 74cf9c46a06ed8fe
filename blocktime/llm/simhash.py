"""Detect near-duplicate texts with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. Two fingerprints within a small Hamming distance must be closer still in at least
one segment, so probing a small Hamming ball around each segment finds every match. Each segment's index is sharded by
its leading bits: Spark routes a fingerprint to the shards that its ball intersects, and each task enumerates the rest
of the ball against its sorted shard. Only distinct fingerprints are searched, and no text is shuffled.
"""

import math
from collections.abc import Callable
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import (
    iter_utf8,
    iter_matching_indices,
    configure_arrow_batch_size,
)
from blocktime.llm.clusters import UnionFind, compute_component_ids, in_cells
from blocktime.operators.skew import join_lookup, join_sized_lookup, materialize_sized
from blocktime.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 8192

_MAX_HASHES_PER_BATCH = 2**15
_SHARDS_PER_BLOCK = 8
_TWO_SEGMENT_THRESHOLD = 10**9


class _Segment(NamedTuple):
    """A fingerprint bit range starting at `shift`: `key_bits` low bits for the lookup, then `shard_bits` high bits."""

    shift: int
    key_bits: int
    shard_bits: int
    radius: int


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the text as a long.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the text's shingles. Words are split on
    ASCII whitespace, and only A-Z is lowercased. Repeated shingles count once per occurrence. A text shorter than a
    shingle is treated as one shingle, and null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in iter_utf8(texts)
            ],
            pa.int64(),
        )

    return compute_simhash(text)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Duplicate rows are preserved, and extra columns are ignored. Rows with null ids are clustered normally, but
    `component_id` is null only if every id in the component is null. Empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, with all input columns.

    Exactly one row per cluster is kept, even with null ids or duplicate rows. Unrelated texts that share an id are
    all kept.
    """
    join_keys = ["id_key", "row_hash"]
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id_key"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    )
    fingerprint_col = fingerprint(F.col("row.text"), shingle_words).alias("fingerprint")
    clusters = cluster_fingerprints(
        keyed_docs.select(F.struct(*join_keys).alias("doc_id"), fingerprint_col),
        max_distance,
    )
    duplicate_keys, size_bytes = materialize_sized(
        clusters.selectExpr("doc_id.*", "doc_id = component_id AS first")
        .groupBy(*join_keys, "first")
        .count()
        .filter("NOT first OR count > 1")
    )
    unique_docs = join_sized_lookup(
        keyed_docs, duplicate_keys, size_bytes, join_keys, "left_anti"
    )
    # Exact duplicates are much rarer than near-duplicates, so sizing their lookup separately usually avoids a shuffle.
    deduped_docs = join_lookup(
        keyed_docs, duplicate_keys.filter("first"), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return unique_docs.unionByName(deduped_docs).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows, connecting those within Hamming distance `max_distance`.

    The result is exact regardless of `n_segments` and `block_rows`. Fewer segments mean more probes and fewer false
    positive candidates. The default is three segments, or two for a billion or more distinct fingerprints.
    """
    if max_distance < 0 or n_segments not in (None, *range(2, 65)):
        raise ValueError(
            "the distance must not be negative, and there must be 2 to 64 segments"
        )
    configure_arrow_batch_size(fingerprints.sparkSession)
    fingerprints = materialize(fingerprints.selectExpr("doc_id", "fingerprint AS node"))
    distinct_nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes, metrics = materialize_with_metrics(distinct_nodes, nodes=F.count("*"))
    shard_bits = math.ceil(
        math.log2(max(1, metrics["nodes"] * _SHARDS_PER_BLOCK / block_rows))
    )
    n_segments = n_segments or (3 if metrics["nodes"] < _TWO_SEGMENT_THRESHOLD else 2)
    segments = _plan_segments(max_distance, n_segments, shard_bits)
    cells = in_cells(_explode_probes(nodes, segments), ["segment", "shard"], block_rows)
    edges = cells.applyInArrow(
        _make_cell_search(segments, max_distance), "node long, root long"
    )
    clusters = join_lookup(
        fingerprints, compute_component_ids(nodes, edges), ["node"], "left"
    )
    return clusters.selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_HASHES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _plan_segments(
    max_distance: int, n_segments: int, shard_bits: int
) -> list[_Segment]:
    """Choose segments and search radii so that any pair within `max_distance` matches in at least one segment."""
    segments = []
    for index in range(min(n_segments, max_distance + 1)):
        shift = 64 * index // n_segments
        width = 64 * (index + 1) // n_segments - shift
        prefix_bits = min(shard_bits, width)
        segments.append(
            _Segment(
                shift,
                width - prefix_bits,
                prefix_bits,
                (max_distance - index) // n_segments,
            )
        )
    return segments


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all bitmasks of width `n_bits` with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in flipped)
        for n in range(radius + 1)
        for flipped in combinations(range(n_bits), n)
    ]


def _explode_probes(nodes: DataFrame, segments: list[_Segment]) -> DataFrame:
    """Explode each fingerprint into one row per segment and shard to probe.

    Hamming distance is symmetric, so a fingerprint only probes its own shard and lower-numbered ones.
    """
    probes_sql = ", ".join(
        f"struct({index}, {segment.shift + segment.key_bits}, {(1 << segment.shard_bits) - 1}L, {flip_mask}L)"
        for index, segment in enumerate(segments)
        for flip_mask in _hamming_ball_masks(segment.shard_bits, segment.radius)
    )
    return (
        nodes.selectExpr(
            "node", f"inline(array({probes_sql})) AS (segment, shift, mask, flips)"
        )
        .selectExpr("*", "shiftrightunsigned(node, shift) & mask AS own_shard")
        .filter("own_shard ^ flips <= own_shard")
        .selectExpr(
            "segment", "own_shard ^ flips AS shard", "node", "bit_count(flips) AS spent"
        )
        .selectExpr("*", "true AS probing", "spent = 0 AS stored")
    )


def _make_cell_search(
    segments: list[_Segment], max_distance: int
) -> Callable[[pa.Table], pa.Table]:
    masks_by_segment = [
        _hamming_ball_masks(segment.key_bits, segment.radius) for segment in segments
    ]

    def search_cell(cell: pa.Table) -> pa.Table:
        segment_index = cell["segment"][0].as_py()
        segment = segments[segment_index]
        nodes, shard_distances, is_probing, is_stored = (
            cell[name].to_numpy() for name in ("node", "spent", "probing", "stored")
        )
        fingerprints = nodes.view(np.uint64)
        keys = (fingerprints >> segment.shift) & ((1 << segment.key_bits) - 1)
        sorted_rows = np.flatnonzero(is_stored)[np.argsort(keys[is_stored])]
        sorted_keys = keys[sorted_rows]
        union_find = UnionFind(len(nodes))
        for flip_mask in masks_by_segment[segment_index]:
            probe_rows = np.flatnonzero(
                is_probing & (shard_distances + flip_mask.bit_count() <= segment.radius)
            )
            for probe_positions, stored_positions in iter_matching_indices(
                keys[probe_rows] ^ flip_mask, sorted_keys
            ):
                a = probe_rows[probe_positions]
                b = sorted_rows[stored_positions]
                is_match = (
                    np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
                )
                union_find.link(a[is_match], b[is_match])
        return union_find.links(nodes)

    return search_cell
