"""Prefilter LSH bucket probes with compact sketches, so that only vectors with a likely match are shuffled.

A sketch holds the sign bits of a vector's coordinates after random rotations. Each bit differs between two vectors with
probability angle / pi (Charikar, 2002), so pairs with distant sketches can be pruned without computing their cosine
similarity.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import iter_matching_indices, flatten_bytes
from blocktime.operators.skew import join_sized_lookup, materialize_sized
from blocktime.tuning import repartition_without_coalescing

SKETCH_BITS = 256
PROBES_PER_SHARD = 2**16


def max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the smallest sketch Hamming distance exceeded by at most `miss_rate` of the pairs at `min_cosine`."""
    p_flip = math.acos(min_cosine) / math.pi
    distances = range(SKETCH_BITS, 0, -1)
    probabilities = (
        math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
        for n in distances
    )
    return sum(tail > miss_rate for tail in accumulate(probabilities))


def prefilter_probes(
    probes: DataFrame,
    bucket: Sequence[str],
    n_probes: int,
    max_distance: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return `node` and `probe` for each probe in a candidate pair within Hamming distance `max_distance`.

    Each probe has a `sketch` and the `vertices` to look up in its bucket; a `stored` probe is indexed under its first
    vertex. Hot buckets, with more than `max_bucket_size` stored nodes or more probes than fit in a shard, bypass the
    filter to keep its cost linear. `n_probes` only determines the number of shards.
    """
    hot_buckets_and_size = materialize_sized(
        probes.groupBy(*bucket)
        .agg(
            F.expr(
                f"count_if(stored) > {max_bucket_size:d} OR count(*) > {PROBES_PER_SHARD}"
            ).alias("crowded")
        )
        .filter("crowded")
        .select(*bucket)
    )
    shard = F.pmod(F.hash(*bucket), F.lit(n_probes // PROBES_PER_SHARD + 1)).alias(
        "shard"
    )
    small_bucket_probes = join_sized_lookup(
        probes, *hot_buckets_and_size, bucket, "left_anti"
    ).select("*", shard)
    filtered_probes = (
        repartition_without_coalescing(small_bucket_probes, "shard")
        .select(
            "shard",
            F.xxhash64(*bucket).alias("bucket"),
            "node",
            "probe",
            "stored",
            "vertices",
            "sketch",
        )
        .groupBy("shard")
        .applyInArrow(_make_shard_filter(max_distance), "node long, probe int")
    )
    return filtered_probes.unionByName(
        join_sized_lookup(probes, *hot_buckets_and_size, bucket, "left_semi").select(
            "node", "probe"
        )
    )


def _make_shard_filter(max_distance: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-shard probe filter. Buckets are identified by hash; collisions can only add false positives."""

    def filter_shard(shard: pa.Table) -> pa.Table:
        vertices = (
            pc.list_flatten(shard["vertices"]).to_numpy().reshape(shard.num_rows, -1)
        )
        sketches = (
            flatten_bytes(shard["sketch"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(shard.num_rows, -1)
        )
        bucket_hashes = shard["bucket"].to_numpy()
        stored_rows = np.flatnonzero(shard["stored"].to_numpy())
        index_keys = bucket_hashes ^ vertices[:, 0]
        has_match = np.zeros(shard.num_rows, bool)
        sorted_rows = stored_rows[np.argsort(index_keys[stored_rows])]
        for probe_vertices in vertices.T:
            for a, positions in iter_matching_indices(
                bucket_hashes ^ probe_vertices, index_keys[sorted_rows]
            ):
                b = sorted_rows[positions]
                distances = sum(
                    np.bitwise_count(word[a] ^ word[b]).astype(np.int16)
                    for word in sketches.T
                )
                is_match = (distances <= max_distance) & (a != b)
                has_match[a[is_match]] = has_match[b[is_match]] = True
        return shard.select(["node", "probe"]).filter(has_match)

    return filter_shard
