"""Find cores: dense vector clusters whose members can all be linked without pairwise comparison.

If two vectors are each within half the threshold angle of a centroid, they are within the threshold angle of each
other. The link count within a core therefore follows from its size, and the cost of a large near-duplicate cluster is
roughly linear in its row count. Cores are only an optimisation: any choice of centroids produces the same links,
except for those that hashing alone might have missed.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import to_scaled_matrix
from blocktime.operators.skew import join_lookup
from blocktime.workspace import materialize_with_metrics

# Only this many of the largest buckets get a centroid, bounding the data collected and sent to every task.
MAX_CENTRES = 256

# Prevents floating-point error from assigning a vector on the boundary to a core.
_MARGIN = 1e-9


def assign_core_ids(
    bucket_entries: DataFrame,
    bucket_cols: Sequence[str],
    min_cosine: float,
    size_threshold: int,
) -> Column | None:
    """Return a column that maps each row's `label` and `embedding` to a core id, or null if it is in no core.

    Each centroid is the mean direction of a bucket with more than `size_threshold` entries. A vector is assigned to
    the first centroid within half the threshold angle. Returns `None` if no bucket exceeds `size_threshold`.
    """
    bucket_sizes = (
        bucket_entries.groupBy(*bucket_cols)
        .count()
        .filter(f"count > {size_threshold:d}")
    )
    largest_buckets, metrics = materialize_with_metrics(
        bucket_sizes.orderBy(F.desc("count"), *bucket_cols).limit(MAX_CENTRES),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return None
    bucket_means = (
        join_lookup(
            bucket_entries.select(*bucket_cols, "embedding"),
            largest_buckets,
            bucket_cols,
        )
        .withColumn(
            "scale", F.expr("greatest(array_max(embedding), -array_min(embedding))")
        )
        .select(
            *largest_buckets.columns,
            "scale",
            F.posexplode("embedding").alias("axis", "value"),
        )
        .groupBy(*largest_buckets.columns, "axis")
        .agg(F.expr("avg(value / scale) AS mean"))
        .groupBy(*largest_buckets.columns)
        .agg(F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
        .orderBy(F.desc("count"), *bucket_cols)
    )
    centroids = [
        (label, np.array(centroid))
        for label, centroid in bucket_means.select(
            F.xxhash64("label"), "centre"
        ).collect()
    ]
    min_centroid_cosine = math.sqrt((1 + min_cosine) / 2) + _MARGIN

    @F.arrow_udf("long")
    def find_core_ids(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
        labels = labels.to_numpy()
        dims = pc.list_value_length(embeddings).to_numpy()
        core_ids = np.full(len(labels), -1)
        for label, dim in {(label, len(centroid)) for label, centroid in centroids}:
            row_indices = np.flatnonzero((labels == label) & (dims == dim))
            if len(row_indices):
                candidate_ids = np.array(
                    [
                        i
                        for i, (centroid_label, centroid) in enumerate(centroids)
                        if (centroid_label, len(centroid)) == (label, dim)
                    ]
                )
                vectors = to_scaled_matrix(embeddings.take(row_indices))
                centroid_matrix = np.array([centroids[i][1] for i in candidate_ids])
                norm_products = np.outer(
                    np.linalg.norm(vectors, axis=1),
                    np.linalg.norm(centroid_matrix, axis=1),
                )
                is_match = (
                    vectors @ centroid_matrix.T > min_centroid_cosine * norm_products
                )
                core_ids[row_indices] = np.where(
                    is_match.any(axis=1), candidate_ids[is_match.argmax(axis=1)], -1
                )
        return pa.array(core_ids, mask=core_ids < 0)

    return find_core_ids(F.xxhash64("label"), "embedding")


def exclude_intra_core_pairs(
    bucket_entries: DataFrame, bucket_cols: Sequence[str], size_threshold: int
) -> DataFrame:
    """Add a `side` column so that pairs within a bucket's largest core are skipped and all others are compared once.

    On side 0, all nodes probe and only nodes outside the core are stored. On side 1, nodes outside the core probe
    and the core's members are stored.
    """
    largest_cores = (
        bucket_entries.filter("core IS NOT NULL")
        .groupBy(*bucket_cols, "core")
        .count()
        .filter(f"count > {size_threshold:d}")
        .groupBy(*bucket_cols)
        .agg(F.expr("max(struct(count, core)).core AS largest_core"))
    )
    return (
        join_lookup(bucket_entries, largest_cores, bucket_cols, "left")
        .withColumn(
            "side", F.expr("explode(if(largest_core IS NULL, array(0), array(0, 1)))")
        )
        .withColumn("inside", F.expr("coalesce(core = largest_core, false)"))
        .withColumns(
            {
                "probing": F.expr("side = 0 OR NOT inside"),
                "stored": F.expr("stored AND inside = (side = 1)"),
            }
        )
        .select(*bucket_entries.drop("side").columns, "side")
    )


def build_core_links(nodes: DataFrame) -> DataFrame:
    """Link each core `node` to its core's smallest node (`root`), with the other members' row count as `n_links`."""
    members = nodes.filter("core IS NOT NULL").select("core", "node", "copies")
    core_stats = members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return join_lookup(members, core_stats, ["core"]).selectExpr(
        "node", "root", "rows - copies AS n_links"
    )
