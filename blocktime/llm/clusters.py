"""Bucket partitioning and connected components, shared by both near-duplicate operators.

A node is a distinct fingerprint or vector, identified by a long. Instead of emitting every matching pair, tasks merge
pairs in a `UnionFind` and emit one link per node, so the output for a bucket of duplicates is no larger than its input.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from blocktime.operators.skew import join_lookup
from blocktime.tuning import repartition_without_coalescing
from blocktime.workspace import drop_materialized, materialize, materialize_with_metrics

LINKS_PER_TASK = 250_000


class UnionFind:
    """Vectorised union-find over the integers in `range(size)`. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (roots_differ := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[roots_differ]]
            b = self.roots[b[roots_differ]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> pa.Table:
        """Return a (`node`, `root`) link for every non-root member, mapping indices to `node_ids`."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return pa.table(
            {"node": node_ids[non_roots], "root": node_ids[self.roots[non_roots]]}
        )


def in_cells(
    bucket_entries: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> GroupedData:
    """Group bucket entries into cells of bounded size.

    `bucket_entries` has one row per `node` and bucket, with flags for whether the node is `probing` that bucket and
    whether it is `stored` there. Each probing/stored pair in a bucket appears in exactly one cell. Oversized buckets
    are split into a grid of cells, each with about `block_rows` probing rows and `block_rows` stored rows.
    """
    grid_sizes = (
        bucket_entries.groupBy(*bucket_cols)
        .agg(
            *(
                F.ceil(F.count_if(flag_col) / block_rows)
                for flag_col in ("probing", "stored")
            )
        )
        .toDF(*bucket_cols, "height", "width")
        .filter("height > 1 OR width > 1")
    )
    row_cells_sql = (
        "if(probing, sequence(line * width, line * width + width - 1), array())"
    )
    column_cells_sql = (
        "if(stored, sequence(place, place + (height - 1) * width, width), array())"
    )
    cell_entries = (
        join_lookup(bucket_entries, grid_sizes, bucket_cols, "left")
        .fillna(1, ["height", "width"])
        .filter("height > 0 AND width > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS line",
            "pmod(xxhash64(node, 1), width) AS place",
        )
        .selectExpr(
            "*", f"explode(array_union({row_cells_sql}, {column_cells_sql})) AS cell"
        )
        .selectExpr(
            *bucket_entries.drop("probing", "stored").columns,
            "cell",
            "probing AND cell DIV width = line AS probing",
            "stored AND cell % width = place AS stored",
        )
    )
    return repartition_without_coalescing(cell_entries, *bucket_cols, "cell").groupBy(
        *bucket_cols, "cell"
    )


def compute_component_ids(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` in a multi-row connected component, with the component's smallest id as `component_id`.

    `nodes` has `node`, the number of rows it represents (`copies`) and the smallest of their ids (`first_id`).
    `links` has `node` and `root` columns. Links are undirected and may contain duplicates.
    """
    stars = _contract_to_stars(links, links_per_task)
    members = stars.unionByName(stars.selectExpr("root AS node", "root").distinct())
    component_nodes = materialize(
        nodes.join(members, "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("node", "coalesce(root, node) AS root", "first_id")
    )
    component_ids = component_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(component_nodes, component_ids, ["root"]).select(
        "node", "component_id"
    )


def _contract_to_stars(links: DataFrame, links_per_task: int) -> DataFrame:
    """Link every node directly to the smallest node in its connected component.

    Uses the alternating large-star and small-star steps of Kiveris et al. (2014), which halve path lengths. The
    small-star step is extended to merge all links within a shard. Links are sharded by their larger endpoint and the
    large-star step uses a skew-resistant join, so the members of a large component never all land in one task.
    """
    oriented_links = links.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    materialized, metrics = materialize_with_metrics(oriented_links, links=F.count("*"))
    links = materialized
    while True:
        shard = F.pmod(
            F.xxhash64("node"),
            F.lit(max(1, math.ceil(metrics["links"] / links_per_task))),
        )
        merged_links = (
            links.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(_merge_links, "node long, root long")
        )
        stars, metrics = materialize_with_metrics(merged_links, links=F.count("*"))
        drop_materialized(materialized)
        if _is_star_forest(stars):
            return stars
        min_parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "lower")
        updated_links = join_lookup(stars, min_parents, ["root"], "left").selectExpr(
            "node", "coalesce(lower, root) AS root"
        )
        materialized = stars
        links = updated_links.distinct()


def _merge_links(links: pa.Table) -> pa.Table:
    node_ids, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["root"]]), return_inverse=True
    )
    union_find = UnionFind(len(node_ids))
    union_find.link(*np.split(endpoint_indices, 2))
    return union_find.links(node_ids)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, below)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(below) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
