"""Operators for ordered rows: gaps and islands, consecutive row pairs, and parent chain traversal."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktime.functions.keys import sort_prefix
from blocktime.operators.groups import map_whole_groups
from blocktime.operators.skew import HOT_KEY_ROWS, hot_key_condition
from blocktime.tuning import repartition_without_coalescing
from blocktime.workspace import materialize, materialize_with_metrics


def with_run_id(
    df: DataFrame, group_keys: Sequence[str], position: Column
) -> DataFrame:
    """Add a `run` ID shared by the rows of a group that have consecutive positions (gaps and islands).

    Intended for daily or monthly aggregates, where the date range bounds the size of each group.
    """
    return df.withColumn(
        "run",
        position
        - F.row_number().over(Window.partitionBy(*group_keys).orderBy(position)),
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    minute_col: str,
    id_col: str,
    hot_rows: int | None = HOT_KEY_ROWS,
    keep_first: bool = False,
    keep_last: bool = False,
) -> DataFrame:
    """Pair each row (struct `later`) with the previous row in its group (struct `earlier`).

    Rows are ordered by `minute_col`, which must span at most about a day per group, then by the unique `id_col`.
    Hot groups are split into buckets by minute and ID range. Rows are paired within each bucket, and then
    only the boundary rows are paired across progressively coarser buckets.

    `keep_first` adds each group's first row with a null `earlier`; `keep_last` adds its last with a null `later`.
    """
    row_struct = F.struct(
        minute_col,
        id_col,
        *(name for name in df.columns if name not in (*keys, minute_col, id_col)),
    )
    packed = df.select(*keys, row_struct.alias("head"))

    def pair_spans(spans: DataFrame, bucket: list[Column], tail_col: str) -> DataFrame:
        window = Window.partitionBy(sort_prefix(keys), *keys, *bucket).orderBy(
            f"head.{minute_col}", f"head.{id_col}"
        )
        pair_cols = [
            F.lag(tail_col).over(window).alias("earlier"),
            F.col("head").alias("later"),
        ]
        if keep_last and not bucket:
            last = F.when(
                F.lead(F.lit(False), default=True).over(window), F.col(tail_col)
            ).alias("last")
            paired = (
                spans.select(*keys, *pair_cols, last)
                .selectExpr(
                    *keys, "stack(2, earlier, later, last, NULL) AS (earlier, later)"
                )
                .filter("earlier IS NOT NULL OR later IS NOT NULL")
            )
        else:
            paired = spans.select(*keys, *pair_cols)
        return (
            paired
            if keep_first and not bucket
            else paired.filter("earlier IS NOT NULL")
        )

    is_hot = hot_key_condition(df, keys, hot_rows)
    if is_hot is None:
        return pair_spans(packed, [], "head")

    by_minute = F.col(f"head.{minute_col}")
    bucket_levels = [
        [by_minute, F.shiftright(f"head.{id_col}", bits)] for bits in (16, 40)
    ] + [[by_minute], []]
    spans, tail_col = packed.filter(is_hot), "head"
    bucketed = repartition_without_coalescing(
        spans.withColumn("slice", F.struct(*bucket_levels[0])), *keys, "slice"
    )
    pair_dfs = [
        pair_spans(packed.filter(~is_hot), [], tail_col),
        pair_spans(bucketed, [F.col("slice")], tail_col),
    ]
    for fine, coarse in pairwise(bucket_levels):
        boundaries = spans.groupBy(*keys, *fine).agg(
            F.min("head").alias("head"), F.max(tail_col).alias("tail")
        )
        spans, tail_col = materialize(boundaries.select(*keys, "head", "tail")), "tail"
        pair_dfs.append(pair_spans(spans, coarse, tail_col))
    return reduce(DataFrame.unionByName, pair_dfs)


def find_chain_roots(
    links: DataFrame,
    group_keys: Sequence[str] | None = None,
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Replace the `parent` of each `node` with the root of its chain (`start`) and its depth (`steps`).

    A node with a null parent is its own root, and other columns pass through. To resolve several link types,
    pass the `prefixes` of their `parent`, `start` and `steps` columns. The links must form acyclic chains.

    Uses pointer jumping, so a chain of n links takes about log2(n) iterations. Each iteration is a join unless
    `group_keys` is given, in which case every chain must stay within a small group already in one partition.
    """
    nodes = links.drop(*(f"{prefix}parent" for prefix in prefixes))
    if group_keys is None:
        for prefix in prefixes:
            roots = _find_roots_by_joins(
                links.selectExpr("node", f"{prefix}parent AS parent").dropna(
                    subset="parent"
                )
            )
            start, steps = f"{prefix}start", f"{prefix}steps"
            nodes = nodes.join(roots.toDF("node", start, steps), "node", "left").select(
                *nodes.columns,
                F.coalesce(start, "node").alias(start),
                F.coalesce(steps, F.lit(0)).alias(steps),
            )
        return nodes

    def resolve_chunk(chunk: pa.Table, _: np.ndarray) -> pa.Table:
        resolved = chunk.select(passthrough_cols)
        for prefix in prefixes:
            starts, steps = _find_roots_in_task(
                chunk["node"].combine_chunks(),
                chunk[f"{prefix}parent"].combine_chunks(),
            )
            resolved = resolved.append_column(f"{prefix}start", starts).append_column(
                f"{prefix}steps", steps
            )
        return resolved

    passthrough_cols = nodes.columns
    root_exprs = [
        column
        for prefix in prefixes
        for column in (f"node AS {prefix}start", f"0 AS {prefix}steps")
    ]
    return map_whole_groups(
        links, group_keys, resolve_chunk, nodes.selectExpr("*", *root_exprs).schema
    )


def _find_roots_in_task(
    nodes: pa.Array, parents: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Find roots and depths in memory. A parent missing from `nodes` is the root and counts as one more step."""
    parent_idx = pc.index_in(parents, nodes, skip_nulls=True).fill_null(-1).to_numpy()
    pointers = np.where(parent_idx < 0, np.arange(len(nodes)), parent_idx)
    steps = (parent_idx >= 0).astype(np.int32)
    for _ in range(len(nodes).bit_length()):
        ancestor_steps = steps[pointers]
        if not ancestor_steps.any():
            break
        pointers = pointers[pointers]
        steps = steps + ancestor_steps
    external_roots = parents.take(pointers)
    return pc.coalesce(external_roots, nodes.take(pointers)), pc.add(
        steps, external_roots.is_valid().cast(pa.int32())
    )


def _find_roots_by_joins(links: DataFrame) -> DataFrame:
    """Find roots and depths with iterative self-joins, removing resolved nodes from the active set.

    A node can only point to an ancestor looked up in the previous iteration, so only those are joined again.
    """
    active = links.selectExpr("node", "parent AS start", "1 AS steps")
    ancestors = active.withColumn("done", F.lit(False))
    resolved_dfs = []
    while True:
        ancestor_lookup = ancestors.toDF(
            "start", "further", "more_steps", "ancestor_done"
        )
        updated = active.join(ancestor_lookup, "start", "left").selectExpr(
            "node",
            "coalesce(further, start) AS start",
            "steps + coalesce(more_steps, 0) AS steps",
            "coalesce(ancestor_done, true) AS done",
            "if(ancestor_done, struct(start AS node, more_steps AS steps), NULL) AS via",
        )
        updated, metrics = materialize_with_metrics(
            updated, active=F.expr("count_if(NOT done)")
        )
        resolved_dfs.append(updated.filter("done").select(active.columns))
        if not metrics["active"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        referenced = updated.filter("via IS NOT NULL").select(
            "via.node", "start", "via.steps", "done"
        )
        active = updated.filter("NOT done").select(active.columns)
        ancestors = updated.drop("via").union(referenced)
