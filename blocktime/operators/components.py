"""Connected components of many independent graphs, with no limit on graph diameter.

Graphs within a size threshold are each processed in a single task. Larger graphs are contracted with iterative joins.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.operators.skew import join_lookup, join_sized_lookup, materialize_sized
from blocktime.workspace import drop_materialized, materialize, materialize_with_metrics

MAX_LINKS_PER_TASK = 1_000_000

# Each step defines the edge endpoint whose `smallest` lower neighbour is looked up, and the rewired edge expression.
_LARGE_STAR = "low", "struct(coalesce(smallest, low) AS low, high)"
_SMALL_STAR = "high", "struct(smallest AS low, if(smallest = low, high, low) AS high)"


def connected_components(
    edges: DataFrame,
    graph_keys: Sequence[str],
    max_edges_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Label each `node` with its `component` (the component's smallest node) and `component_size`, per `graph_keys`.

    `edges` must have non-null string columns `a` and `b`. Edge direction and duplicate edges are ignored.
    """
    edges = materialize(
        edges.selectExpr(
            *graph_keys, "least(a, b) AS low", "greatest(a, b) AS high"
        ).distinct()
    )
    edge_counts = edges.groupBy(*graph_keys).count()
    graph_id = F.to_json(F.struct(*graph_keys)).alias("network_name")
    large_graphs, lookup_bytes = materialize_sized(
        edge_counts.filter(f"count > {max_edges_per_task:d}").select(graph_id)
    )
    if not lookup_bytes:
        return _label_in_tasks(edges, graph_keys)
    small_graph_edges, large_graph_edges = (
        join_sized_lookup(
            edges.select("*", graph_id),
            large_graphs,
            lookup_bytes,
            large_graphs.columns,
            how,
        ).select(edges.columns)
        for how in ("left_anti", "left_semi")
    )
    return _label_in_tasks(small_graph_edges, graph_keys).unionByName(
        _label_by_joins(large_graph_edges, graph_keys)
    )


def _label_in_tasks(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    def label_components(graph_edges: pa.Table) -> pa.Table:
        roots = _find_component_roots(
            zip(graph_edges["low"].to_pylist(), graph_edges["high"].to_pylist())
        )
        sizes = Counter(roots.values())
        return pa.table(
            {
                **{
                    key: pa.repeat(graph_edges[key][0], len(roots))
                    for key in graph_keys
                },
                "node": list(roots),
                "component": list(roots.values()),
                "component_size": [sizes[root] for root in roots.values()],
            }
        )

    schema = edges.selectExpr(
        *graph_keys, "high AS node", "low AS component", "0L AS component_size"
    ).schema
    return edges.groupBy(*graph_keys).applyInArrow(label_components, schema)


def _find_component_roots(edges: Iterator[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in parent}


def _label_by_joins(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    stars = _contract_to_stars(edges.filter("low < high"), graph_keys).unionByName(
        edges.filter("low = high")
    )
    labels = materialize(
        stars.selectExpr(*graph_keys, "explode(array(low, high)) AS node", "low")
        .groupBy(*graph_keys, "node")
        .agg(F.min("low").alias("component"))
    )
    sizes = labels.groupBy(*graph_keys, "component").agg(
        F.count("*").alias("component_size")
    )
    return join_lookup(labels, sizes, [*graph_keys, "component"]).select(
        *labels.columns, "component_size"
    )


def _contract_to_stars(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Rewire edges towards smaller nodes until each component is a star (Kiveris et al., 2014).

    Each large-star/small-star round roughly halves path lengths, and the edge count never increases.
    """
    steps = cycle([_LARGE_STAR, _SMALL_STAR])
    unchanged_steps = 0
    stale_checkpoints = []
    while unchanged_steps < 2:
        endpoint_col, rewire_expr = next(steps)
        min_neighbours = (
            edges.groupBy(*graph_keys, "high")
            .agg(F.min("low"))
            .toDF(*graph_keys, endpoint_col, "smallest")
        )
        rewired = (
            join_lookup(edges, min_neighbours, [*graph_keys, endpoint_col], "left")
            .withColumn("link", F.expr(rewire_expr))
            .selectExpr(*graph_keys, "link.*", "link.low != low AS moved")
            .groupBy(*graph_keys, "low", "high")
            .agg(F.bool_or("moved").alias("moved"))
        )
        rewired, metrics = materialize_with_metrics(rewired, moved=F.count_if("moved"))
        drop_materialized(*stale_checkpoints)
        stale_checkpoints = [rewired]
        edges = rewired.drop("moved")
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges
