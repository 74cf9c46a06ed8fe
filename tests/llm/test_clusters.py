import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from blocktime.llm.clusters import UnionFind, compute_component_ids, in_cells
from tests.comparing import assert_same_rows
from tests.llm.corpus import smallest_reachable


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(30)
    for batch in (edges[::2], edges[1::2]):
        union_find.link(*np.array(batch, int).reshape(-1, 2).T)
    assert union_find.roots.tolist() == smallest_reachable(list(range(30)), edges)


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 160)
    ids = random.Random(1).sample(range(1000), 160)
    edges = (
        [(n, n + 1) for n in range(39)]
        + [(40, n) for n in range(41, 140)]
        + [(150, 151), (151, 150)]
    )
    actual_df = compute_component_ids(
        spark.createDataFrame(
            [(*pair, 1) for pair in zip(nodes, ids)],
            "node long, first_id long, copies long",
        ),
        spark.createDataFrame(
            [(nodes[a], nodes[b]) for a, b in edges], "node long, root long"
        ),
        links_per_task=40,
    )
    expected = smallest_reachable(ids, edges)
    assert_same_rows(
        actual_df,
        [
            (nodes[i], expected[i])
            for i in {endpoint for edge in edges for endpoint in edge}
        ],
    )


def test_skewed_bucket_is_split_and_each_pair_is_compared_once(spark):
    entries = [(node, "hot", node % 5 > 0, node % 3 > 0) for node in range(120)]
    entries += [(1, "cold", True, True), (2, "cold", True, False)]

    def list_candidate_pairs(cell: pa.Table) -> pa.Table:
        rows = cell.to_pylist()
        pairs = [
            [a["node"], b["node"]]
            for a in rows
            for b in rows
            if a["probing"] and b["stored"]
        ]
        pairs = pa.array([pairs], pa.list_(pa.list_(pa.int64())))
        return pa.table(
            {"bucket": cell["bucket"][:1], "size": [len(rows)], "pairs": pairs}
        )

    entries_df = spark.createDataFrame(
        entries, "node long, bucket string, probing boolean, stored boolean"
    )
    cells = in_cells(entries_df, ["bucket"], 16)
    cells = cells.applyInArrow(
        list_candidate_pairs, "bucket string, size long, pairs array<array<long>>"
    ).collect()
    pair_counts = Counter((cell.bucket, *pair) for cell in cells for pair in cell.pairs)
    assert pair_counts == Counter(
        (a[1], a[0], b[0])
        for a in entries
        for b in entries
        if a[1] == b[1] and a[2] and b[3]
    )
    assert max(cell.size for cell in cells) <= 50
