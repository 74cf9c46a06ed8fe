import math

import numpy as np
import pytest

from blocktime.llm import cross_polytope
from blocktime.llm.clusters import in_cells
from blocktime.llm.cross_polytope import HashTables, cluster_embeddings, hadamard
from blocktime.llm.queries import embedding_near_duplicates
from blocktime.llm.screening import max_hamming_distance
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, smallest_reachable, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    return cosine * normalized + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    if not rows:
        return []
    ids, vectors, labels = (list(column) for column in zip(*rows))
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = smallest_reachable(ids, np.argwhere(adjacency).tolist())
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids
        )
    ]


@pytest.fixture
def cell_rows(monkeypatch) -> list[int]:
    """Record how many vectors each search shuffles to the candidate verification tasks."""
    row_counts = []

    def spy_in_cells(*args):
        cells = in_cells(*args)
        row_counts.append(cells.count().groupBy().sum("count").first()[0])
        return cells

    monkeypatch.setattr(cross_polytope, "in_cells", spy_in_cells)
    return row_counts


def test_hadamard_matches_matrix_multiplication():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    values = np.random.default_rng(0).standard_normal((16, 3))
    assert np.allclose(hadamard(values), matrix @ values)


@pytest.mark.parametrize(
    "length, n_vectors", [(8, 10**4), (64, 10**4), (300, 10**4), (64, 10**7)]
)
def test_meets_target_recall_at_similarity_threshold(length, n_vectors):
    rng = np.random.default_rng(1)
    index = HashTables.sized_for(n_vectors, 0.93, 0.999)
    vectors = rng.standard_normal((1500, length))
    a = index.signatures(vectors)
    b = index.signatures(make_vectors_at_cosine(vectors, 0.93, rng))
    assert (index.finds(a, b) | index.finds(b, a)).any(axis=1).mean() >= 0.995
    assert (
        index.finds(a, index.signatures(make_vectors_at_cosine(vectors, 0, rng)))
        .any(axis=1)
        .mean()
        < 0.02
    )


@pytest.mark.parametrize("length", [2, 8, 64, 300])
def test_sketch_miss_rate_is_within_bound(length):
    rng = np.random.default_rng(4)
    index = HashTables(1)
    samples = [*(rng.standard_normal((500, length)) for _ in range(60)), np.eye(length)]
    bit_diffs = [
        index.sketches(vectors)
        ^ index.sketches(make_vectors_at_cosine(vectors, 0.93, rng))
        for vectors in samples
    ]
    distances = np.bitwise_count(np.concatenate(bit_diffs)).sum(axis=1)
    for miss_rate in (0.05, 1e-3, 1e-5):
        assert (distances > max_hamming_distance(0.93, miss_rate)).mean() <= miss_rate


def test_shuffles_only_vectors_with_candidate_matches(spark, cell_rows):
    rng = np.random.default_rng(5)
    random_vectors = rng.standard_normal((2000, 64))
    vectors = np.concatenate(
        [random_vectors, make_vectors_at_cosine(random_vectors[:20], 0.96, rng)]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        cluster_embeddings(make_documents(spark, rows, SCHEMA)),
        brute_force_groups(rows),
    )
    assert cell_rows[0] < len(rows) / 5


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_groups(
        read_table_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(embedding_near_duplicates(spark, corpus_dir), expected)


def test_counts_edges_once_in_chains_dense_clusters_and_duplicates(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 64))
    neighbours = make_vectors_at_cosine(centres, 0.935, rng)
    dense_cluster = make_vectors_at_cosine(
        np.repeat(centres[:1], 150, axis=0), 0.966, rng
    )
    chained = make_vectors_at_cosine(neighbours, 0.94, rng)
    below_threshold = make_vectors_at_cosine(centres, 0.929, rng)
    vectors = np.concatenate(
        [
            centres,
            neighbours,
            chained,
            below_threshold,
            dense_cluster,
            dense_cluster[:20],
            dense_cluster[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors.tolist())
    ]
    assert_same_rows(
        cluster_embeddings(
            make_documents(spark, rows, SCHEMA), recall=1 - 1e-7, block_rows=48
        ),
        brute_force_groups(rows),
    )


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark, cell_rows):
    rng = np.random.default_rng(3)
    centre = np.repeat(rng.standard_normal((1, 64)), 900, axis=0)
    vector_sets = (
        make_vectors_at_cosine(centre, 0.995, rng),
        make_vectors_at_cosine(centre[:12], 0.935, rng),
        rng.standard_normal((100, 64)),
    )
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            np.concatenate([*vector_sets, vector_sets[0][:9]]).tolist()
        )
    ]
    assert_same_rows(
        cluster_embeddings(
            make_documents(spark, rows, SCHEMA), recall=1 - 1e-6, block_rows=32
        ),
        brute_force_groups(rows),
    )
    # Per table, a vector probes twice and is stored once. An all-pairs grid over the cluster would replicate it ~87 times.
    assert cell_rows[0] <= 4 * HashTables.sized_for(
        len(rows), 0.93, 1 - 1e-6, 32
    ).tables * len(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    rows += [
        (3, [1.0, 2.0, 0.0], 1),
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [-1.0, -2.0], 1),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6)]
    assert_same_rows(cluster_embeddings(make_documents(spark, rows, SCHEMA)), expected)
