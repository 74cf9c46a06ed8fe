"""Near-duplicate embedding detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates the vector with three rounds of random sign flips and fast Hadamard transforms, then returns
the nearest cross-polytope vertex: the index and sign of the largest-magnitude coordinate. A table's bucket key is a
tuple of these hashes. A vector is stored in its own bucket and also probes the buckets of its next-nearest vertices
(multi-probe LSH). Spark partitions vectors by all but the last hash of a table; each task then matches on the last hash
and verifies candidates by exact cosine similarity. A vector is only shuffled to buckets where its sketch has a
candidate match; see `screening`. Pairs within a dense cluster are never enumerated; see `cores`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import to_scaled_matrix, unflatten_bytes
from blocktime.llm.clusters import UnionFind, compute_component_ids, in_cells
from blocktime.llm.cores import (
    exclude_intra_core_pairs,
    build_core_links,
    assign_core_ids,
)
from blocktime.llm.screening import SKETCH_BITS, max_hamming_distance, prefilter_probes
from blocktime.operators.skew import join_lookup
from blocktime.workspace import drop_materialized, materialize

MIN_COSINE = 0.93
RECALL = 0.999
BLOCK_ROWS = 1024

_AXES = 64
_ROTATION_ROUNDS = 3
_MAX_VALUES_PER_BATCH = 2**16
_SIMULATED_PAIRS = 4096
# Fraction of the false-negative budget allocated to the sketch prefilter; the hash tables get the rest.
_SCREENING_SHARE = 0.01

_CONTENT_HASH_COLUMNS = ["content_high", "content_low"]
_BUCKET_KEY = ("label", "length", "table", "route")
_IS_FINITE_SQL = "x IS NOT NULL AND abs(x) < double('inf')"
_IS_COMPARABLE_SQL = f"label IS NOT NULL AND forall(embedding, x -> {_IS_FINITE_SQL}) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class HashTables:
    """LSH index parameters. Probes of the routed hashes add shuffle volume, while probes of the last hash are cheap."""

    tables: int
    routed_hashes: int = 1
    routed_probes: int = 2
    last_probes: int = 8
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        block_rows: int = BLOCK_ROWS,
    ) -> "HashTables":
        """Choose enough hashes for a bucket of uniformly distributed vectors to fit in one block, and enough tables
        to reach `recall` for pairs exactly at `min_cosine`. More similar pairs have higher recall.

        After a random rotation only a pair's angle matters, so per-table recall is estimated from simulated pairs.
        """
        routed_hashes = max(
            1, math.ceil(math.log(max(1, n_vectors / block_rows), 2 * _AXES))
        )
        a, noise = np.random.default_rng(0).standard_normal(
            (2, _SIMULATED_PAIRS, routed_hashes + 1, _AXES)
        )
        table = cls(1, routed_hashes)
        a, b = table.nearest_vertices(a), table.nearest_vertices(
            min_cosine * a + math.sqrt(1 - min_cosine**2) * noise
        )
        table_recall = (np.count_nonzero(table.finds(a, b) | table.finds(b, a)) + 1) / (
            _SIMULATED_PAIRS + 2
        )
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - table_recall)), routed_hashes
        )

    @property
    def signature_shape(self) -> tuple[int, int, int]:
        return (
            self.tables,
            self.routed_hashes + 1,
            max(self.routed_probes, self.last_probes),
        )

    @property
    def routes_per_table(self) -> int:
        return self.routed_probes**self.routed_hashes

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vertices to probe for each vector, table and hash, nearest first."""
        return self.nearest_vertices(
            _apply_random_rotations(vectors, self.signature_shape[:2], self.seed)
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bit-packed sketch, using rotations independent of the hash functions."""
        rotated = _apply_random_rotations(
            vectors, (1, SKETCH_BITS // _AXES), self.seed + 1
        )
        return np.packbits(rotated.reshape(len(vectors), SKETCH_BITS) < 0, axis=1)

    def nearest_vertices(self, rotated: np.ndarray) -> np.ndarray:
        axes = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[
            ..., : self.signature_shape[2]
        ]
        return (2 * axes + (np.take_along_axis(rotated, axes, -1) < 0)).astype(np.int8)

    def routes(self, signatures: np.ndarray) -> np.ndarray:
        """Return a routing key for each combination of routed probes, per vector and table, home bucket first."""
        routes = np.zeros((len(signatures), self.tables, 1), np.int64)
        for hash_idx in range(self.routed_hashes):
            routes = (
                routes[..., None] * 2 * _AXES
                + signatures[:, :, hash_idx, None, : self.routed_probes]
            )
            routes = routes.reshape(len(signatures), self.tables, -1)
        return routes

    def finds(self, probing: np.ndarray, stored: np.ndarray) -> np.ndarray:
        """Return whether a vector probes another's bucket, given their signatures in one table. Shapes broadcast."""
        all_match = True
        for hash_idx, n_probes in enumerate(
            [self.routed_probes] * self.routed_hashes + [self.last_probes]
        ):
            hash_matches = False
            for probe in range(n_probes):
                hash_matches = hash_matches | (
                    probing[..., hash_idx, probe] == stored[..., hash_idx, 0].copy()
                )
            all_match = all_match & hash_matches
        return all_match


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.array(values, order="C")
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def _apply_random_rotations(
    vectors: np.ndarray, grid_shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Apply a grid of random rotations to each vector and return the first `_AXES` coordinates of each result."""
    padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
    rotated = np.pad(vectors, [(0, 0), (0, padded_dim - vectors.shape[1])]).T[
        :, None, None, :
    ]
    for signs in np.random.default_rng(seed).choice(
        [-1, 1], (_ROTATION_ROUNDS, padded_dim, *grid_shape)
    ):
        rotated = hadamard(rotated * signs[..., None])
    return rotated[:_AXES].swapaxes(0, -1)


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows of `vec_id`, `embedding` and `label`, returning each row's `n_links`, `component_id` and `kept`.

    Two rows are linked if they have the same label and vector length and their double-precision cosine similarity
    is at least `min_cosine`. There are no false positives; see `HashTables.sized_for` for false negatives. A
    component's id is its smallest `vec_id`, and rows with that id are marked `kept`.

    Rows with a null label, or a vector that is null, empty, all zeros or contains a null or non-finite value, have no
    links. Duplicate rows link to each other. `component_id` is null only if all ids in the component are null. Other
    columns are ignored, and empty input returns no rows. Exact duplicates are searched once, dense clusters of
    near-duplicates are linked through their centre, and other skewed buckets are split across tasks in blocks of
    `block_rows`.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    hash_exprs = (
        f"xxhash64({n}, label, embedding) AS {name}"
        for n, name in enumerate(_CONTENT_HASH_COLUMNS)
    )
    rows = vectors.selectExpr(
        "vec_id",
        "embedding",
        "label",
        f"{_IS_COMPARABLE_SQL} AS comparable",
        *hash_exprs,
    )
    comparable = rows.filter("comparable")
    sketch_miss_rate = (1 - recall) * _SCREENING_SHARE
    n_vectors = rows.agg(F.approx_count_distinct(_CONTENT_HASH_COLUMNS[0])).first()[0]
    index = HashTables.sized_for(
        n_vectors, min_cosine, recall + sketch_miss_rate, block_rows
    )
    nodes = _build_hashed_nodes(comparable, index)
    candidates = _prefilter_nodes(
        nodes,
        index,
        n_vectors,
        max_hamming_distance(min_cosine, sketch_miss_rate),
        block_rows,
    )
    candidate_vectors = _join_vectors(candidates, comparable)
    links = materialize(_find_links(candidate_vectors, index, min_cosine, block_rows))
    drop_materialized(candidates, candidate_vectors)
    components = (
        nodes.join(compute_component_ids(nodes, links.filter("node != root")), "node")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            *_CONTENT_HASH_COLUMNS,
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "component_id",
        )
    )
    keys = rows.selectExpr(
        "vec_id",
        *(f"if(comparable, {name}, NULL) AS {name}" for name in _CONTENT_HASH_COLUMNS),
    )
    return (
        join_lookup(keys, components, _CONTENT_HASH_COLUMNS, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _find_links(
    nodes: DataFrame, index: HashTables, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return edges from a `node` to a `root` in its component. Summing `n_links` by node gives its link count."""
    core_id = assign_core_ids(
        _explode_probes(nodes, index), _BUCKET_KEY, min_cosine, block_rows
    )
    if core_id is None:
        probes = _explode_probes(
            nodes.withColumn("core", F.lit(None).cast("long")), index
        ).withColumn("side", F.lit(0))
    else:
        nodes = materialize(nodes.withColumn("core", core_id))
        probes = exclude_intra_core_pairs(
            _explode_probes(nodes, index), _BUCKET_KEY, block_rows
        )
    cells = in_cells(probes, [*_BUCKET_KEY, "side"], block_rows)
    links = cells.applyInArrow(
        _make_cell_search(index, min_cosine), "node long, root long, n_links long"
    )
    return links if core_id is None else links.unionByName(build_core_links(nodes))


def _build_hashed_nodes(rows: DataFrame, index: HashTables) -> DataFrame:
    """Deduplicate to one `node` per distinct vector, with `copies`, `first_id` and hashes but no embedding."""

    def to_list_array(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values[0].size, values.ravel()
        )

    @F.arrow_udf("signature array<tinyint>, routes array<long>, sketch binary")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        signatures = np.empty((len(embeddings), *index.signature_shape), np.int8)
        sketches = np.empty((len(embeddings), SKETCH_BITS // 8), np.uint8)
        for indices in _batch_by_length(pc.list_value_length(embeddings).to_numpy()):
            vectors = to_scaled_matrix(embeddings.take(indices))
            signatures[indices], sketches[indices] = index.signatures(
                vectors
            ), index.sketches(vectors)
        sketch = unflatten_bytes(
            sketches.ravel(),
            np.arange(len(sketches) + 1) * sketches.shape[1],
            pa.large_binary(),
        )
        columns = [
            *map(to_list_array, (signatures, index.routes(signatures))),
            sketch.cast(pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "routes", "sketch"])

    return materialize(
        rows.withColumns(
            {"length": F.size("embedding"), "hashed": hash_embeddings("embedding")}
        )
        .groupBy(
            *_CONTENT_HASH_COLUMNS,
            "label",
            "length",
            "hashed.signature",
            "hashed.routes",
            "hashed.sketch",
        )
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _prefilter_nodes(
    nodes: DataFrame,
    index: HashTables,
    n_nodes: int,
    max_distance: int,
    block_rows: int,
) -> DataFrame:
    """Return the nodes that pass the sketch prefilter, setting `routes` entries with no candidate match to null."""
    _, n_hashes, probes_per_hash = index.signature_shape
    last_hash = F.expr(
        f"slice(signature, int((table + 1) * {n_hashes} - 1) * {probes_per_hash} + 1, {index.last_probes})"
    )
    probes = _explode_probes(nodes, index).select(
        *_BUCKET_KEY, "node", "probe", "stored", "sketch", last_hash.alias("vertices")
    )
    n_probes = n_nodes * index.tables * index.routes_per_table
    candidates = prefilter_probes(
        probes, _BUCKET_KEY, n_probes, max_distance, 2 * block_rows
    )
    return materialize(
        nodes.join(
            materialize(
                candidates.groupBy("node").agg(F.collect_list("probe").alias("probes"))
            ),
            "node",
        )
        .withColumn(
            "routes",
            F.expr(
                "transform(routes, (route, at) -> if(array_contains(probes, at), route, NULL))"
            ),
        )
        .select(
            *_CONTENT_HASH_COLUMNS,
            "node",
            "copies",
            "label",
            "length",
            "signature",
            "routes",
        )
    )


def _join_vectors(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    embeddings = join_lookup(
        rows.select(*_CONTENT_HASH_COLUMNS, "embedding"),
        nodes.select(*_CONTENT_HASH_COLUMNS, "node"),
        _CONTENT_HASH_COLUMNS,
    )
    return materialize(
        nodes.drop(*_CONTENT_HASH_COLUMNS).join(
            embeddings.drop(*_CONTENT_HASH_COLUMNS).dropDuplicates(["node"]), "node"
        )
    )


def _explode_probes(nodes: DataFrame, index: HashTables) -> DataFrame:
    n_routes = index.routes_per_table
    return (
        nodes.selectExpr("*", "posexplode(routes) AS (probe, route)")
        .filter("route IS NOT NULL")
        .selectExpr(
            "*",
            f"probe DIV {n_routes} AS table",
            "true AS probing",
            f"probe % {n_routes} = 0 AS stored",
        )
        .drop("routes")
    )


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    for length in np.unique(lengths):
        indices, batch_size = np.flatnonzero(lengths == length), max(
            1, _MAX_VALUES_PER_BATCH // max(_AXES, length)
        )
        yield from (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        )


def _make_cell_search(
    index: HashTables, min_cosine: float
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-cell search. It counts each pair once, in its first matching table, and skips intra-core pairs."""

    def search_cell(cell: pa.Table) -> pa.Table:
        table = cell["table"][0].as_py()
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        signatures = (
            pc.list_flatten(cell["signature"])
            .to_numpy()
            .reshape(len(nodes), *index.signature_shape)
        )
        a, b = np.flatnonzero(cell["probing"].to_numpy()), np.flatnonzero(
            cell["stored"].to_numpy()
        )
        core_or_node = np.where(
            cell["core"].is_null(), ~nodes, cell["core"].fill_null(0)
        )
        pairs = core_or_node[a, None] != core_or_node[b]
        pairs &= index.finds(signatures[a, None, table], signatures[b, table])
        a, b, pairs = _drop_empty_rows_and_columns(a, b, pairs)
        union_find = UnionFind(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        if len(a):
            pairs &= (nodes[a, None] < nodes[b]) | ~index.finds(
                signatures[b, None, table], signatures[a, table]
            ).T
        for prev_table in range(table):
            if len(a):
                pairs &= ~index.finds(
                    signatures[a, None, prev_table], signatures[b, prev_table]
                )
                pairs &= ~index.finds(
                    signatures[b, None, prev_table], signatures[a, prev_table]
                ).T
                a, b, pairs = _drop_empty_rows_and_columns(a, b, pairs)
        if len(a):
            left, right = (
                to_scaled_matrix(cell["embedding"].take(indices)) for indices in (a, b)
            )
            norms = np.outer(
                np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
            )
            pairs &= left @ right.T / norms >= min_cosine
            n_links[a] += pairs @ copies[b]
            n_links[b] += copies[a] @ pairs
            rows, columns = np.nonzero(pairs)
            union_find.link(a[rows], b[columns])
        linked = np.flatnonzero(n_links)
        return pa.table(
            {
                "node": nodes[linked],
                "root": nodes[union_find.roots[linked]],
                "n_links": n_links[linked],
            }
        )

    return search_cell


def _drop_empty_rows_and_columns(
    a: np.ndarray, b: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns of the `pairs` mask that contain no candidate pair."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return a[row_mask], b[column_mask], pairs[row_mask][:, column_mask]
