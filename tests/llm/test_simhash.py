import random

import pytest
import xxhash

from blocktime.llm import simhash
from blocktime.llm.queries import simhash_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    generate_text,
    smallest_reachable,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_groups(ids: list, hashes: list[int], max_distance: int) -> list:
    pairs = ((a, b) for a in range(len(ids)) for b in range(a))
    return smallest_reachable(
        ids,
        [
            (a, b)
            for a, b in pairs
            if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
        ],
    )


def test_query_matches_brute_force_reference(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in docs]
    hashes = [reference_fingerprint(text) for _, text in docs]
    expected = zip(
        ids, (f"{bits:016x}" for bits in hashes), reference_groups(ids, hashes, 4)
    )
    assert_same_rows(simhash_near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "distance, segments, block_rows",
    [(4, 3, 64), (4, 2, 512), (0, 3, 8192), (7, 4, 8192)],
)
def test_clusters_match_reference_across_blocking_settings(
    spark, distance, segments, block_rows
):
    rng = random.Random(distance)

    def flip_bits(bits: int, n: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    centres = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    boundary_cases = [
        flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    hashes = (
        centres
        + boundary_cases
        + [flip_bits(centres[0], rng.randint(0, 5)) for _ in range(250)]
    )
    ids = rng.sample(range(10_000), len(hashes))
    signed_hashes = [bits - (bits >> 63 << 64) for bits in hashes]
    df = spark.createDataFrame(
        list(zip(ids, signed_hashes)), "doc_id long, fingerprint long"
    )
    clusters = simhash.cluster_fingerprints(df, distance, segments, block_rows)
    assert_same_rows(
        clusters, zip(ids, signed_hashes, reference_groups(ids, hashes, distance))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(seed, 2000) for seed in range(4))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (9, None),
        (8, ""),
    ]
    deduplicated = simhash.deduplicate_by_simhash(make_documents(spark, rows))
    expected = [(3, a + " more"), (7, b), (7, c), (None, d), (8, "")]
    assert_same_rows(deduplicated, [(*row, *CONFLICTING_COLUMNS) for row in expected])
