"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "ids",
    "spans",
    "counts",
    "kept",
    "score",
    "words",
    "factor",
    "content",
    "block",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve zu da fe"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Two  WORDS\n"),
    (6, "İSTANBUL ΟΔΟΣ Straße ǅ é ﬁ K 世界 😀 a b   c\x1fd \x00 \u0085 end"),
    (
        7,
        "it's  we'LL 12 345,6 <|endoftext|>  <|startoftext|>x<|ENDOFTEXT|> </w> a\n <|endoftext|>\n\n z  ",
    ),
    (8, "same line\nsame line\n\n \nsame line\r\nother a b c a b c a b"),
    (9, generate_text(9, 30_000)),
    (10, "a" * 5_000 + "b" + "ab" * 3_000),
    (11, generate_text(11, 80)),
    (11, generate_text(11, 80)),
    (11, generate_text(12, 80)),
    (None, generate_text(11, 80)),
    (None, generate_text(13, 80)),
    (-5, "12345 !!! 67"),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def smallest_reachable(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component. `edges` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
