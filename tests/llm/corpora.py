"""Small synthetic corpora and shared test helpers."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, records, collect_rows

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "st", "wh", "ea"],
    "south": ["ci", "ón", "ar", "ue", "ña", "os", "que", "ll"],
    "east": ["жи", "ра", "но", "ст", "ов", "ще"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\r",
    "x",
    "12 34",
    "Ünï çö 🛰\xa0\u2003 ÀB",
    "a\x00b c\x00",
    "\none\n\n",
    "y" * 70_000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "found",
    "FOUND_",
    "verdict",
    "repeats",
    "duplicate",
    "row",
    "count",
    "digest",
    "place",
    "id",
    "a.b",
    "key",
]
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, language: str = "north") -> str:
    separators = [" "] * 12 + [". ", ", ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in words(rng, word_count, language)
    ).strip()


def table(
    texts: list, languages: list | None = None, ids: list | None = None
) -> pa.Table:
    columns = [
        ids or range(len(texts)),
        texts,
        languages or [None] * len(texts),
        [None] * len(texts),
    ]
    return pa.table(
        [*map(list, columns), [None if text is None else len(text) for text in texts]],
        schema=DOCUMENTS_SCHEMA,
    )


def documents(
    spark, texts: list, languages: list | None = None, ids: list | None = None
):
    """Build a documents DataFrame with an extra column for each name in CONFLICTING_COLUMN_NAMES."""
    arrow_table = table(texts, languages, ids)
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array(["kept"] * len(texts), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def assert_rows_processed_independently(operator, docs) -> None:
    """Assert that duplicate rows and rows with a null ID produce the same results as the original rows."""
    duplicated_docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    baseline_rows = collect_rows(operator(docs))
    assert_same_rows(
        collect_rows(operator(duplicated_docs)),
        baseline_rows * 2 + [(None, *row[1:]) for row in baseline_rows],
    )


def index_by_id(result, key: str = "doc_id") -> dict:
    return {getattr(row, key): row for row in records(result)}


def run_duckdb_query(data_dir: Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()
