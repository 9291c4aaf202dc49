"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key count block digest id slice head node size words group value new stays KEPT "
    "stratum draw room start found random encoded _bloom_page _salt a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ID, text and, optionally, language and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in padded_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as a literal value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert a non-empty result with conflicting columns unchanged, ignoring ``overwritten``."""
    names = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert {tuple(row[name] for name in names) for row in result_df.collect()} == {
        tuple(names)
    }


def generate_random_words(seed: int, word_count: int) -> list[str]:
    """Generate words of random letters, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
        for _ in range(word_count)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return edge cases: nulls, empty and long texts, special characters, duplicate rows and IDs."""
    base_text = " ".join(generate_random_words(1, 60))
    other_text = " ".join(generate_random_words(2, 60))
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, base_text, None, None),
        (4, base_text, None, None),
        (5, base_text.replace(" ", " \n", 7), "en", "web"),
        (None, base_text, "en", "web"),
        (None, other_text, "en", "web"),
        (None, None, None, None),
        (6, "one", "en", "web"),
        (6, "two words", "en", "web"),
        (7, "ONE", "en", "web"),
        (8, "É é\xa0x   \x1c \x85 \x00 \x01 😀 ▁ 漢字 ", "fr", "web"),
        (-9, " ".join(generate_random_words(3, 60_000)), "en", "books"),
    ]


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents table as tuples of ID, text, language and source."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_corpus_sql(
    result_df: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that columns and rows match DuckDB's result for ``statement`` on the corpus tables."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
