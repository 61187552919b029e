"""Small test corpora and related helpers. All texts defined here are synthetic."""

import io
import random
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, rows_of

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row text_hash fingerprint component segment slot size rate rated draw weight suspects owned "
    "shard ids start score verdict value key lines symbols listed_id a.b vector salt part term n "
    "host wrapper shape found"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "É é İ ß no-break em　wide\x85next\x1cseparator",
    "emoji 🌊⛵ and 漢字かな, it's \x00 null",
    "1234 ... !!!",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ra ti bo"
) -> str:
    """Generate `n_words` random words of one to four syllables each."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that could collide with an operator's internal ones."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def write_table(
    spark: SparkSession, data_dir, name: str, rows: Iterable[tuple], schema: str
) -> str:
    """Write the rows and the conflicting columns as the input table `name`, and return `data_dir`."""
    documents(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns and rows as a DuckDB query on the sample corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(rows_of(result), expected.fetchall())
