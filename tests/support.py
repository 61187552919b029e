"""Shared test helpers for building small input tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keelbook.session import MAX_GROUP_ROWS
from keelbook.sources.schema import EXTRACTS, FORM_REQUESTS, LOAD_ROWS

INPUT_TABLES = (*EXTRACTS, FORM_REQUESTS, LOAD_ROWS)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(8,6)": pa.decimal128(8, 6),
    "decimal(9,6)": pa.decimal128(9, 6),
    "array<string>": pa.list_(pa.string()),
    "array<struct<country_name:string,max_length:decimal(5,2)>>": pa.list_(
        pa.struct({"country_name": pa.string(), "max_length": pa.decimal128(5, 2)})
    ),
}

# DuckDB-to-Spark type names, where they differ. DuckDB sums integers as 128-bit HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}

Tables = Mapping[str, list[dict]]


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-05-31, so `day(1)` is 2024-06-01."""
    return date(2024, 5, 31) + timedelta(offset)


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all input tables as Parquet. Rows use internal column names; omitted ones are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = pa.schema(
            {field.name: _ARROW_TYPES[field.type] for field in table.fields}
        )
        rows = pa.Table.from_pylist(tables.get(table.name, []), schema)
        pq.write_table(
            rows.rename_columns(table.stored_columns),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def read_tables(data_dir: str) -> Tables:
    """Read all input tables as lists of rows with internal column names, keeping duplicates."""
    return {
        table.name: pq.read_table(
            f"{data_dir}/{table.name}.parquet", columns=table.stored_columns
        )
        .rename_columns(table.columns)
        .to_pylist()
        for table in INPUT_TABLES
    }


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables and return its column names and rows."""
    with _connect_duckdb(data_dir).cursor() as cursor:
        result = cursor.sql(sql)
        return result.columns, result.fetchall()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create(table.name)
    return connection


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, in the order Spark returns them."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def split_floats(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    actual_rows = sorted(map(split_floats, actual))
    expected_rows = sorted(map(split_floats, expected))
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} rows too many, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )
    for (row, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        for a, b in zip(actual_floats, expected_floats, strict=True):
            assert math.isclose(
                a, b, rel_tol=1e-8, abs_tol=1e-6
            ), f"{a} is not {b} in {row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    with _connect_duckdb(data_dir).cursor() as cursor:
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in cursor.sql(sql).types
        ]
    assert result.dtypes == list(zip(columns, types))
    assert_same_rows(rows_of(result), rows)


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session whose configuration is isolated from other tests."""
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def new_session_with_group_limit(spark: SparkSession, max_rows: int) -> SparkSession:
    """Create a session with a group size limit, so even small groups can trigger skew handling."""
    return new_session_with_conf(spark, {MAX_GROUP_ROWS: str(max_rows)})
