"""Test helpers for building small tables and comparing results as multisets of Python values."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.frames import create_metadata_df
from instep.model import ColumnSpec, Table, TableSpec

INVALID = object()


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a repartitioned DataFrame, so expressions run in tasks instead of being constant-folded."""
    return create_metadata_df(spark, rows, ddl).repartition(3)


def table(
    spark: SparkSession,
    column_types: dict[str, str],
    rows: Iterable[Sequence],
    name: str = "t",
    **spec_options: Any,
) -> Table:
    spec = TableSpec(
        name, [ColumnSpec(*column) for column in column_types.items()], **spec_options
    )
    return Table(spec, frame(spark, spec.ddl, rows))


def evaluate_expression(
    spark: SparkSession,
    build_expr: Callable[[Column], Column],
    values: Sequence,
    ddl: str = "string",
) -> list:
    """Apply a column expression to each value and return the results in input order."""
    df = frame(spark, f"place int, value {ddl}", enumerate(values))
    results = records(df.select("place", build_expr(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def records(rows: DataFrame | Table) -> list[dict[str, Any]]:
    return (rows.rows if isinstance(rows, Table) else rows).toArrow().to_pylist()


def count_rows(rows: DataFrame | Table | Iterable) -> Counter:
    """Count the occurrences of each distinct row, represented as a nested tuple."""
    return Counter(
        map(
            _to_hashable, records(rows) if isinstance(rows, DataFrame | Table) else rows
        )
    )


def assert_same_rows(actual: DataFrame | Table | Iterable, expected: Iterable) -> None:
    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    unexpected = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nlacking: {missing}"


def require_test_data_dir(name: str) -> str:
    """Return a subdirectory of TEST_DATA_DIR, or skip the test if the variable is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def landed(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Read a raw Parquet input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def readable_inserts(data_dir: str) -> list[dict[str, Any]]:
    """Return insert messages whose payload is a JSON object, with the parsed object in `record`."""
    messages = landed(data_dir, "sync_messages")
    decoded = (
        {**m, "record": decode(m["payload"])} for m in messages if m["kind"] == "insert"
    )
    return [message for message in decoded if isinstance(message["record"], dict)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def newest(
    rows: Iterable[dict], key_columns: Sequence[str], version_column: str
) -> list[dict]:
    sorted_rows = sorted(rows, key=lambda row: row[version_column])
    return list(
        {tuple(row[name] for name in key_columns): row for row in sorted_rows}.values()
    )


def decode(text: str | None) -> Any:
    """Parse strict JSON without losing numeric precision. Return INVALID if parsing fails."""
    try:
        return json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return INVALID


def get_typed_value(document: Any, *path: str | int, kind: type = str) -> Any:
    """Return the value at `path` if its type is exactly `kind`, otherwise None."""
    for segment in path:
        if isinstance(document, list):
            document = dict(enumerate(document))
        document = document.get(segment) if isinstance(document, dict) else None
    return document if type(document) is kind else None


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_to_hashable, value))
