"""Shared test helpers."""

from __future__ import annotations

import contextlib
import datetime as dt
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.skew import MAX_GROUP_ROWS_SETTING
from footfall.sources.tables import SCHEMAS
from footfall.storage.scratch import SMALL_INPUT_SETTING

# Forces small test inputs through the code paths for large, skewed tables.
LARGE_INPUT_SETTINGS = {SMALL_INPUT_SETTING: "0", MAX_GROUP_ROWS_SETTING: "24"}

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def parse_datetime(text: str) -> dt.datetime:
    """Parse an ISO 8601 string into a datetime."""
    return dt.datetime.fromisoformat(text)


def on(text: str) -> dt.date:
    """Parse an ISO 8601 string into a date."""
    return dt.date.fromisoformat(text)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any] | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_arrow_table(schema, rows), StructType.fromDDL(schema))


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using a raw table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to `folder` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under `root` from a mapping of relative paths to lines."""
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(root)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in `folder` with DuckDB and return Spark-style dtypes and result rows."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    schema = conn.execute(f"DESCRIBE {query}").fetchall()
    dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]
    return dtypes, conn.execute(query).fetchall()


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame's column names, types and rows match a SQL query's result."""
    dtypes, rows = run_sql(folder, query)
    assert actual.dtypes == dtypes, f"{actual.dtypes} != {dtypes}"
    assert_rows(actual, rows)


def assert_rows(actual: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the DataFrame has the expected rows, ignoring order and float rounding error."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(_is_close(a, b) for a, b in zip(row, expected_row, strict=True))
        assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _arrow_table(schema: str, rows: Iterable[Sequence[Any] | dict]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return str(list(map(str, non_floats))), [
        value for value in row if isinstance(value, float)
    ]


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
