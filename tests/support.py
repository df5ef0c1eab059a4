"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightlag.sources import filesystem, scratch, store
from nightlag.sources.tables import FILES_SCHEMA, INPUT_SCHEMAS, table_path


def data_dir(name: str) -> str:
    """Return the path to a test dataset directory, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows, padding short rows with nulls."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_file_rows(files: Mapping[str, str | tuple[str, datetime]]) -> list[tuple]:
    """Build ``FILES_SCHEMA`` rows from a mapping of ``folder/name`` to text or ``(text, modified_at)``."""
    rows = []
    for path, content in files.items():
        body, modified_at = (
            (content, datetime(2025, 1, 1)) if isinstance(content, str) else content
        )
        rows.append((path, *path.split("/"), modified_at, body))
    return rows


def make_files_df(
    spark: SparkSession, files: Mapping[str, str | tuple[str, datetime]]
) -> DataFrame:
    """Build a ``FILES_SCHEMA`` DataFrame; see ``make_file_rows`` for the input format."""
    return table(spark, FILES_SCHEMA, make_file_rows(files))


def write_files(root: Path, files: Mapping[str, str | tuple[str, datetime]]) -> str:
    """Write text files verbatim under ``root``, with optional modification times, and return the root path."""
    for name, content in files.items():
        body, modified_at = (
            (content, datetime.now()) if isinstance(content, str) else content
        )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())
        os.utime(root / name, (modified_at.timestamp(),) * 2)
    return str(root)


def write_parquet(path: Path | str, schema: str, rows: Iterable[Sequence]) -> str:
    """Write one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stopping_before_publishing() -> AbstractContextManager[None]:
    """Inject a failure after data is written but before it is published, and assert that the block raises."""
    return _inject_publish_failure(lambda *_: None)


def stopping_after_publishing() -> AbstractContextManager[None]:
    """Inject a failure right after a change is published, and assert that the block raises."""
    return _inject_publish_failure(filesystem.publish_text)


@contextmanager
def _inject_publish_failure(publish: Callable[..., None]) -> Iterator[None]:
    def publish_and_raise(*args: object) -> None:
        publish(*args)
        raise InterruptedError("stopped by the test")

    with patch.object(filesystem, "publish_text", publish_and_raise), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def watching_writes() -> Iterator[list[tuple[str, scratch.MaterializedTable]]]:
    """Record the physical plan and resulting table of every scratch or store write within the block."""
    writes = []
    original_write_table = scratch.write_table

    def record_write(
        df: DataFrame, *args: object, **kwargs: object
    ) -> scratch.MaterializedTable:
        plan = get_physical_plan(df)
        materialized = original_write_table(df, *args, **kwargs)
        writes.append((plan, materialized))
        return materialized

    with patch.object(scratch, "write_table", record_write), patch.object(
        store, "write_table", record_write
    ):
        yield writes


def collect_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect a DataFrame or an iterable of rows into a list of plain tuples."""
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)}"


def run_duckdb_query(sql: str, input_dir: str, columns: Sequence[str]) -> list[tuple]:
    """Run a DuckDB query over the tables in ``input_dir``; the result must have exactly the given columns."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = table_path(input_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        result = connection.sql(sql)
        assert sorted(result.columns) == sorted(columns)
        return result.select(*columns).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as its DuckDB reference query."""
    assert_same_rows(result, run_duckdb_query(sql, input_dir, result.columns))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=2e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares rounded numbers first, so floating-point noise does not override later columns."""

    def make_value_key(value: object, precision: int) -> tuple:
        if isinstance(value, float | int):
            return (
                0,
                float(f"{value * math.pi:.{precision}g}") if abs(value) > 1e-8 else 0.0,
            )
        return (1, repr(value))

    return tuple(make_value_key(value, 7) for value in row) + tuple(
        make_value_key(value, 17) for value in row
    )
