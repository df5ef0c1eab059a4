"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in the data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

MEASUREMENTS_SCHEMA = (
    "eod_date date, phase string, sec_id string, num_calls bigint, cpu_time double"
)
BATCHES_SCHEMA = "eod_date date, phase string, total_grid_calls bigint, cpu_time_seconds double, cnt bigint"
EDGES_SCHEMA = "job string, parent string"
RUNS_SCHEMA = (
    "job string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double, "
    "status string, eligible_time timestamp_ntz"
)
# A run, plus its source report and its run number within that report.
REPORTED_RUNS_SCHEMA = (
    f"{RUNS_SCHEMA}, modified_at timestamp_ntz, file_path string, run_no int"
)
LOGS_SCHEMA = "file_path string, job string, run_date timestamp_ntz, log_text string"
FILES_SCHEMA = "file_path string, folder string, file_name string, modified_at timestamp_ntz, body string"

INPUT_SCHEMAS = {
    "calc_statistics": "eod_date timestamp_ntz, phase string, sec_id string, calls bigint, cpu_time double",
    "instrument_data": MEASUREMENTS_SCHEMA,
    "batch_feed": BATCHES_SCHEMA,
    "flow_targets": "root_job string",
    "job_dependencies": EDGES_SCHEMA,
    "job_runs": RUNS_SCHEMA,
    "csv_uploads": FILES_SCHEMA,
    "job_definitions": FILES_SCHEMA,
    "run_reports": FILES_SCHEMA,
    "log_files": FILES_SCHEMA,
    "flow_files": FILES_SCHEMA,
    "run_histories": FILES_SCHEMA,
}

# By default, Spark's file stream source silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Maps lowercased source column names to the standard measurement column names.
_SOURCE_COLUMN_MAPPING = {
    "eoddate": "eod_date",
    "secid": "sec_id",
    "calls": "num_calls",
    "cputime": "cpu_time",
}


def standard_name(column: str) -> str:
    """Map a source column name to its name in ``MEASUREMENTS_SCHEMA``."""
    return _SOURCE_COLUMN_MAPPING.get(column.lower(), column.lower())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table as a file stream, with source options such as ``maxBytesPerTrigger``."""
    # A file stream accepts a directory or a glob, but not a single file; the braces turn the path into a glob.
    return stream_parquet(
        spark, table_path(data_dir, f"{{{name}}}"), INPUT_SCHEMAS[name], options
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files at a path, regardless of how old their modification times are."""
    return (
        spark.readStream.schema(schema)
        .options(**{**_MAX_FILE_AGE_OPTIONS, **(options or {})})
        .parquet(path)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match a schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)
