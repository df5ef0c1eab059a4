"""Readers for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightlag.jobs.ingest import register_existing_tables
from nightlag.plans.measurements import as_measurements
from nightlag.sources.scratch import new_work_dir
from nightlag.sources.tables import read_table, table_path


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements from the grid database."""
    return as_measurements(read_table(spark, data_dir, "calc_statistics"))


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements from the CSV dump."""
    return read_table(spark, data_dir, "instrument_data")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch summaries from the grid metering feed."""
    return read_table(spark, data_dir, "batch_feed")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored job dependencies."""
    return read_table(spark, data_dir, "job_dependencies")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored job runs."""
    return read_table(spark, data_dir, "job_runs")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target jobs for flow analysis."""
    return read_table(spark, data_dir, "flow_targets")


def read_crawl_files(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """Read the output files named ``file_name`` from previous crawls."""
    return read_table(spark, data_dir, "flow_files").filter(
        col("file_name") == file_name
    )


def create_seeded_store(spark: SparkSession, data_dir: str) -> str:
    """Create a store seeded with the existing dependencies and runs, and return its location."""
    location = new_work_dir(spark, "tables")
    register_existing_tables(
        spark,
        location,
        table_path(data_dir, "job_dependencies"),
        table_path(data_dir, "job_runs"),
    )
    return location
