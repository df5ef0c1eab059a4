"""Load independent flows, each with its own edge list and run export.

In this module, ``job`` is a composite key: a struct of ``flow`` and ``name``. This lets all flows be
processed in a single analysis without their job names colliding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct

from nightlag.functions.text import null_if_empty
from nightlag.operators.skew import join_lookup
from nightlag.plans import flow_files, run_reports

# Matches the folder name of a root's run export; the timestamp format is yyyyMMdd_HHmmss.
_EXPORT_FOLDER_PATTERN = r"(?s)\Aruns_(.+)_\d{8}_\d{6}\z"


def filter_edge_list_files(files: DataFrame) -> DataFrame:
    """Return the edge list files in ``deps_<root>`` folders."""
    return files.filter(
        (col("file_name") == flow_files.EDGE_LIST) & _extract_flow_name().isNotNull()
    )


def targets(edge_files: DataFrame) -> DataFrame:
    """Return the root job of each flow, including flows with an empty edge list."""
    return edge_files.select(
        _build_job_key(_extract_flow_name(), _extract_flow_name()).alias("root_job")
    )


def edges(edge_files: DataFrame) -> DataFrame:
    """Parse the dependency edges of each flow."""
    endpoints = (
        _build_job_key(_extract_flow_name(), col(column)).alias(column)
        for column in ("job", "parent")
    )
    return flow_files.parse_dependency_lists(edge_files).select(*endpoints)


def runs(report_files: DataFrame, roots: DataFrame) -> DataFrame:
    """Parse the runs in each flow's latest export. Older exports are not parsed."""
    latest_exports = (
        report_files.groupBy(
            null_if_empty(regexp_extract("folder", _EXPORT_FOLDER_PATTERN, 1)).alias(
                "flow"
            )
        )
        .agg(F.max("folder").alias("folder"))
        .join(roots.select("root_job.flow"), "flow", "left_semi")
    )
    latest_files = join_lookup(
        report_files, latest_exports.select("folder"), ["folder"], "left_semi"
    )
    flow = regexp_extract("folder", _EXPORT_FOLDER_PATTERN, 1)
    return run_reports.runs(run_reports.parse_block_entries(latest_files)).withColumn(
        "job", _build_job_key(flow, col("job"))
    )


def flatten_job_keys(df: DataFrame) -> DataFrame:
    """Replace composite job keys with plain job names and set ``root_job`` to the flow name."""
    flow = col("root_job.flow" if "root_job" in df.columns else "job.flow")
    name_columns = {
        column: col(column)["name"]
        for column in ("job", "path")
        if column in df.columns
    }
    return df.select(flow.alias("root_job"), *df.drop("root_job").columns).withColumns(
        name_columns
    )


def _extract_flow_name() -> Column:
    return flow_files.extract_crawl_root(col("folder"))


def _build_job_key(flow: Column, name: Column) -> Column:
    return struct(flow.alias("flow"), name.alias("name"))
