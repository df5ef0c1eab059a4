"""Jobs that export a flow's dependencies and runs for other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    posexplode_outer,
    size,
    to_json,
)

from nightlag.jobs import JobResult
from nightlag.plans import definitions, dependencies, flow_files
from nightlag.plans import runs as run_history
from nightlag.settings import EXPORTED_RUNS
from nightlag.sources import filesystem
from nightlag.sources.files import Files, read_files
from nightlag.sources.scratch import pin, write_table
from nightlag.sources.sinks import write_text_files

# The jobs to analyse: a sequence of job names, or a DataFrame with a ``root_job`` column.
Targets = DataFrame | Sequence[str]


def as_targets(spark: SparkSession, targets: Targets) -> DataFrame:
    """Validate the targets and return them as a DataFrame with a single ``root_job`` column."""
    if isinstance(targets, DataFrame):
        if "root_job" not in targets.columns:
            raise ValueError("the table of targets has no column root_job")
        return targets.select("root_job").dropna()
    names = [targets] if isinstance(targets, str) else list(targets or [])
    if not names or not all(isinstance(name, str) and name for name in names):
        raise ValueError("the targets must be one or more job names")
    return spark.range(1).select(explode(lit(names)).alias("root_job"))


def crawl_to_lists(
    spark: SparkSession, definition_files: Files, targets: Targets, output: str
) -> JobResult:
    """Crawl each target's dependencies from condition lines and write its job list, parent map and edge list."""
    folder = filesystem.generate_folder_path(output, "crawl")
    trees = _crawl(spark, definition_files, targets, definitions.condition_parents)
    write_text_files(flow_files.format_list_file_lines(trees), folder)
    return JobResult(trees.withColumn("parents", array_join("parents", " ")), folder)


def crawl_to_json(
    spark: SparkSession, definition_files: Files, targets: Targets, output: str
) -> JobResult:
    """Crawl each target's dependencies using loose parent matching and write them as JSON ``{job: [parents]}``.

    Returns one row per target, job and parent. A job without parents gets a single row with ``parent_no`` 0.
    """
    folder = filesystem.generate_folder_path(output, "dependency_maps")
    trees = _crawl(spark, definition_files, targets, definitions.loose_parents)
    write_text_files(flow_files.format_json_file_lines(trees), folder)
    entries = trees.select(
        "root_job", "job", posexplode_outer("parents").alias("parent_no", "parent")
    )
    return JobResult(
        entries.withColumn("parent_no", coalesce(col("parent_no") + 1, lit(0))), folder
    )


def export_parent_map(edges: DataFrame, output: str) -> JobResult:
    """Write the full dependency graph as JSON Lines, with one ``{job: [parents]}`` object per job."""
    folder = filesystem.generate_folder_path(output, "parent_map")
    parent_lists = pin(dependencies.build_parent_lists(edges)).rows
    parent_lists.select(to_json(create_map("job", "parents"))).write.text(folder)
    count = size("parents").cast("bigint")
    names = array_join("parents", " ")
    return JobResult(
        parent_lists.select("job", count.alias("parent_count"), names.alias("parents")),
        folder,
    )


def export_lineage_runs(
    edges: DataFrame,
    runs: DataFrame,
    targets: Targets,
    output: str,
    count: int = EXPORTED_RUNS,
) -> JobResult:
    """Write the latest ``count`` runs of every job in each target's lineage as a Parquet table."""
    folder = filesystem.generate_folder_path(output, "lineage_runs")
    latest_runs = run_history.get_latest_n_runs(runs, count)
    lineage = dependencies.build_lineages(
        edges, as_targets(edges.sparkSession, targets)
    )
    return JobResult(
        write_table(
            dependencies.join_to_lineages(lineage.drop("hops"), latest_runs), folder
        ).rows,
        folder,
    )


def _crawl(
    spark: SparkSession, files: Files, targets: Targets, rule: definitions.ParentRule
) -> DataFrame:
    return pin(
        dependencies.crawl(read_files(spark, files), as_targets(spark, targets), rule)
    ).rows
