"""Queries on job lineage and the structure of the dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import exports
from nightlag.plans import dependencies
from nightlag.queries import flow_sql as sql
from nightlag.queries import text_sql
from nightlag.queries.inputs import edges, runs, targets
from nightlag.sources.scratch import get_shared_dir
from nightlag.sources.tables import read_table


def dependency_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each stored dependency, including duplicates from repeated loads."""
    return dependencies.count_edge_occurrences(edges(spark, data_dir))


DEPENDENCY_LISTING_SQL = (
    "SELECT job, parent, count(*) AS copies FROM job_dependencies GROUP BY ALL"
)


def adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full graph as a JSON adjacency list that maps every job to its parents."""
    return exports.export_parent_map(edges(spark, data_dir), get_shared_dir(spark)).rows


ADJACENCY_LIST_SQL = """
    SELECT job, count(parent) AS parent_count, coalesce(string_agg(parent, ' ' ORDER BY parent), '') AS parents
    FROM (FROM job_dependencies UNION SELECT parent, NULL FROM job_dependencies) GROUP BY job"""


def source_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source jobs, which have no upstream dependencies."""
    return dependencies.sources(edges(spark, data_dir), targets(spark, data_dir))


SOURCE_JOBS_SQL = """
    SELECT parent AS job, count(child) AS child_count
    FROM (SELECT parent, job AS child FROM job_dependencies UNION SELECT root_job, NULL FROM flow_targets)
    WHERE parent NOT IN (SELECT job FROM job_dependencies) GROUP BY parent"""


def upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target with all of its direct and transitive dependencies."""
    return dependencies.build_lineages(edges(spark, data_dir), targets(spark, data_dir))


UPSTREAM_LINEAGE_SQL = f"""
    SELECT origin AS root_job, node AS job, hops
    FROM {sql.min_hops_sql("FROM flow_targets", "SELECT job, parent FROM job_dependencies")}"""


def sources_reaching_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source jobs in each target's upstream lineage."""
    return dependencies.get_lineage_sources(
        edges(spark, data_dir), targets(spark, data_dir)
    )


SOURCES_REACHING_TARGET_SQL = f"""
    SELECT root_job, job AS source_job FROM {sql.LINEAGES} ANTI JOIN job_dependencies USING (job)"""


def downstream_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs downstream of each source job, which would be delayed if that source ran late."""
    graph = edges(spark, data_dir)
    return dependencies.find_descendants(graph, dependencies.sources(graph))


_SOURCES = "SELECT parent FROM job_dependencies EXCEPT SELECT job FROM job_dependencies"

DOWNSTREAM_JOBS_SQL = f"""
    SELECT origin AS source_job, node AS job, hops
    FROM {sql.min_hops_sql(_SOURCES, "SELECT parent, job FROM job_dependencies")} WHERE hops > 0"""


def lineage_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each target's upstream subgraph from the stored edges."""
    return dependencies.get_lineage_edges(
        edges(spark, data_dir), targets(spark, data_dir)
    )


LINEAGE_SUBGRAPH_SQL = f"SELECT DISTINCT root_job, job, parent FROM {sql.LINEAGES} JOIN job_dependencies USING (job)"


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of jobs with circular dependencies, which block critical path analysis."""
    return dependencies.find_cycles(edges(spark, data_dir))


DEPENDENCY_CYCLES_SQL = f"""{sql.critical_path_ctes()}
    SELECT there.job, min(there.ancestor) AS group_job, count(*) AS group_size
    FROM upstream there JOIN upstream back ON back.job = there.ancestor AND back.ancestor = there.job
    GROUP BY there.job"""


def blocking_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cycles that must be broken before each blocked target's critical path can be computed."""
    return dependencies.blocking_cycles(
        edges(spark, data_dir), targets(spark, data_dir)
    )


BLOCKING_CYCLES_SQL = f"""
    SELECT root_job, group_job, group_size, min(hops) AS hops
    FROM ({UPSTREAM_LINEAGE_SQL}) JOIN ({DEPENDENCY_CYCLES_SQL}) USING (job) GROUP BY ALL"""


def export_lineage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 30 runs of every job in each target's lineage."""
    tables = (read(spark, data_dir) for read in (edges, runs, targets))
    return exports.export_lineage_runs(*tables, get_shared_dir(spark)).rows


EXPORT_LINEAGE_RUNS_SQL = (
    f"SELECT * FROM {sql.LINEAGES} JOIN {sql.latest_runs_sql(30)} USING (job)"
)


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness per target by counting lineage jobs with no definition, run report or duration."""
    files = (
        read_table(spark, data_dir, name) for name in ("job_definitions", "run_reports")
    )
    return dependencies.compute_lineage_coverage(
        upstream_lineage(spark, data_dir), *files, runs(spark, data_dir)
    )


LINEAGE_COVERAGE_SQL = f"""
    SELECT root_job, count(*) AS lineage_jobs,
           count(*) FILTER (job || '_def.txt' NOT IN (SELECT file_name FROM job_definitions)) AS without_definition,
           count(*) FILTER (job NOT IN (SELECT job FROM {text_sql.REPORTS})) AS without_report,
           count(*) FILTER (job NOT IN (SELECT job FROM job_runs WHERE duration_seconds IS NOT NULL))
               AS without_duration
    FROM {sql.LINEAGES} GROUP BY root_job"""


def _crawled_trees_sql(parents_expr: str) -> str:
    latest_definitions = text_sql.newest_definitions(parents_expr)
    reachable_jobs = sql.min_hops_sql(
        "FROM flow_targets", f"SELECT job, unnest(parents) FROM {latest_definitions}"
    )
    return f"""(
        SELECT origin AS root_job, node AS job, hops, coalesce(parents, []) AS names
        FROM {reachable_jobs} LEFT JOIN {latest_definitions} ON job = node)"""


def crawl_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each target's dependency tree from the definitions' condition lines, and write its three text files."""
    files = read_table(spark, data_dir, "job_definitions")
    return exports.crawl_to_lists(
        spark, files, targets(spark, data_dir), get_shared_dir(spark)
    ).rows


CRAWL_DEPENDENCIES_SQL = f"""
    SELECT root_job, job, hops, coalesce(array_to_string(names, ' '), '') AS parents
    FROM {_crawled_trees_sql(text_sql.CONDITION_PARENTS)}"""


def export_dependency_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each target's dependency tree using lenient definition parsing, and write it as a JSON map."""
    files = read_table(spark, data_dir, "job_definitions")
    return exports.crawl_to_json(
        spark, files, targets(spark, data_dir), get_shared_dir(spark)
    ).rows


EXPORT_DEPENDENCY_JSON_SQL = f"""
    WITH trees AS {_crawled_trees_sql(text_sql.LOOSE_PARENTS)}
    SELECT root_job, job, generate_subscripts(names, 1)::INT AS parent_no, unnest(names) AS parent FROM trees
    UNION ALL SELECT root_job, job, 0, NULL FROM trees WHERE len(names) = 0"""


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges added or removed in each job's latest definition relative to the append-only dependency table."""
    return dependencies.drift(
        edges(spark, data_dir), read_table(spark, data_dir, "job_definitions")
    )


DEPENDENCY_DRIFT_SQL = f"""
    WITH newest AS {text_sql.newest_definitions(text_sql.CONDITION_PARENTS)},
    defined AS (SELECT job, unnest(parents) AS parent FROM newest)
    SELECT *, 'added' AS drift FROM (FROM defined EXCEPT FROM job_dependencies)
    UNION ALL SELECT *, 'removed' FROM (FROM job_dependencies EXCEPT FROM defined) SEMI JOIN newest USING (job)"""
