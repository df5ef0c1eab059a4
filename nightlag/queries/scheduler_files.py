"""Queries that parse scheduler exports and the output files of previous crawls."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import loading
from nightlag.plans import definitions, flow_files, run_reports
from nightlag.queries import text_sql as sql
from nightlag.queries.inputs import read_crawl_files
from nightlag.sources.files import spread
from nightlag.sources.scratch import get_shared_dir
from nightlag.sources.tables import read_table

_NAMED_PARENTS = "file_path, generate_subscripts(parents, 1)::INT AS parent_no, job, unnest(parents) AS parent"


def extract_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parent jobs with the loose rule: every ``s(...)`` and ``f(...)`` argument anywhere in a definition."""
    return _extract_parents_by_rule(spark, data_dir, definitions.loose_parents)


EXTRACT_PARENTS_SQL = (
    f"SELECT {_NAMED_PARENTS} FROM {sql.definitions(sql.LOOSE_PARENTS)}"
)


def extract_condition_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parent jobs from the success and failure dependencies in each definition's condition lines."""
    return _extract_parents_by_rule(spark, data_dir, definitions.condition_parents)


EXTRACT_CONDITION_PARENTS_SQL = (
    f"SELECT {_NAMED_PARENTS} FROM {sql.definitions(sql.CONDITION_PARENTS)}"
)


def parse_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse finished runs and their durations from the detailed run reports and write them as CSV."""
    return loading.parse_finished_runs(
        spark, _read_run_reports(spark, data_dir), get_shared_dir(spark)
    ).rows


PARSE_RUN_REPORTS_SQL = f"SELECT * EXCLUDE (modified_at) FROM {sql.PAIRED_RUNS}"


def parse_extended_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all runs, including unfinished ones, and write them as CSV with run ID, eligible time and wait time."""
    return loading.parse_all_runs(
        spark, _read_run_reports(spark, data_dir), get_shared_dir(spark)
    ).rows


PARSE_EXTENDED_RUNS_SQL = (
    f"SELECT * EXCLUDE (folder, modified_at) FROM {sql.BLOCK_RUNS}"
)


def parse_native_run_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extended run records from reports in the scheduler's native tabular layouts."""
    runs_df = run_reports.parse_tabular_runs(spread(_read_run_reports(spark, data_dir)))
    return runs_df.select("file_path", "run_no", *run_reports.EXTENDED_COLUMNS)


def parse_run_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extended run records from job and flow history exports in either tabular layout."""
    runs_df = run_reports.parse_tabular_runs(
        spread(read_table(spark, data_dir, "run_histories"))
    )
    return runs_df.select("file_path", "run_no", *run_reports.EXTENDED_COLUMNS)


def unparsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that yield no runs, with the reason, so their format or export can be fixed."""
    return run_reports.find_reports_without_runs(
        run_reports.parse_paired_entries(spread(_read_run_reports(spark, data_dir)))
    )


UNPARSED_REPORTS_SQL = f"""
    SELECT file_path, job, modified_at,
           CASE WHEN regexp_full_match(body, '[{sql.WHITESPACE}]*') THEN 'empty'
                WHEN body NOT ILIKE '%Start Time:%' THEN 'no_start' ELSE 'no_valid_run' END AS reason
    FROM {sql.REPORTS} ANTI JOIN {sql.PAIRED_RUNS} USING (file_path)"""


def extract_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract timestamped scheduler events from the run reports."""
    return run_reports.parse_events(spread(_read_run_reports(spark, data_dir)))


_EVENT_PATTERN = rf"'Event:[{sql.WHITESPACE}]*(\w+).*Event Time:[{sql.WHITESPACE}]*([0-9-]+ [0-9:]+)'"

EXTRACT_RUN_EVENTS_SQL = f"""
    SELECT file_path, line_no, job, regexp_extract(line, {_EVENT_PATTERN}, 1) AS event_name,
           {sql.time(f"regexp_extract(line, {_EVENT_PATTERN}, 2)")} AS event_time
    FROM {sql.lines(sql.REPORTS)} WHERE regexp_matches(line, {_EVENT_PATTERN})"""


def runs_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct runs from start and end events, which also covers reports that contain only events."""
    return run_reports.build_runs_from_events(extract_run_events(spark, data_dir))


RUNS_FROM_EVENTS_SQL = f"""
    WITH events AS (FROM ({EXTRACT_RUN_EVENTS_SQL}) WHERE event_name IN ('STARTED', 'SUCCESS', 'FAILURE', 'TERMINATED'))
    SELECT s.file_path, s.line_no, s.job, s.event_time AS start_time,
           if(e.event_name = 'STARTED', NULL, e.event_time) AS end_time,
           epoch(end_time - start_time) AS duration_seconds, nullif(e.event_name, 'STARTED') AS status
    FROM events s ASOF LEFT JOIN events e ON s.file_path = e.file_path AND s.line_no < e.line_no
    WHERE s.event_name = 'STARTED'"""


def load_dependency_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edges from the JSON dependency maps, skipping malformed files."""
    map_files_df = read_crawl_files(spark, data_dir, flow_files.DEPENDENCY_JSON)
    return loading.load_dependency_maps(spark, map_files_df, get_shared_dir(spark)).rows


LOAD_DEPENDENCY_JSON_SQL = """
    SELECT file_path, member.key AS job, generate_subscripts(member.value, 1)::INT AS parent_no,
           unnest(member.value) AS parent
    FROM (SELECT file_path, unnest(map_entries(TRY_CAST(TRY_CAST(body AS JSON) AS MAP(TEXT, TEXT[])))) AS member
          FROM flow_files WHERE file_name = 'deps.json')"""


def load_runs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load run CSV files with varying columns and conform them to the run table schema."""
    runs_df = loading.load_run_files(
        spark, read_crawl_files(spark, data_dir, flow_files.RUNS_CSV)
    )
    return runs_df.select("file_path", *run_reports.RUN_COLUMNS)


def _time_field_sql(name: str) -> str:
    return sql.time(f"replace({sql.field_sql(name)}, 'T', ' ')")


LOAD_RUNS_CSV_SQL = f"""
    SELECT file_path, {sql.field_sql("job")} AS job, {_time_field_sql("start_time")} AS start_time,
           {_time_field_sql("end_time")} AS end_time, {sql.decimal_field_sql("duration_seconds")} AS duration_seconds,
           {sql.field_sql("status")} AS status
    FROM {sql.csv_records_sql("flow_files")} WHERE file_name = 'runs.csv'"""


def load_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log table, with one row per log file containing its full text."""
    return loading.load_logs(spark, read_table(spark, data_dir, "log_files"))


LOAD_JOB_LOGS_SQL = """
    SELECT file_path, replace(file_name, '_logs.txt', '') AS job, NULL::TIMESTAMP AS run_date, body AS log_text
    FROM log_files WHERE ends_with(file_name, '.txt')"""


def load_dependency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job lists and edge lists written by crawls, ignoring extra whitespace."""
    return loading.load_dependency_lists(
        spark, read_table(spark, data_dir, "flow_files"), get_shared_dir(spark)
    ).rows


LOAD_DEPENDENCY_TEXT_SQL = f"SELECT * EXCLUDE (folder) FROM {sql.LIST_LINES}"


def load_parent_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parent maps written by crawls, preserving the order of each job's parents."""
    return loading.load_parent_maps(
        spark, read_table(spark, data_dir, "flow_files"), get_shared_dir(spark)
    ).rows


LOAD_PARENT_MAPS_SQL = f"""
    SELECT file_path, line_no, words[1][:-2] AS job, parent_no::INT AS parent_no, words[2:][parent_no] AS parent
    FROM (SELECT *, regexp_extract_all(line, '[^{sql.WHITESPACE}]+') AS words FROM {sql.lines("flow_files")}),
         unnest(range((len(words) > 1)::INT, len(words))) places(parent_no)
    WHERE file_name = 'deps_map.txt' AND words[1] LIKE '_%:'"""


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def _extract_parents_by_rule(
    spark: SparkSession, data_dir: str, rule: definitions.ParentRule
) -> DataFrame:
    parsed_df = definitions.parse(
        spread(read_table(spark, data_dir, "job_definitions")), rule
    )
    return definitions.explode_parents(parsed_df).select(
        "file_path", "parent_no", "job", "parent"
    )


def split_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split overlapping log exports into one deduplicated log per run, with its date and warning and error counts."""
    return loading.split_logs(spark, read_table(spark, data_dir, "log_files"))


SPLIT_RUN_LOGS_SQL = rf"""
    WITH stamped AS (
        SELECT *, regexp_replace(line, '\r$', '') AS said, {sql.time("said[:19]")} AS stamp,
               if(stamp IS NULL, '', said[20:]) AS rest
        FROM {sql.lines("log_files")} WHERE file_name SIMILAR TO '.+_logs\.txt' AND said <> ''),
    numbered AS (
        SELECT *, count(*) FILTER (regexp_full_match(rest, ' INFO run [0-9]+ opened'))
                      OVER (PARTITION BY file_path ORDER BY line_no) AS section
        FROM stamped)
    SELECT file_name[:-10] AS job, first(stamp ORDER BY line_no) AS run_date,
           first(rest ORDER BY line_no)[11:-8] AS run_id,
           count(*) FILTER (starts_with(rest, ' WARN ')) AS warn_lines,
           count(*) FILTER (starts_with(rest, ' ERROR ')) AS error_lines,
           first(rest[8:] ORDER BY line_no) FILTER (starts_with(rest, ' ERROR ')) AS first_error,
           string_agg(said, chr(10) ORDER BY line_no) AS log_text
    FROM numbered WHERE section > 0 GROUP BY file_path, file_name, modified_at, section
    QUALIFY row_number() OVER (PARTITION BY job, run_date
                               ORDER BY modified_at DESC, file_path DESC, section DESC) = 1"""
