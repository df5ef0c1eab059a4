"""Parse the scheduler's text reports of a job's recent runs.

Both detailed report parsers return *entries*: one row per candidate run, numbered within each file by
``run_no``, and one row with a null ``run_no`` for each file with no candidates. Both the runs and the
files without runs are derived from the entries, so a job only needs to parse the text once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    lead,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    try_element_at,
    upper,
    when,
)

from nightlag.functions.text import extract_all, null_if_empty
from nightlag.functions.times import parse_time, seconds_between
from nightlag.sources.files import filter_job_files, explode_lines

REPORT_SUFFIXES = ("_detailed.txt", "_runs.txt")
HISTORY_SUFFIX = "_run_history.txt"

RUN_COLUMNS = ["job", "start_time", "end_time", "duration_seconds", "status"]
EXTENDED_COLUMNS = [
    "job",
    "run_id",
    "start_time",
    "end_time",
    "eligible_time",
    "wait_time",
    "duration_seconds",
    "status",
]

# Labelled fields of a finished run, in the order they appear in the single-line format.
_FIELD_PATTERNS = {
    "start": r"Start Time:\s*([0-9 :-]++)",
    "end": r"End Time:\s*([0-9 :-]++)",
    "status": r"Exit Status:\s*(\w+)",
}
_SINGLE_LINE_RUN_PATTERN = "(?id)" + "".join(
    pattern.replace(r"\s", r"[^\S\n]") + ".*" for pattern in _FIELD_PATTERNS.values()
)

_EVENT_PATTERN = r"(?d)Event:\s*(\w+).*Event Time:\s*([0-9-]+ [0-9:]+)"

# Events that mark the start and end of a run.
_START_EVENT = "STARTED"
_TERMINAL_EVENTS = ["SUCCESS", "FAILURE", "TERMINATED"]

# A tabular history row: optional job name, start and end times (or dashes),
# status code, and run number, which precedes the attempt number.
_TABULAR_TIME_PATTERN = (
    r"((?:\d{2}/\d{2}/\d{4}|\d{4}-\d{2}-\d{2})(?:\h+\d{2}:\d{2}:\d{2})?|-{2,})"
)
_TABULAR_ROW_PATTERN = rf"(?md)^\h*(?:(\S+)\h+)??{_TABULAR_TIME_PATTERN}\h+{_TABULAR_TIME_PATTERN}\h+([A-Za-z]{{2}})\b\S*(?:\h+(\d+))?"

# Two-letter status codes used in tabular history rows.
_STATUS_CODES = {
    "AC": "ACTIVATED",
    "FA": "FAILURE",
    "IN": "INACTIVE",
    "OH": "ON_HOLD",
    "OI": "ON_ICE",
    "QU": "QUEUED",
    "RE": "RESTART",
    "RU": "RUNNING",
    "ST": "STARTING",
    "SU": "SUCCESS",
    "TE": "TERMINATED",
}

_FILE_COLUMNS = ["file_path", "folder", "modified_at", "job", "reason"]


def parse_paired_entries(files: DataFrame) -> DataFrame:
    """Parse entries by pairing each report's start and end times; ``is_run`` is true if both are valid.

    If any line contains a complete run, each such line is an entry. Otherwise starts and ends are paired by
    position, even if a missing end misaligns them, and statuses are used only if all three counts match.
    """
    body = col("body")
    is_single_line = col("one_line")
    field_arrays = {
        name: when(
            is_single_line, extract_all(body, _SINGLE_LINE_RUN_PATTERN, group)
        ).otherwise(extract_all(body, pattern))
        for group, (name, pattern) in enumerate(_FIELD_PATTERNS.items(), start=1)
    }
    counts_match = (size("start") == size("end")) & (size("end") == size("status"))
    statuses = when(counts_match, col("status")).otherwise(array()).alias("status")
    reports = (
        _filter_report_files(files)
        .withColumn("one_line", body.rlike(_SINGLE_LINE_RUN_PATTERN))
        .withColumns(field_arrays)
    )
    time_columns = {
        f"{name}_time": parse_time(trim(col("entry")[name]))
        for name in ("start", "end")
    }
    return (
        _explode_entries(reports, arrays_zip("start", "end", statuses))
        .withColumns({**time_columns, "status": col("entry.status")})
        .withColumn(
            "duration_seconds", seconds_between(col("start_time"), col("end_time"))
        )
        .withColumn(
            "is_run", col("start_time").isNotNull() & col("end_time").isNotNull()
        )
        .drop("entry")
    )


def parse_block_entries(files: DataFrame) -> DataFrame:
    """Parse each entry independently into ``EXTENDED_COLUMNS``, so an unfinished run does not affect the others.

    Reports are split by line if any line has both a start and an end time, and on blank lines otherwise.
    """
    body, block = col("body"), col("entry")
    is_single_line = body.rlike(r"(?id)Start Time:.*End Time:|End Time:.*Start Time:")
    blocks = when(is_single_line, split(body, "\n")).otherwise(split(body, r"\n\s*\n"))

    def extract_field(label: str, pattern: str) -> Column:
        return regexp_extract(block, rf"(?is){label}:[ \t]*+({pattern})", 1)

    raw_fields = {
        "start_time": extract_field("Start Time", ".{0,19}"),
        "end_time": extract_field("End Time", ".{0,19}"),
        "eligible_time": extract_field("Eligible Time", ".{0,19}"),
        "status": extract_field("Exit Status", r"\w*"),
        "run_id": extract_field("Run Id", r"\w*"),
    }
    entries = _explode_entries(
        _filter_report_files(files),
        F.filter(blocks, lambda text: text.rlike("(?i)Start Time:")),
    )
    return _cast_extended_fields(entries.withColumns(raw_fields)).withColumn(
        "is_run", col("run_no").isNotNull()
    )


def runs(entries: DataFrame) -> DataFrame:
    """Return the entries that are valid runs."""
    return entries.filter("is_run").drop("is_run", "reason")


def find_reports_without_runs(entries: DataFrame) -> DataFrame:
    """Return the files with no valid runs. The ``reason`` is ``empty``, ``no_start`` or ``no_valid_run``."""
    per_file = entries.groupBy("file_path", "job", "modified_at", "reason").agg(
        bool_or("is_run").alias("found")
    )
    return per_file.filter(~col("found")).drop("found")


def parse_events(files: DataFrame) -> DataFrame:
    """Parse the first timestamped event on each report line. Invalid timestamps become null."""
    line = col("line")
    return (
        explode_lines(
            filter_job_files(files, *REPORT_SUFFIXES).filter(
                col("body").contains("Event Time:")
            )
        )
        .filter(line.contains("Event Time:") & line.rlike(_EVENT_PATTERN))
        .select(
            "file_path",
            "line_no",
            "job",
            regexp_extract(line, _EVENT_PATTERN, 1).alias("event_name"),
            parse_time(regexp_extract(line, _EVENT_PATTERN, 2)).alias("event_time"),
        )
    )


def build_runs_from_events(events: DataFrame) -> DataFrame:
    """Build one run per ``STARTED`` event, ending at the next terminal event unless another start comes first."""
    next_event = lead(struct("event_name", "event_time")).over(
        Window.partitionBy("file_path").orderBy("line_no")
    )
    end_event = when(col("next.event_name").isin(_TERMINAL_EVENTS), col("next"))
    return (
        events.filter(col("event_name").isin(_START_EVENT, *_TERMINAL_EVENTS))
        .withColumn("next", next_event)
        .filter(col("event_name") == _START_EVENT)
        .select(
            "file_path",
            "line_no",
            "job",
            col("event_time").alias("start_time"),
            end_event["event_time"].alias("end_time"),
            seconds_between(col("event_time"), end_event["event_time"]).alias(
                "duration_seconds"
            ),
            end_event["event_name"].alias("status"),
        )
    )


def parse_tabular_runs(files: DataFrame) -> DataFrame:
    """Parse tabular run histories into ``EXTENDED_COLUMNS``.

    One layout starts each row with the job name and may list the members of a box job; the other covers only
    the file's own job. Dates are month-first or year-first; date-only or invalid timestamps become null,
    and the run is kept. Rows that never started are dropped, and neither layout includes the run's
    eligible time.
    """

    def extract_field(group: int) -> Column:
        return regexp_extract("entry", _TABULAR_ROW_PATTERN, group)

    def normalize_timestamp(text: Column) -> Column:
        return regexp_replace(text, r"(\d+)/(\d+)/(\d+)\h+", "$3-$1-$2 ")

    status_code = upper(extract_field(4))
    status_map = map_from_arrays(
        lit(list(_STATUS_CODES)), lit(list(_STATUS_CODES.values()))
    )
    raw_fields = {
        "job": coalesce(null_if_empty(extract_field(1)), col("job")),
        "start_time": normalize_timestamp(extract_field(2)),
        "end_time": normalize_timestamp(extract_field(3)),
        "eligible_time": lit(""),
        "status": coalesce(try_element_at(status_map, status_code), status_code),
        "run_id": extract_field(5),
    }
    rows = extract_all(col("body"), _TABULAR_ROW_PATTERN, 0)
    started_rows = F.filter(
        rows, lambda row: ~regexp_extract(row, _TABULAR_ROW_PATTERN, 2).startswith("-")
    )
    histories = _filter_report_files(files, HISTORY_SUFFIX).filter(
        col("body").contains("Last Start")
    )
    entries = _explode_entries(histories, started_rows).filter(
        col("run_no").isNotNull()
    )
    return _cast_extended_fields(entries.withColumns(raw_fields)).drop("reason")


def _filter_report_files(files: DataFrame, *extra_suffixes: str) -> DataFrame:
    """Select the report files and add the ``reason`` to use if a file yields no runs."""
    body = col("body")
    reason = when(~body.rlike(r"\S"), "empty").when(
        ~body.rlike("(?i)Start Time:"), "no_start"
    )
    return filter_job_files(files, *REPORT_SUFFIXES, *extra_suffixes).withColumn(
        "reason", reason.otherwise("no_valid_run")
    )


def _explode_entries(reports: DataFrame, entry_array: Column) -> DataFrame:
    exploded = reports.select(
        *_FILE_COLUMNS, posexplode_outer(entry_array).alias("run_no", "entry")
    )
    return exploded.withColumn("run_no", col("run_no") + 1)


def _cast_extended_fields(raw_entries: DataFrame) -> DataFrame:
    """Cast the string fields of extended runs. A missing ``run_id`` falls back to ``run_no``."""
    typed_columns = {
        name: parse_time(col(name))
        for name in ("start_time", "end_time", "eligible_time")
    }
    typed_columns["status"] = null_if_empty(col("status"))
    typed_columns["run_id"] = coalesce(
        null_if_empty(col("run_id")), col("run_no").cast("string")
    )
    duration_columns = {
        "wait_time": seconds_between(col("eligible_time"), col("start_time")),
        "duration_seconds": seconds_between(col("start_time"), col("end_time")),
    }
    return (
        raw_entries.drop("entry")
        .withColumns(typed_columns)
        .withColumns(duration_columns)
    )
