"""Shared DuckDB SQL fragments for parsing raw files."""

# ASCII whitespace, for use inside a regex character class.
WHITESPACE = r" \t\n\v\f\r"


def day(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` date, ignoring anything after the first space."""
    return rf"try_strptime(regexp_extract({expr}, '^(\d{{4}}-\d\d-\d\d)( |$)', 1), '%Y-%m-%d')::DATE"


def time(expr: str) -> str:
    """Return SQL that parses a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return rf"try_strptime(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')"


def lines(files_table: str) -> str:
    """Return SQL that explodes files into one row per line, numbered by ``line_no``."""
    return f"""(
        SELECT * EXCLUDE (body, parts), unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
        FROM (SELECT *, string_split(body, chr(10)) AS parts FROM {files_table}))"""


def _csv_fields_sql(line_expr: str) -> str:
    raw_fields = (
        f"""regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    )
    return (
        f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""
    )


def csv_files_sql(files_table: str) -> str:
    """Return SQL that splits each CSV file into ``header`` fields and unparsed ``records``."""
    return rf"""(
        SELECT file_path, file_name, {_csv_fields_sql("filled[1]")} AS header, filled[2:] AS records
        FROM (SELECT *, [l FOR l IN regexp_split_to_array(body, '\r?\n') IF l <> ''] AS filled FROM {files_table}))"""


def csv_records_sql(files_table: str) -> str:
    """Return SQL that yields one row per CSV record, with its ``fields`` and its file's ``header``."""
    return f"""(
        SELECT *, {_csv_fields_sql("line")} AS fields
        FROM (SELECT file_path, file_name, header, unnest(records) AS line FROM {csv_files_sql(files_table)}))"""


def field_sql(name: str) -> str:
    """Return SQL that looks up a CSV field by header name, treating empty strings as null."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


def decimal_field_sql(name: str) -> str:
    """Return SQL that parses a CSV field as a finite double."""
    return f"if(isfinite(TRY_CAST({field_sql(name)} AS DOUBLE)), TRY_CAST({field_sql(name)} AS DOUBLE), NULL)"


def integer_field_sql(name: str) -> str:
    """Return SQL that parses a CSV field as an integer."""
    return rf"TRY_CAST(regexp_extract({field_sql(name)}, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)"


def _clean_names_sql(matches: str) -> str:
    return f"[n FOR n IN [regexp_replace(m, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g') FOR m IN {matches}] IF n <> '']"


CONDITION_PARENTS = _clean_names_sql(r"""flatten([
    regexp_extract_all(l, '(?i)\b(?:success|failure|s|f)\(([^,)]*)[^)]*\)', 1)
    FOR l IN string_split(body, chr(10)) IF l ILIKE '%condition:%'])""")
LOOSE_PARENTS = _clean_names_sql(
    r"list_concat(regexp_extract_all(body, 's\(([^)]+)\)', 1), regexp_extract_all(body, 'f\(([^)]+)\)', 1))"
)


def definitions(parents_expr: str) -> str:
    """Return SQL that selects all job definition files, with ``parents`` extracted by ``parents_expr``."""
    return f"""(
        SELECT file_path, modified_at, file_name[:-9] AS job, {parents_expr} AS parents
        FROM job_definitions WHERE ends_with(file_name, '_def.txt'))"""


def newest_definitions(parents_expr: str) -> str:
    """Return SQL that selects the latest definition for each job."""
    return f"""(
        FROM {definitions(parents_expr)}
        QUALIFY row_number() OVER (PARTITION BY job ORDER BY modified_at DESC, file_path DESC) = 1)"""


REPORTS = r"""(
    SELECT *, regexp_extract(file_name, '^(.+)_(detailed|runs)\.txt$', 1) AS job FROM run_reports WHERE job <> '')"""

_START_PATTERN = f"Start Time:[{WHITESPACE}]*([0-9 :-]+)"
_END_PATTERN = f"End Time:[{WHITESPACE}]*([0-9 :-]+)"
_STATUS_PATTERN = rf"Exit Status:[{WHITESPACE}]*(\w+)"
_SINGLE_LINE_RUN_PATTERN = f"(?i){_START_PATTERN}.*{_END_PATTERN}.*{_STATUS_PATTERN}"


def _extract_matches_sql(group: int, pattern: str) -> str:
    single_line_matches = (
        f"[regexp_extract(l, '{_SINGLE_LINE_RUN_PATTERN}', {group}) FOR l IN whole]"
    )
    return f"if(len(whole) > 0, {single_line_matches}, regexp_extract_all(body, '{pattern}', 1))"


PAIRED_RUNS = f"""(
    SELECT file_path, modified_at, run_no, job, {time("trim(starts[run_no])")} AS start_time,
           {time("trim(ends[run_no])")} AS end_time, epoch(end_time - start_time) AS duration_seconds,
           if(len(starts) = len(ends) AND len(ends) = len(statuses), statuses[run_no], NULL) AS status
    FROM (SELECT * EXCLUDE (body, whole), generate_subscripts(starts, 1)::INT AS run_no
          FROM (SELECT *, {_extract_matches_sql(1, _START_PATTERN)} AS starts, {_extract_matches_sql(2, _END_PATTERN)} AS ends,
                       {_extract_matches_sql(3, _STATUS_PATTERN)} AS statuses
                FROM (SELECT *, [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '{_SINGLE_LINE_RUN_PATTERN}')] AS whole
                      FROM {REPORTS})))
    WHERE start_time IS NOT NULL AND end_time IS NOT NULL)"""


def _labelled_value_sql(label: str, pattern: str = ".{0,19}") -> str:
    return rf"nullif(regexp_extract(block, '(?is){label}:[ \t]*({pattern})', 1), '')"


_WORD_PATTERN = r"\w*"

BLOCK_RUNS = rf"""(
    SELECT file_path, folder, modified_at, run_no, job,
           coalesce({_labelled_value_sql("Run Id", _WORD_PATTERN)}, run_no::VARCHAR) AS run_id,
           {time(_labelled_value_sql("Start Time"))} AS start_time, {time(_labelled_value_sql("End Time"))} AS end_time,
           {time(_labelled_value_sql("Eligible Time"))} AS eligible_time, epoch(start_time - eligible_time) AS wait_time,
           epoch(end_time - start_time) AS duration_seconds, {_labelled_value_sql("Exit Status", _WORD_PATTERN)} AS status
    FROM (SELECT * EXCLUDE (body, blocks), unnest(blocks) AS block, generate_subscripts(blocks, 1)::INT AS run_no
          FROM (SELECT *, [b FOR b IN if(regexp_matches(body, '(?i)Start Time:.*End Time:|End Time:.*Start Time:'),
                                         string_split(body, chr(10)), regexp_split_to_array(body, '\n[{WHITESPACE}]*\n'))
                           IF b ILIKE '%Start Time:%'] AS blocks
                FROM {REPORTS})))"""

LIST_LINES = f"""(
    SELECT file_path, folder, line_no, words[-1] AS job, words[-2] AS parent
    FROM (SELECT *, regexp_extract_all(line, '[^{WHITESPACE}]+') AS words FROM {lines("flow_files")})
    WHERE len(words) = CASE file_name WHEN 'deps_all.txt' THEN 1 WHEN 'deps_edges.txt' THEN 2 END)"""
