"""Parse and format the output files of a flow crawl: dependency maps, job and edge lists, runs and logs.

The parsers take a file table. The formatters return rows for ``sinks.write_text_files``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    inline,
    length,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from nightlag.functions.text import extract_before_suffix, null_if_empty, words
from nightlag.sources.csv import RUN_CSV, parse_csv_files
from nightlag.sources.files import explode_lines

# Crawl file names, and the prefix of the ``deps_<root>`` folder that holds a root's lists.
DEPENDENCY_JSON = "deps.json"
RUNS_CSV = "runs.csv"
JOB_LIST = "deps_all.txt"
PARENT_MAP = "deps_map.txt"
EDGE_LIST = "deps_edges.txt"
LOG_SUFFIX = "_logs.txt"
CRAWL_FOLDER_PREFIX = "deps_"

# Matches a complete JSON object mapping strings to string arrays. Spark's JSON reader alone would also accept
# numbers as names, single quotes, and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_WHITESPACE
)
_JSON_ARRAY = rf"\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?+\]{_JSON_WHITESPACE}"
_JSON_MEMBER = rf"{_JSON_STRING}:{_JSON_WHITESPACE}{_JSON_ARRAY}"
_DEPENDENCY_MAP_PATTERN = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_WHITESPACE}\z"


def parse_json_edges(files: DataFrame) -> DataFrame:
    """Parse edges from ``{job: [parents]}`` JSON files, keeping the last occurrence of a duplicate key."""
    entries = map_entries(from_json("body", "map<string,array<string>>"))
    indexed_entries = transform(
        entries, lambda entry, index: struct(entry.key.alias("job"), index, entry.value)
    )
    deduplicated_entries = F.filter(
        "members",
        lambda entry, index: ~entry.job.eqNullSafe(get("members", index + 1).job),
    )
    return (
        files.filter(col("body").rlike(_DEPENDENCY_MAP_PATTERN))
        .select("file_path", sort_array(indexed_entries).alias("members"))
        .select("file_path", inline(deduplicated_entries))
        .select("file_path", "job", posexplode("value").alias("parent_no", "parent"))
        .withColumn("parent_no", col("parent_no") + 1)
    )


def find_invalid_json_files(files: DataFrame) -> DataFrame:
    """Return the files that are not valid JSON dependency maps, each with a ``reason``."""
    body = col("body")
    reason = when(body.rlike(r"\S"), "not a whole JSON object of name lists").otherwise(
        "the file is empty"
    )
    return files.filter(~body.rlike(_DEPENDENCY_MAP_PATTERN)).select(
        "file_path", reason.alias("reason")
    )


def parse_csv_runs(files: DataFrame) -> DataFrame:
    """Parse run CSV files into the run table's schema. Durations are preserved as written."""
    return parse_csv_files(files, RUN_CSV)


def logs(files: DataFrame) -> DataFrame:
    """Return one log table row per ``.txt`` file, with its full text. Logs have no run date."""
    return files.filter(col("file_name").endswith(".txt")).select(
        "file_path",
        replace("file_name", lit(LOG_SUFFIX)).alias("job"),
        lit(None).cast("timestamp_ntz").alias("run_date"),
        col("body").alias("log_text"),
    )


def parse_dependency_lists(files: DataFrame) -> DataFrame:
    """Parse the well-formed lines of job lists (with a null ``parent``) and ``PARENT CHILD`` edge lists."""
    return (
        _tokenize_list_lines(files)
        .filter("well_formed")
        .select(
            "file_path",
            "folder",
            "line_no",
            try_element_at("words", lit(-1)).alias("job"),
            try_element_at("words", lit(-2)).alias("parent"),
        )
    )


def parse_parent_maps(files: DataFrame) -> DataFrame:
    """Parse edges from the ``JOB: P1 P2`` lines of parent maps; a job without parents has ``parent_no`` 0."""
    return (
        _tokenize_map_lines(files)
        .filter(col("job").isNotNull())
        .select(
            "*",
            posexplode_outer(F.slice("words", 2, size("words"))).alias(
                "index", "parent"
            ),
        )
        .select(
            "file_path",
            "line_no",
            "job",
            coalesce(col("index") + 1, lit(0)).alias("parent_no"),
            "parent",
        )
    )


def find_malformed_list_lines(files: DataFrame) -> DataFrame:
    """Return the non-blank job list and edge list lines that have the wrong number of tokens."""
    lines = _tokenize_list_lines(files).filter(
        ~col("well_formed") & (size("words") > 0)
    )
    return lines.select("file_path", "line_no", "line")


def find_malformed_map_lines(files: DataFrame) -> DataFrame:
    """Return the non-blank parent map lines that don't start with ``JOB:``."""
    lines = _tokenize_map_lines(files).filter(col("job").isNull() & (size("words") > 0))
    return lines.select("file_path", "line_no", "line")


def _tokenize_map_lines(files: DataFrame) -> DataFrame:
    return (
        explode_lines(files.filter(col("file_name") == PARENT_MAP))
        .withColumn("words", words(col("line")))
        .withColumn("job", extract_before_suffix(get("words", 0), ":"))
    )


def _tokenize_list_lines(files: DataFrame) -> DataFrame:
    expected_token_count = when(col("file_name") == EDGE_LIST, 2).otherwise(1)
    return (
        explode_lines(files.filter(col("file_name").isin(JOB_LIST, EDGE_LIST)))
        .withColumn("words", words(col("line")))
        .withColumn("well_formed", size("words") == expected_token_count)
    )


def extract_crawl_root(folder: Column) -> Column:
    """Extract the root job from a ``deps_<root>`` folder name, or null if the name does not match."""
    return null_if_empty(regexp_extract(folder, rf"(?s)\A{CRAWL_FOLDER_PREFIX}(.+)", 1))


def format_list_file_lines(trees: DataFrame) -> DataFrame:
    """Format each root's job list, parent map and edge list, ordered by distance from the root.

    ``trees`` has ``root_job``, ``job``, ``hops`` and the array ``parents``. A root without parents gets
    an edge list with one blank line, so that all three files are always written.
    """
    job, parents = col("job"), col("parents")
    edges = transform(parents, lambda parent: concat_ws(" ", parent, job))
    text_by_file = {
        JOB_LIST: job,
        PARENT_MAP: concat_ws(" ", concat(job, lit(":")), parents),
        EDGE_LIST: when(
            (size(parents) > 0) | (col("hops") == 0), array_join(edges, "\n")
        ),
    }
    lines = [
        struct(lit(name).alias("file_name"), text.alias("line"))
        for name, text in text_by_file.items()
    ]
    return trees.select(
        concat(lit(CRAWL_FOLDER_PREFIX), "root_job").alias("folder"),
        struct("hops", job).alias("line_order"),
        inline(array(*lines)),
    ).filter(col("line").isNotNull())


def format_json_file_lines(trees: DataFrame) -> DataFrame:
    """Format one ``{job: [parents]}`` JSON object per root, with one line per job.

    The root's line sorts first and includes the opening brace. The closing brace is a separate line, so no
    task has to hold an entire object in memory.
    """
    json_object = to_json(create_map("job", "parents"))
    entry = substring(json_object, 2, length(json_object) - 2)
    is_root = col("hops") == 0
    lines = array(
        concat(when(is_root, "{ ").otherwise(", "), entry), when(is_root, "}")
    )
    return (
        trees.select(
            "root_job", "hops", "job", posexplode(lines).alias("closing", "line")
        )
        .filter(col("line").isNotNull())
        .select(
            concat(lit(CRAWL_FOLDER_PREFIX), "root_job").alias("folder"),
            lit(DEPENDENCY_JSON).alias("file_name"),
            struct("closing", "hops", "job").alias("line_order"),
            "line",
        )
    )
