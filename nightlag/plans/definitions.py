"""Parse job definitions, exported as ``<job>_def.txt``, and extract their parent jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    flatten,
    posexplode_outer,
    struct,
    transform,
)

from nightlag.functions.text import extract_all, strip
from nightlag.sources.files import filter_job_files

DEFINITION_SUFFIX = "_def.txt"

# A rule extracts an array of parent jobs from a definition's text, including duplicates.
ParentRule = Callable[[Column], Column]

# Matches a dependency on another job's success or failure; a look-back time may follow the name.
_CONDITION_PATTERN = r"(?i)(?<!\w)(?:success|failure|s|f)\(([^,)]*+)[^)]*+\)"

# Success and failure patterns used by loose_parents.
_LOOSE_PATTERNS = [r"s\(([^)]+)\)", r"f\(([^)]+)\)"]


def condition_parents(body: Column) -> Column:
    """Extract the jobs named in success or failure terms on ``condition:`` lines, in order of appearance."""
    lines = extract_all(body, r"(?imd)^(.*?condition:.*)")
    return _clean_names(
        flatten(transform(lines, lambda line: extract_all(line, _CONDITION_PATTERN)))
    )


def loose_parents(body: Column) -> Column:
    """Extract the arguments of every ``s(...)``, then every ``f(...)``, on any line; even ``books(open)`` matches."""
    return _clean_names(
        concat(*(extract_all(body, pattern) for pattern in _LOOSE_PATTERNS))
    )


def _clean_names(names: Column) -> Column:
    return array_remove(transform(names, strip), "")


def parse(files: DataFrame, rule: ParentRule = condition_parents) -> DataFrame:
    """Parse every definition file, including old versions, into its ``job`` and ``parents`` array."""
    definitions = filter_job_files(files, DEFINITION_SUFFIX)
    return definitions.select(
        "file_path", "modified_at", "job", rule(col("body")).alias("parents")
    )


def get_latest_definitions(definitions: DataFrame) -> DataFrame:
    """Return the latest parsed definition per job. Uses a plain aggregation, so it also works on streams."""
    latest_version = F.max(struct("modified_at", "file_path", "parents")).alias(
        "version"
    )
    return definitions.groupBy("job").agg(latest_version).select("job", "version.*")


def explode_parents(definitions: DataFrame) -> DataFrame:
    """Explode parsed definitions into one row per ``parent``, with its 1-based position in ``parent_no``."""
    return (
        definitions.select(
            "*", posexplode_outer("parents").alias("parent_no", "parent")
        )
        .filter(col("parent").isNotNull())
        .withColumn("parent_no", col("parent_no") + 1)
        .drop("parents")
    )


def edges(definitions: DataFrame) -> DataFrame:
    """Return the (``job``, ``parent``) pairs from parsed definitions, including duplicates."""
    return explode_parents(definitions).select("job", "parent")
