"""CSV readers. Columns are matched by exact header name, and unparseable values become null."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from nightlag.functions.text import (
    csv_fields,
    null_if_empty,
    parse_decimal,
    parse_whole,
)
from nightlag.functions.times import parse_day, parse_time
from nightlag.sources import filesystem
from nightlag.sources.tables import BATCHES_SCHEMA, MEASUREMENTS_SCHEMA, RUNS_SCHEMA

_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_whole,
    "double": parse_decimal,
    "date": parse_day,
    "timestamp_ntz": lambda text: parse_time(text, separators=" T"),
}


@dataclass(frozen=True)
class Layout:
    """Mapping from CSV headers to a table schema.

    ``headers`` lists a column's accepted header names in priority order, where they differ from the column name.
    Files with no header for the ``required`` column are rejected.
    """

    schema: str
    headers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    required: str | None = None

    def headers_of(self, column: str) -> Sequence[str]:
        """Return the accepted header names for a column."""
        return self.headers.get(column, [column])

    def preferring(self, column: str, header: str) -> "Layout":
        """Return a copy with ``header`` added as the highest-priority header name for ``column``."""
        return replace(
            self, headers={**self.headers, column: [header, *self.headers_of(column)]}
        )

    def dated_by(self, date_columns: Sequence[str]) -> "Layout":
        """Return a copy that reads ``eod_date`` from the first match in ``date_columns``, falling back to ``date``."""
        if isinstance(date_columns, str) or not all(date_columns):
            raise ValueError("the date columns must be a list of header names")
        return replace(
            self, headers={**self.headers, "eod_date": [*date_columns, "date"]}
        )

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns and rename them to their preferred header names for writing."""
        columns = StructType.fromDDL(self.schema).names
        return df.select(
            *(col(column).alias(self.headers_of(column)[0]) for column in columns)
        )

    @property
    def rejection(self) -> str:
        """The error message for a file that is missing the required column."""
        return f"the header has no {' or '.join(map(repr, self.headers_of(self.required)))} column"


DATE_COLUMNS = ("eodDate",)
BATCH_CSV = Layout(BATCHES_SCHEMA, required="eod_date").dated_by(DATE_COLUMNS)
INSTRUMENT_CSV = Layout(
    MEASUREMENTS_SCHEMA, {"sec_id": ["secId"]}, required="eod_date"
).dated_by(DATE_COLUMNS)
RUN_CSV = Layout(RUNS_SCHEMA)


def read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a CSV file of any size, or a directory of files with the same header, into a typed DataFrame.

    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for a missing required column.
    """
    filesystem.require_exists(spark, path, "CSV input")
    raw_df = spark.read.options(header=True, escape='"', enforceSchema=False).csv(path)

    def resolve_column(column: str) -> Column:
        header = next(
            (name for name in layout.headers_of(column) if name in raw_df.columns), None
        )
        if header is None and column == layout.required:
            raise ValueError(f"cannot use {path}: {layout.rejection}")
        return raw_df[f"`{header}`"] if header else lit(None).cast("string")

    return raw_df.select(
        *(
            _parse_column(resolve_column(column.name), column)
            for column in StructType.fromDDL(layout.schema)
        )
    )


def parse_csv_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each file in ``files_df`` using its own header and return the records with their ``file_path``.

    Files missing the required column are skipped.
    """
    schema = StructType.fromDDL(layout.schema)
    header_indices = [
        find_header_index(layout.headers_of(column.name)).alias(column.name)
        for column in schema
    ]
    indexed_df = split_csv_files(files_df).select(
        "file_path", "lines", struct(*header_indices).alias("place")
    )
    has_required = (
        col("place")[layout.required].isNotNull() if layout.required else lit(True)
    )
    records_df = indexed_df.select(
        "file_path", "place", explode(when(has_required, col("lines"))).alias("line")
    )
    return records_df.withColumn("fields", csv_fields(col("line"))).select(
        "file_path",
        *(
            _parse_column(get("fields", col("place")[column.name]), column)
            for column in schema
        ),
    )


def split_csv_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields (null for an empty file) and non-empty data ``lines``."""
    first_line = null_if_empty(
        regexp_extract("body", r"(?d)\A(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)
    )
    lines = F.slice(array_remove(split("body", r"\r?\n"), ""), 2, octet_length("body"))
    return files_df.select(
        "file_path", csv_fields(first_line).alias("header"), lines.alias("lines")
    )


def find_header_index(names: Sequence[str]) -> Column:
    """Return the zero-based ``header`` index of the first matching name in ``names``, or null if none match."""
    positions = (nullif(array_position("header", name), lit(0)) for name in names)
    return (coalesce(*positions) - 1).cast("int")


def _parse_column(text: Column, schema_field: StructField) -> Column:
    return _PARSERS[schema_field.dataType.simpleString()](null_if_empty(text)).alias(
        schema_field.name
    )
