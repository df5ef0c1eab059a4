"""JDBC reader for the grid measurement table, with one partition per date range."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from nightlag.sources.scratch import MaterializedTable
from nightlag.sources.tables import standard_name

# Maximum number of phases to push down in an IN list; some databases reject longer lists.
MAX_PUSHED_PHASES = 1000

# Maximum number of JDBC partitions for a full table read.
MAX_DAY_RANGES = 512

# Read timestamps as stored in the database, regardless of the JVM and session time zones.
DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

_TABLE_OPTIONS = {
    "dbtable",
    "query",
    "partitioncolumn",
    "lowerbound",
    "upperbound",
    "numpartitions",
}


@dataclass(frozen=True)
class DayColumn:
    """Predicate builder for the business date column, given its quoted database identifier.

    Predicates are half-open ranges on the uncast column, so they can use an index and match any time of day.
    """

    quoted: str
    has_time: bool = True

    def on(self, day: date) -> str:
        """Return the predicate for a single date."""
        return self._between(day, day + timedelta(days=1))

    def cut_at(self, days: Sequence[date]) -> list[str]:
        """Return up to ``MAX_DAY_RANGES`` predicates that partition all rows, including null dates, at ``days``."""
        step = len(days) // MAX_DAY_RANGES + 1
        boundaries = sorted(days)[step::step]
        if not boundaries:
            return ["1 = 1"]
        first_predicate = (
            f"{self.quoted} < {self._literal(boundaries[0])} OR {self.quoted} IS NULL"
        )
        last_predicate = f"{self.quoted} >= {self._literal(boundaries[-1])}"
        return [
            first_predicate,
            *(self._between(*date_range) for date_range in pairwise(boundaries)),
            last_predicate,
        ]

    def _between(self, start: date, end_exclusive: date) -> str:
        return f"{self.quoted} >= {self._literal(start)} AND {self.quoted} < {self._literal(end_exclusive)}"

    def _literal(self, day: date) -> str:
        """Format a date using JDBC escape syntax, which each driver translates to its own SQL dialect."""
        return f"{{ts '{day} 00:00:00'}}" if self.has_time else f"{{d '{day}'}}"


@dataclass(frozen=True)
class Database:
    """A source table configured with Spark JDBC reader options, such as ``url`` and ``dbtable``.

    Reads are partitioned by date range unless the options specify a ``partitionColumn``.
    """

    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table. Spark pushes simple filters and column pruning down to the database."""
        if "partitioncolumn" in self._given:
            return (
                spark.read.format("jdbc")
                .options(**{**DEFAULT_OPTIONS, **self.options})
                .load()
            )
        day_column = self._day_column(spark)
        days_df = self._select(
            spark,
            f"SELECT DISTINCT CAST({day_column.quoted} AS DATE) AS eod_date FROM {self._table}",
        )
        days = [
            row[0] for row in days_df.select(days_df[0].cast("date")).dropna().collect()
        ]
        return self._where_any(spark, day_column.cut_at(days))

    def read_slices(self, slices: MaterializedTable) -> DataFrame:
        """Read the slices using independent date and phase filters. Callers must join to match exact pairs."""
        spark = slices.rows.sparkSession
        day_column = self._day_column(spark)
        days = sorted(
            row.eod_date for row in slices.rows.select("eod_date").distinct().collect()
        )
        df = self._where_any(spark, [day_column.on(day) for day in days] or ["1 = 0"])
        phases = [
            row.phase
            for row in slices.rows.select("phase")
            .distinct()
            .take(MAX_PUSHED_PHASES + 1)
        ]
        return (
            df.filter(col("phase").isin(phases))
            if len(phases) <= MAX_PUSHED_PHASES
            else df
        )

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """Read the batch summary. Aggregation is pushed down, so the database collation determines string equality."""
        summary_df = self._select(
            spark, batch_summary_sql(self._table, self._quoted_columns(spark))
        )
        return summary_df.toDF(*map(str.lower, summary_df.columns))

    @property
    def connection(self) -> dict[str, str]:
        """The JDBC connection properties, excluding table and partitioning options."""
        properties = {
            name: str(value)
            for name, value in self.options.items()
            if name.lower() not in _TABLE_OPTIONS
        }
        return {**DEFAULT_OPTIONS, **properties}

    @property
    def _given(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.options.items()}

    @property
    def _table(self) -> str:
        if "url" not in self._given or not self._given.keys() & {"dbtable", "query"}:
            raise ValueError(
                "the database options need a url, and a dbtable or a query"
            )
        return self._given.get("dbtable") or f"({self._given['query']}) measurements"

    def _where_any(self, spark: SparkSession, conditions: list[str]) -> DataFrame:
        table = self._table
        return spark.read.jdbc(
            self._given["url"], table, predicates=conditions, properties=self.connection
        )

    def _select(self, spark: SparkSession, statement: str) -> DataFrame:
        return spark.read.jdbc(
            self._given["url"], f"({statement}) selected", properties=self.connection
        )

    def _quoted_columns(self, spark: SparkSession) -> dict[str, str]:
        columns = self._where_any(spark, ["1 = 0"]).columns
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._given["url"]
        )
        return {standard_name(name): dialect.quoteIdentifier(name) for name in columns}

    def _day_column(self, spark: SparkSession) -> DayColumn:
        types = {
            standard_name(column.name): column.dataType
            for column in self._where_any(spark, ["1 = 0"]).schema
        }
        if "eod_date" not in types:
            raise ValueError("the database table has no column eodDate or eod_date")
        return DayColumn(
            self._quoted_columns(spark)["eod_date"], types["eod_date"] != DateType()
        )


def batch_summary_sql(table: str, columns: Mapping[str, str]) -> str:
    """Return SQL that aggregates measurements by batch. ``columns`` maps standard names to database identifiers."""
    day = f"CAST({columns['eod_date']} AS DATE)"
    phase = columns["phase"]
    return (
        f"SELECT {day} AS eod_date, {phase} AS phase, SUM({columns['num_calls']}) AS total_grid_calls, "
        f"SUM({columns['cpu_time']}) AS cpu_time_seconds, COUNT(DISTINCT {columns['sec_id']}) AS cnt "
        f"FROM {table} GROUP BY {day}, {phase}"
    )
