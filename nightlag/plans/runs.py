"""Per-job metrics from the run history. Metrics ignore run status and include negative durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_first,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from nightlag.functions.numbers import array_mean
from nightlag.functions.scoring import delay
from nightlag.functions.times import seconds_between
from nightlag.operators.ordered import (
    ascending,
    descending,
    top_n_per_group,
    top_n,
    with_trailing_window,
)
from nightlag.operators.rolling import RollingColumnNames, with_zscores
from nightlag.operators.skew import Groups
from nightlag.settings import (
    BASELINE_RUNS,
    DEFAULT_RULE,
    TOP_JOBS,
    SpikeRule,
    require_positive_int,
)
from nightlag.sources.tables import REPORTED_RUNS_SCHEMA, conform_to_schema

RUN_KEY = ["job", "start_time"]

# Sort key that orders runs from oldest to latest, with nulls first.
RECENCY_COLUMNS = ["start_time", "end_time", "duration_seconds"]


def _latest_non_null(column: str) -> Column:
    """Return an aggregate expression for the column's latest non-null value."""
    return F.max(when(col(column).isNotNull(), struct(*RECENCY_COLUMNS)))[column]


def get_latest_n_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return each job's latest ``count`` rows, numbered from 1 in ``run_no``."""
    require_positive_int("the number of runs", count)
    latest_runs = top_n_per_group(
        runs, ["job"], descending(*RECENCY_COLUMNS, "status"), count, "run_no"
    )
    return latest_runs.select("job", "run_no", *RECENCY_COLUMNS, "status")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run, even if still in progress, ordered by start time descending."""
    latest_runs = runs.groupBy("job").agg(F.max(struct(*RECENCY_COLUMNS)).alias("run"))
    flattened = latest_runs.select(
        "job", "run.duration_seconds", "run.start_time", "run.end_time"
    )
    return flattened.orderBy(*descending("start_time"), "job")


def get_latest_known_values(runs: DataFrame) -> DataFrame:
    """Return each job's latest non-null duration, start time and end time, which may come from different runs."""
    return runs.groupBy("job").agg(
        _latest_non_null("duration_seconds").alias("latest_duration"),
        F.max("start_time").alias("latest_start"),
        _latest_non_null("end_time").alias("latest_end"),
    )


def compute_durations(runs: DataFrame, baseline_runs: int = BASELINE_RUNS) -> DataFrame:
    """Compute ``baseline_duration``, ``latest_duration`` and their difference, ``delay_seconds``, per job.

    The baseline is the mean over the last ``baseline_runs`` rows, including the latest; rows with a null
    duration count toward that limit. The latest duration is the most recent non-null value, however old.
    Keeping ``baseline_runs`` rows with a duration and as many without is enough to compute both.
    """
    require_positive_int("baseline_runs", baseline_runs)
    group_keys = ["job", col("duration_seconds").isNull()]
    recent_runs = top_n_per_group(
        runs, group_keys, descending(*RECENCY_COLUMNS), baseline_runs, "place"
    )
    recent_durations = sort_array(collect_list(struct(*RECENCY_COLUMNS)), asc=False)[
        "duration_seconds"
    ]
    return (
        recent_runs.groupBy("job")
        .agg(
            array_mean(F.slice(recent_durations, 1, baseline_runs)).alias(
                "baseline_duration"
            ),
            get(array_compact(recent_durations), 0).alias("latest_duration"),
        )
        .withColumn(
            "delay_seconds", delay(col("latest_duration"), col("baseline_duration"))
        )
    )


def rank_slowest_jobs(runs: DataFrame, count: int = TOP_JOBS) -> DataFrame:
    """Return the top ``count`` jobs by mean duration, with their rank (``place``) and row count."""
    job_stats = runs.groupBy("job").agg(
        avg("duration_seconds").alias("avg_dur"), F.count("*").alias("runs")
    )
    return top_n(job_stats, [*descending("avg_dur"), *ascending("job")], count).select(
        "job", "place", "avg_dur", "runs"
    )


def compute_wait_stats(runs: DataFrame) -> DataFrame:
    """Compute each job's average, maximum and latest wait between becoming eligible and starting."""
    wait = col("wait")
    return (
        runs.withColumn(
            "wait", seconds_between(col("eligible_time"), col("start_time"))
        )
        .groupBy("job")
        .agg(
            F.count("*").alias("runs"),
            F.count(wait).alias("runs_with_wait"),
            avg(wait).alias("avg_wait"),
            F.max(wait).alias("max_wait"),
            F.max(when(wait.isNotNull(), struct("start_time", wait)))["wait"].alias(
                "latest_wait"
            ),
        )
    )


def compute_delay_history(
    runs: DataFrame, baseline_runs: int = BASELINE_RUNS
) -> DataFrame:
    """Compute each started run's delay against the rolling baseline as of that run."""
    started_runs = runs.select("job", *RECENCY_COLUMNS).filter(
        col("start_time").isNotNull()
    )
    runs_with_baseline = with_trailing_window(
        started_runs,
        Groups.measure(started_runs, ["job"]),
        [asc_nulls_first(column) for column in RECENCY_COLUMNS],
        require_positive_int("baseline_runs", baseline_runs),
        lambda window: {"baseline_duration": avg("duration_seconds").over(window)},
        position="run_no",
    )
    return runs_with_baseline.select(
        "job", "run_no", "start_time", "duration_seconds", "baseline_duration"
    ).withColumn(
        "delay_seconds", delay(col("duration_seconds"), col("baseline_duration"))
    )


def deduplicate_timed_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by job and start time, keeping the maximum duration and dropping null starts or durations."""
    timed_runs = runs.filter(
        col("start_time").isNotNull() & col("duration_seconds").isNotNull()
    )
    return timed_runs.groupBy(*RUN_KEY).agg(
        F.max("duration_seconds").alias("duration_seconds")
    )


def detect_duration_spikes(
    runs: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the runs whose duration z-score, relative to the job's preceding runs, exceeds the threshold."""
    metric_columns = {
        "duration_seconds": RollingColumnNames("roll_med", "roll_std", "zscore")
    }
    job_groups = Groups.measure(runs, ["job"])
    scored = with_zscores(
        deduplicate_timed_runs(runs),
        job_groups,
        ascending("start_time"),
        metric_columns,
        rule,
    )
    return scored.filter(col("zscore") > rule.threshold)


def upsert_runs(existing_runs: DataFrame, incoming_runs: DataFrame) -> DataFrame:
    """Upsert incoming runs into existing runs, returning one row per job and start time with its ``outcome``.

    The latest report takes precedence, and its metadata is kept so that a late-arriving older report
    cannot overwrite the row. Among rows without report metadata, the latest end time takes precedence.
    These reports lack ``eligible_time``, so the existing value is preserved. Rows with a null start time
    are dropped. Both inputs share one aggregation, which partially deduplicates before the shuffle.
    """
    existing, incoming = (
        conform_to_schema(df, REPORTED_RUNS_SCHEMA)
        for df in (existing_runs, incoming_runs)
    )
    candidates = existing.withColumn("held", lit(True)).unionByName(
        incoming.withColumn("held", lit(False))
    )
    outcome = (
        when(bool_and("held"), "kept")
        .when(bool_or("held"), "replaced")
        .otherwise("inserted")
    )
    return (
        candidates.filter(col("start_time").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(
            select_preferred_record().alias("run"),
            F.max("eligible_time").alias("ever_eligible"),
            outcome.alias("outcome"),
        )
        .select(*RUN_KEY, "run.*", "ever_eligible", "outcome")
        .withColumn("eligible_time", coalesce("eligible_time", "ever_eligible"))
        .select(*existing.columns, "outcome")
    )


def select_preferred_record() -> Column:
    """Return an aggregate expression for a struct of the non-key columns of a run's highest-precedence row."""
    report_columns = ["modified_at", "file_path", "run_no"]
    return F.max(
        struct(
            *report_columns, "end_time", "duration_seconds", "status", "eligible_time"
        )
    )
