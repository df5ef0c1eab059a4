"""Metrics used to rank findings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, when

# Slow score weights: fixed points per anomaly type, plus a capped bonus that grows with the z-score.
POINTS_PER_ANOMALY = 45
BONUS_PER_DEVIATION = 2
MAX_BONUS = 10


def slow_score(cross_anomaly: Column, ts_anomaly: Column, zscore: Column) -> Column:
    """Compute a measurement's anomaly score, from 0 to 100. Null inputs contribute 0."""
    bonus = least(floor(zscore * BONUS_PER_DEVIATION), lit(MAX_BONUS))
    score = (
        when(cross_anomaly, POINTS_PER_ANOMALY).otherwise(0)
        + when(ts_anomaly, POINTS_PER_ANOMALY).otherwise(0)
        + when(zscore > 0, bonus).otherwise(0)
    )
    return score.cast("int")


def delay(duration: Column, baseline: Column) -> Column:
    """Return ``duration - baseline`` in seconds, rounded to microsecond precision."""
    return F.round(duration - baseline, 6)
