"""Rolling median, standard deviation and z-score of ordered series."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    rint,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from nightlag.functions.numbers import safe_divide, sorted_quantile
from nightlag.operators.ordered import with_trailing_window
from nightlag.operators.skew import Groups
from nightlag.settings import SpikeRule

# Round z-scores to nine decimals. One spike after three equal values has z = 2 exactly, and
# floating-point error must not decide whether that exceeds a threshold of 2.
_Z_SCALE = 1e9


class RollingColumnNames(NamedTuple):
    """Output column names for one measure's rolling statistics."""

    median: str
    deviation: str
    zscore: str


def with_zscores(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[Column],
    measures: Mapping[str, RollingColumnNames],
    rule: SpikeRule,
    position: str | None = None,
) -> DataFrame:
    """Add each measure's rolling median, sample standard deviation and z-score in a single sort.

    Nulls occupy a row in the window but are excluded from the statistics. All three are null with fewer
    than ``rule.min_history`` non-null values. The z-score is also null when all values are equal.
    """

    def build_window_columns(frame: WindowSpec) -> dict[str, Column]:
        columns = {}
        for measure in measures:
            columns[f"_{measure}_recent"] = sort_array(
                collect_list(measure).over(frame)
            )
            columns[f"_{measure}_spread"] = stddev_samp(measure).over(frame)
        return columns

    statistics, zscores = [], {}
    for measure, names in measures.items():
        window_values = col(f"_{measure}_recent")
        has_min_history = size(window_values) >= rule.min_history
        statistics.append(
            when(has_min_history, sorted_quantile(window_values, 0.5)).alias(
                names.median
            )
        )
        statistics.append(
            when(has_min_history, col(f"_{measure}_spread")).alias(names.deviation)
        )
        zscore = safe_divide(col(measure) - col(names.median), col(names.deviation))
        zscores[names.zscore] = rint(zscore * _Z_SCALE) / _Z_SCALE + 0.0

    # The generator blocks predicate pushdown. Without it, Spark would inline these expressions into
    # any filter on the z-score and sort each window many times.
    pushdown_barrier = inline(array(struct(*statistics)))
    new_columns = [
        *([position] if position else []),
        *(name for names in measures.values() for name in names),
    ]
    windowed = with_trailing_window(
        df, groups, order_by, rule.window, build_window_columns, position
    )
    return (
        windowed.select("*", pushdown_barrier)
        .withColumns(zscores)
        .select(*df.columns, *new_columns)
    )
