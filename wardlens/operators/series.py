"""Time series summaries for panel data: growth, peaks, extremes and distribution."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from wardlens.functions.numeric import percent_change, snap_to_zero
from wardlens.operators.ranking import row_number_by

# Growth (in percent) and level differences below these tolerances are treated as floating-point noise.
GROWTH_TOLERANCE = 1e-5
LEVEL_TOLERANCE = 1e-3
LEVEL_DECIMALS = 3


def compute_growth(
    panel: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    start_date: date,
    end_dates: Mapping[str, date],
) -> DataFrame:
    """Return each series' ``base`` value at ``start_date`` and a percent change column per entry in ``end_dates``."""

    def value_at(period_date: date) -> Column:
        return F.max(when(col(period) == period_date, col(value)))

    base = value_at(start_date)
    changes = {
        name: snap_to_zero(percent_change(base, value_at(end)), GROWTH_TOLERANCE)
        for name, end in end_dates.items()
    }
    return panel.groupBy(*keys).agg(
        base.alias("base"), *(change.alias(name) for name, change in changes.items())
    )


def find_peaks(
    panel: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Return each series' ``peak`` and the first period at that level (``peak_period``), omitting all-null series."""
    return (
        panel.withColumn("peak", F.max(value).over(Window.partitionBy(*keys)))
        .filter(col("peak") - col(value) <= LEVEL_TOLERANCE)
        .groupBy(*keys)
        .agg(F.max("peak").alias("peak"), F.min(period).alias("peak_period"))
    )


def find_extremes(
    panel: DataFrame, keys: Sequence[str], period: str, value: str, count: int
) -> DataFrame:
    """Return the ``count`` highest and lowest values of each series, labelled by ``direction`` and ``extreme_rank``.

    Ties are broken by earliest period.
    """
    level = F.round(value, LEVEL_DECIMALS)
    return (
        panel.filter(isnotnull(value))
        .withColumns(
            {
                "high": row_number_by([level.desc(), period], keys),
                "low": row_number_by([level, period], keys),
            }
        )
        .unpivot([*keys, period, value], ["high", "low"], "direction", "extreme_rank")
        .filter(col("extreme_rank") <= count)
        .select(*keys, "direction", "extreme_rank", period, value)
    )


def compute_histogram(
    panel: DataFrame, keys: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Compute ``bins`` equal-width bins between each series' minimum and maximum, including empty bins.

    Returns ``bin_no``, ``bin_low``, ``bin_high`` and ``count``. The last bin includes its upper edge. The bins of a
    constant series span one unit centred on its value.
    """
    series_window = Window.partitionBy(*keys)
    min_value = col("lowest")
    max_value = col("highest")
    is_constant = min_value == max_value
    padding = when(is_constant, 0.5).otherwise(0.0)
    start = min_value - padding
    stop = max_value + padding

    def bin_edge(index: Column) -> Column:
        return when(index == bins, stop).otherwise(
            start + index * ((stop - start) / bins)
        )

    # Assign bins using the same edges that are reported, so rounding errors cannot make the two inconsistent.
    edges_reached = size(
        F.filter(
            sequence(lit(0), lit(bins - 1)), lambda index: bin_edge(index) <= col(value)
        )
    )
    bin_number = when(is_constant, bins // 2 + 1).otherwise(edges_reached)
    return (
        panel.filter(isnotnull(value))
        .withColumns(
            {
                "lowest": F.min(value).over(series_window),
                "highest": F.max(value).over(series_window),
            }
        )
        .withColumn("own_bin", bin_number)
        .groupBy(*keys, "lowest", "highest")
        .agg(
            array(
                *(expr(f"count_if(own_bin = {index + 1})") for index in range(bins))
            ).alias("counts")
        )
        .select(
            *keys, "lowest", "highest", posexplode("counts").alias("before", "count")
        )
        .select(
            *keys,
            (col("before") + 1).cast("bigint").alias("bin_no"),
            bin_edge(col("before")).alias("bin_low"),
            bin_edge(col("before") + 1).alias("bin_high"),
            "count",
        )
    )
