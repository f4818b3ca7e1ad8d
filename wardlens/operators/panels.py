"""Operators for panel data, which has one row per series and period.

Inputs are aggregates. Each window partition holds a single series, so its size is bounded by the number of periods.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    flatten,
    isnotnull,
    lag,
    lead,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlens.functions.quarters import quarter_start


def observed_quarters(panel: DataFrame, period: str) -> Column:
    """Return sorted quarter start dates for the cross product of the years and quarter numbers in ``panel``."""
    observed_df = panel.agg(
        collect_set(F.year(period)).alias("years"),
        collect_set(F.quarter(period)).alias("quarters"),
    )
    start_dates = transform(
        "years",
        lambda year: transform(
            "quarters", lambda quarter: quarter_start(year, quarter)
        ),
    )
    return observed_df.select(sort_array(flatten(start_dates))).scalar()


def densify(
    panel: DataFrame, keys: Sequence[str], period: str, grid: Column
) -> DataFrame:
    """Expand each series to one row per period in the sorted array ``grid``. Added rows have null measures.

    Each row is exploded to cover the missing periods after it, and the first row of a series also covers those before
    it. This avoids joining against the grid. Every period in ``panel`` must be in ``grid``.
    """
    measures = [name for name in panel.columns if name not in (*keys, period)]
    window = Window.partitionBy(*keys).orderBy(period)
    ranges_df = panel.withColumns(
        {"_own": array_position(grid, col(period)), "_length": size(grid)}
    ).withColumns(
        {
            "_from": when(row_number().over(window) == 1, 1).otherwise(col("_own")),
            "_to": coalesce(lead("_own").over(window) - 1, "_length"),
        }
    )
    is_original_row = col("_place") == col("_own")
    return ranges_df.withColumn("_place", explode(sequence("_from", "_to"))).select(
        *keys,
        element_at(grid, col("_place").cast("int")).alias(period),
        *(when(is_original_row, col(name)).alias(name) for name in measures),
    )


def interpolate_linear(
    panel: DataFrame, keys: Sequence[str], period: str, value: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with nulls in ``value`` linearly interpolated by row position within each series.

    Leading nulls are preserved and trailing nulls are forward-filled.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    neighbours_df = (
        panel.withColumn("_place", row_number().over(window))
        .withColumn(
            "_known",
            when(
                isnotnull(value),
                struct(col("_place").alias("x"), col(value).alias("y")),
            ),
        )
        .withColumns(
            {
                "_before": expr("lag(_known) IGNORE NULLS").over(window),
                "_after": expr("lead(_known) IGNORE NULLS").over(window),
            }
        )
    )
    interpolated = expr(
        "_before.y + (_after.y - _before.y) / (_after.x - _before.x) * (_place - _before.x)"
    )
    return neighbours_df.select(
        *panel.columns, coalesce(value, interpolated, "_before.y").alias(output_col)
    )


def lag_by_position(
    panel: DataFrame,
    keys: Sequence[str | Column],
    period: str,
    value: str,
    lags: Mapping[str, int],
) -> DataFrame:
    """Add a lagged ``value`` column for each row offset in ``lags``. Missing periods do not count toward the offset."""
    window = Window.partitionBy(*keys).orderBy(period)
    return panel.withColumns(
        {name: lag(value, offset).over(window) for name, offset in lags.items()}
    )


def lag_by_calendar(
    panel: DataFrame,
    keys: Sequence[str | Column],
    period: str,
    value: str,
    lags: Mapping[str, int],
) -> DataFrame:
    """Add a lagged ``value`` column for each integer ``period`` offset in ``lags``; null if that period is missing."""
    window = Window.partitionBy(*keys).orderBy(period)
    return panel.withColumns(
        {
            name: F.max(value).over(window.rangeBetween(-offset, -offset))
            for name, offset in lags.items()
        }
    )
