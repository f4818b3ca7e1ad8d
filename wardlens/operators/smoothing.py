"""Forecasts for short series using damped-trend exponential smoothing (Gardner and McKenzie, 1985).

A grid search selects the parameters with the lowest one-step-ahead squared error for each series. The recursion is a
fold over an array, so it runs entirely in the JVM after one shuffle by series.
"""

from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from wardlens.functions.numeric import constant_array


class SmoothingParams(NamedTuple):
    """The per-period trend damping factor (below 1) and the smoothing factors for level and trend."""

    damping: float
    level_gain: float
    trend_gain: float


# Ties are broken by grid order. The first entry is the naive forecast, which repeats the last value.
SMOOTHING_PARAM_GRID = tuple(
    SmoothingParams(*params)
    for params in product((0.0, 0.8, 0.9, 0.98), (1.0, 0.8, 0.5), (0.05, 0.2, 0.5))
)

_SMOOTHING_PARAMS_TYPE = (
    "struct<damping: double, level_gain: double, trend_gain: double>"
)


def project_damped_trends(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    target_periods: Iterable[int],
    param_grid: Sequence[SmoothingParams] = SMOOTHING_PARAM_GRID,
) -> DataFrame:
    """Forecast each series at the ``target_periods`` after its end, as ``period``, ``projected`` and ``last_value``.

    Periods must be integers, unique within a series. Rows with a null period or value are dropped, and the trend
    continues across gaps. The first two values initialise the level and trend, so parameter selection needs a third.
    """
    if not all(0 <= params.damping < 1 for params in param_grid):
        raise ValueError("Damping must be at least 0 and under 1")
    point = struct(
        col(period).cast("bigint").alias("at"), col(value).cast("double").alias("value")
    )
    points = sort_array(collect_list(point)).alias("_points")
    series = df.dropna(subset=[period, value]).groupBy(*keys).agg(points)

    def fit_candidate(params: Column, grid_index: Column) -> Column:
        def to_sortable_result(state: Column) -> Column:
            # Cast to single precision so that candidates whose errors differ only by rounding are tied.
            return struct(
                state["squares"].cast("float"),
                grid_index,
                state.alias("end"),
                params["damping"].alias("damping"),
            )

        remaining_points = F.slice("_points", 3, size("_points"))
        return aggregate(
            remaining_points,
            _initial_state(col("_points")),
            lambda acc, x: _update_state(acc, x, params),
            to_sortable_result,
        )

    grid = constant_array(
        (params._asdict() for params in param_grid), _SMOOTHING_PARAMS_TYPE
    )
    fitted = series.withColumn("_best", array_min(transform(grid, fit_candidate)))
    final_state = col("_best.end")
    target_period = col(period)
    projected = _project_state(final_state, target_period, col("_best.damping")).alias(
        "projected"
    )
    return (
        fitted.withColumn(period, explode(constant_array(target_periods, "bigint")))
        .filter(target_period > final_state["at"])
        .select(
            *keys,
            period,
            projected,
            element_at("_points", -1)["value"].alias("last_value")
        )
    )


def _state_struct(period: Column, level: Column, trend: Column, sse: Column) -> Column:
    return struct(
        period.alias("at"),
        level.alias("level"),
        trend.alias("trend"),
        sse.alias("squares"),
    )


def _initial_state(points: Column) -> Column:
    first = points[0]
    second = coalesce(get(points, 1), points[0])
    slope = (second["value"] - first["value"]) / greatest(
        second["at"] - first["at"], lit(1)
    )
    return _state_struct(second["at"], second["value"], slope, lit(0.0))


def _project_state(state: Column, target_period: Column, damping: Column) -> Column:
    return state["level"] + state["trend"] * damping * (
        1 - F.pow(damping, target_period - state["at"])
    ) / (1 - damping)


def _update_state(state: Column, point: Column, params: Column) -> Column:
    forecast = _project_state(state, point["at"], params["damping"])
    error = point["value"] - forecast
    correction = params["level_gain"] * error
    trend = (
        state["trend"] * F.pow(params["damping"], point["at"] - state["at"])
        + params["trend_gain"] * correction
    )
    return _state_struct(
        point["at"], forecast + correction, trend, state["squares"] + error * error
    )
