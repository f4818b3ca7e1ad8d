"""Seasonal-trend decomposition using loess (STL) for each series of a panel.

Follows Cleveland, Cleveland, McRae and Terpenning (1990), without robustness weights. The smoothing weights therefore
depend only on series length, so each task smooths its equal-length series together as one matrix.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from wardlens.functions.numeric import snap_to_zero


@dataclass(frozen=True)
class StlSettings:
    """STL parameters, with standard defaults for quarterly data. Window sizes are odd numbers of points."""

    period: int = 4
    seasonal_window: int = 7
    trend_window: int = 9
    low_pass_window: int = 5
    passes: int = 5
    noise: float = 0.01


QUARTERLY_STL_SETTINGS = StlSettings()


def decompose(
    panel: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    settings: StlSettings = QUARTERLY_STL_SETTINGS,
) -> DataFrame:
    """Decompose each series into ``trend``, ``seasonal`` and ``resid`` components that sum to ``observed``.

    Null values are dropped and the remaining rows are treated as equally spaced. Series shorter than two seasonal
    cycles get null components. Seasonal and residual values within ``settings.noise`` of zero are returned as 0.
    """

    @arrow_udf("array<struct<trend: double, seasonal: double>>")
    def compute_components(series: pa.Array) -> pa.Array:
        return _decompose_batch(series, settings)

    points = sort_array(
        collect_list(struct(period, col(value).cast("double").alias("observed")))
    )
    return (
        panel.where(isnotnull(value))
        .groupBy(*keys)
        .agg(points.alias("point"))
        .withColumn("part", compute_components("point.observed"))
        .select(*keys, inline(arrays_zip("point", "part")))
        .select(
            *keys,
            "point.*",
            "part.trend",
            snap_to_zero(col("part.seasonal"), settings.noise).alias("seasonal"),
            snap_to_zero(
                expr("point.observed - part.trend - part.seasonal"), settings.noise
            ).alias("resid"),
        )
    )


def _decompose_batch(series: pa.ListArray, settings: StlSettings) -> pa.ListArray:
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    trend, seasonal = np.full((2, len(values)), np.nan)
    for length in np.unique(lengths[lengths >= 2 * settings.period]):
        indices = np.arange(length)[:, None] + offsets[:-1][lengths == length]
        trend[indices], seasonal[indices] = _fit_stl(values[indices], settings)
    components = [
        pa.array(component, from_pandas=True) for component in (trend, seasonal)
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(components, ["trend", "seasonal"])
    )


def _fit_stl(
    observed: np.ndarray, settings: StlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the STL trend and seasonal components of a matrix with shape (time, series)."""
    length, period = len(observed), settings.period
    seasonal_smoothers = [
        _build_loess_smoother(
            len(observed[season::period]), settings.seasonal_window, margin=1
        )
        for season in range(period)
    ]
    low_pass_smoother = _build_loess_smoother(length, settings.low_pass_window)
    trend_smoother = _build_loess_smoother(length, settings.trend_window)

    trend, seasonal = np.zeros((2, *observed.shape))
    cycles = np.empty((length + 2 * period, observed.shape[1]))
    for _ in range(settings.passes):
        detrended = observed - trend
        for season, smoother in enumerate(seasonal_smoothers):
            cycles[season::period] = smoother(detrended[season::period])
        moving_avg = cycles
        for width in (period, period, 3):
            moving_avg = np.lib.stride_tricks.sliding_window_view(
                moving_avg, width, axis=0
            ).mean(axis=-1)
        seasonal = cycles[period:-period] - low_pass_smoother(moving_avg)
        trend = trend_smoother(observed - seasonal)
    return trend, seasonal


def _build_loess_smoother(
    length: int, window: int, margin: int = 0
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a local linear smoother for ``length`` points that also extrapolates ``margin`` points at each end."""
    targets = np.arange(-margin, length + margin)[:, None]
    span = min(window, length)
    neighbours = np.clip(targets - window // 2, 0, length - span) + np.arange(span)
    offsets = neighbours - targets
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (window - span) // 2
    tricube = (1 - np.abs(offsets / bandwidth) ** 3) ** 3
    # The weighted least-squares fit at each target is a fixed linear combination of its neighbours.
    moment0, moment1, moment2 = (
        (tricube * offsets**power).sum(axis=1, keepdims=True) for power in range(3)
    )
    determinant = moment0 * moment2 - moment1**2
    weights = np.divide(
        tricube * (moment2 - moment1 * offsets),
        determinant,
        out=tricube / moment0,
        where=determinant > 1e-12,
    )
    return lambda values: np.einsum("tn,tns->ts", weights, values[neighbours])
