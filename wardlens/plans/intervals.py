"""Conformal prediction intervals for ward price forecasts, calibrated on backtest errors at the same horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlens.columns import WARD
from wardlens.functions.numeric import constant_array
from wardlens.operators.calibration import compute_conformal_margins, relative_error
from wardlens.operators.lookups import attach
from wardlens.plans.features import Market
from wardlens.plans.replay import backtest_forecasts
from wardlens.study import BASE_YEAR, FORECAST_YEARS, TRAINING_YEARS, Fold, Years

COVERAGE_LEVEL = 0.9

# All actuals used for calibration were observed by the validation origin, which avoids leakage.
CALIBRATION_ORIGINS = (2016, 2017)
VALIDATION_ORIGIN = 2022


def compute_forecast_intervals(
    market: Market,
    level: float = COVERAGE_LEVEL,
    calibration_origins: Sequence[int] = CALIBRATION_ORIGINS,
    validation_origin: int = VALIDATION_ORIGIN,
) -> DataFrame:
    """Apply ``with_intervals`` to the current forecast and its backtests, each trained on data up to its origin."""
    origins = sorted({*calibration_origins, validation_origin, BASE_YEAR})
    horizon = FORECAST_YEARS.last - BASE_YEAR
    folds = [
        Fold(Years(TRAINING_YEARS.first, origin), Years(origin + 1, origin + horizon))
        for origin in origins
    ]
    origin = constant_array(origins, "bigint")[col("fold") - 1].alias("origin_year")
    median_columns = ("forecast_median", "observed_median")
    forecasts = backtest_forecasts(market, folds).select(
        origin, WARD, "forecast_year", *median_columns
    )
    return with_intervals(forecasts, level, calibration_origins, validation_origin)


def with_intervals(
    forecasts: DataFrame,
    level: float,
    calibration_origins: Sequence[int],
    validation_origin: int,
) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` at a relative ``margin`` on either side of ``forecast_median``.

    Each horizon's margin is calibrated on ``calibration_count`` errors from ``calibration_origins``, pooled over wards.
    Its ``coverage`` is the fraction of errors from ``validation_origin`` within that margin, ideally ``level``.
    """
    if validation_origin in calibration_origins:
        raise ValueError("Coverage cannot be checked on errors that set the margins")
    origin = col("origin_year")
    forecast = col("forecast_median")
    error = relative_error("forecast_median", "observed_median")
    df = forecasts.withColumns(
        {"horizon": col("forecast_year") - origin, "error": error}
    )
    margins = compute_conformal_margins(
        df.filter(origin.isin(*calibration_origins)), ["horizon"], "error", level
    )
    df = attach(df, margins, ["horizon"]).fillna({"calibration_count": 0})
    coverage = (
        df.filter(origin == validation_origin)
        .groupBy("horizon")
        .agg(expr("avg(int(error <= margin)) AS coverage"))
    )
    half_width = col("margin") * F.abs(forecast)
    bounds = [
        (forecast - half_width).alias("lower_bound"),
        (forecast + half_width).alias("upper_bound"),
    ]
    return df.join(coverage, "horizon", "left").select(
        *forecasts.columns, *margins.columns[1:], *bounds, "coverage"
    )
