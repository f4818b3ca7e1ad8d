"""Tests for forecast intervals: margins against reference error quantiles, and coverage on holdout errors."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.support import run_reference_sql, collect_sorted_rows
from wardlens.operators.calibration import compute_conformal_margins
from wardlens.plans.intervals import with_intervals
from wardlens.queries import forecasts

SCHEMA = "origin_year long, municipality string, forecast_year long, forecast_median double, observed_median double"


@pytest.mark.parametrize(
    ("level", "margins"), [(0.9, [None, 5, 45]), (0.55, [3, 3, 28])]
)
def test_conformal_margin_is_exact_order_statistic_with_ties(spark, level, margins):
    errors = [
        (count, float((rank + 1) // 2))
        for count in (8, 9, 99)
        for rank in range(1, count + 1)
    ]
    errors_df = spark.createDataFrame(
        [*errors, (8, None), (0, None)], "size int, error double"
    )
    assert collect_sorted_rows(
        compute_conformal_margins(errors_df, ["size"], "error", level)
    ) == list(zip((8, 9, 99), (8, 9, 99), margins))


def test_intervals_reach_nominal_coverage_unless_errors_grow(spark):
    rng = random.Random(0)
    stddevs = {(1, 1): 5, (10, 1): 5, (1, 2): 10, (10, 2): 10, (1, 3): 10, (10, 3): 30}
    rows = [
        (origin, str(ward), origin + horizon, -100.0, rng.gauss(-100, stddev))
        for (origin, horizon), stddev in stddevs.items()
        for ward in range(1000)
    ]
    rows += [
        (1, "zero", 2, 0.0, 5.0),
        (1, "unseen", 2, 5.0, None),
        (10, "far", 14, 5.0, 5.0),
    ]
    result = with_intervals(
        spark.createDataFrame(rows, SCHEMA), 0.9, [1], 10
    ).toPandas()
    by_horizon = result.query("origin_year == 10").groupby("forecast_year").first()
    assert list(by_horizon["calibration_count"]) == [1000, 1000, 1000, 0]
    np.testing.assert_allclose(
        by_horizon["coverage"], [0.9, 0.9, 0.42, np.nan], atol=0.04
    )
    np.testing.assert_allclose(
        by_horizon["upper_bound"], [-91.8, -83.6, -83.6, np.nan], atol=1
    )
    with pytest.raises(ValueError, match="set the margins"):
        with_intervals(spark.createDataFrame([], SCHEMA), 0.9, [1, 10], 10)


def test_every_ward_has_intervals_calibrated_on_early_origins(spark, tiny_data):
    result = forecasts.forecast_intervals(spark, tiny_data).toPandas()
    medians = run_reference_sql("ward_year_medians", tiny_data).to_pandas()
    expected_keys = [
        (origin, ward, origin + horizon)
        for origin in (2016, 2017, 2022, 2025)
        for ward in sorted(
            set(
                medians[medians["transaction_year"].between(2014, origin)][
                    "municipality"
                ]
            )
        )
        for horizon in range(1, 6)
    ]
    assert (
        sorted(result.iloc[:, :3].itertuples(index=False, name=None)) == expected_keys
    )
    result["error"] = (result["observed_median"] / result["forecast_median"] - 1).abs()
    for _, group in result.groupby(result["forecast_year"] - result["origin_year"]):
        errors = sorted(group.query("origin_year <= 2017")["error"].dropna())
        margin = errors[math.ceil(Fraction(9, 10) * (len(errors) + 1)) - 1]
        coverage = (
            group.query("origin_year == 2022")["error"].dropna() <= margin
        ).mean()
        np.testing.assert_allclose(
            group[["calibration_count", "coverage"]].drop_duplicates(),
            [[len(errors), coverage]],
        )
        forecast = group["forecast_median"]
        np.testing.assert_allclose(
            group["lower_bound"], forecast - margin * forecast.abs()
        )
