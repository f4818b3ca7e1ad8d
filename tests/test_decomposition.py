"""Test STL decomposition against its defining properties and a pointwise reference implementation."""

import numpy as np
import pytest

from wardlens.operators.decomposition import (
    QUARTERLY_STL_SETTINGS,
    StlSettings,
    decompose,
)


def run_decomposition(spark, series: dict, settings=QUARTERLY_STL_SETTINGS):
    rows = [
        (key, time, value)
        for key in series
        for time, value in enumerate(np.asarray(series[key]).tolist())
    ]
    panel_df = spark.createDataFrame(rows[::-1], "key string, time int, value double")
    components = (
        decompose(panel_df, ["key"], "time", "value", settings)
        .orderBy("time")
        .toPandas()
    )
    return dict(iter(components.groupby("key")))


def loess_at(values, target, window):
    neighbors = np.array(
        sorted(range(len(values)), key=lambda index: abs(index - target))[:window]
    )
    bandwidth = np.abs(neighbors - target).max() + max(window - len(values), 0) // 2
    weights = (1 - (np.abs(neighbors - target) / bandwidth) ** 3) ** 3
    return np.polyval(
        np.polyfit(neighbors, values[neighbors], 1, w=np.sqrt(weights)), target
    )


def reference_stl(values, settings):
    period = settings.period
    times = range(len(values))
    trend = np.zeros(len(values))
    for _ in range(settings.passes):
        extended_times = range(-period, len(values) + period)
        subseries = [(values - trend)[season::period] for season in range(period)]
        cycle = [
            loess_at(subseries[t % period], t // period, settings.seasonal_window)
            for t in extended_times
        ]
        low_pass = cycle
        for width in (period, period, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = np.array(
            [
                cycle[t + period] - loess_at(low_pass, t, settings.low_pass_window)
                for t in times
            ]
        )
        trend = np.array(
            [loess_at(values - seasonal, t, settings.trend_window) for t in times]
        )
    return trend, seasonal


@pytest.mark.parametrize(
    ("settings", "lengths"),
    [
        (QUARTERLY_STL_SETTINGS, [8, 9, 11, 23, 48, 48]),
        (StlSettings(period=12, trend_window=23, low_pass_window=13), [24, 50]),
    ],
)
def test_mixed_length_series_match_reference_stl(spark, settings, lengths):
    rng = np.random.default_rng(3)
    series = {
        str(index): rng.normal(5e5, 5e4, length) for index, length in enumerate(lengths)
    }
    components = run_decomposition(spark, series, settings)
    for key, values in series.items():
        trend, seasonal = reference_stl(values, settings)
        np.testing.assert_allclose(components[key]["trend"], trend, atol=1e-5)
        np.testing.assert_allclose(components[key]["seasonal"], seasonal, atol=1e-5)
        np.testing.assert_allclose(
            components[key]["resid"], values - trend - seasonal, atol=0.01
        )


def test_recovers_linear_trend_and_seasonality(spark):
    trend = 1000 + 7.0 * np.arange(30)
    seasonal = np.resize([5.0, -2.0, 1.0, -4.0], 30)
    components = run_decomposition(
        spark, {"sloped": trend + seasonal, "constant": [4e5] * 9}
    )
    np.testing.assert_allclose(
        components["sloped"][["trend", "seasonal"]].T, [trend, seasonal]
    )
    np.testing.assert_allclose(components["constant"]["trend"], 4e5)
    assert not components["sloped"]["resid"].any() and not components["constant"][
        ["seasonal", "resid"]
    ].any(axis=None)


def test_short_series_keep_rows_with_null_components(spark):
    (short_series,) = run_decomposition(
        spark, {"short": [None, *map(float, range(7))], "empty": [None]}
    ).values()
    assert list(short_series["observed"]) == list(range(7))
    assert short_series[["trend", "seasonal", "resid"]].isna().all(axis=None)
