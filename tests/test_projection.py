"""Tests for damped trend projections on synthetic series, and forecasts that use projected covariates."""

import pytest

from tests import made_up
from tests.made_up import make_model_cells, assign_sale_ids, make_sale
from tests.support import collect_sorted_rows
from wardlens.columns import EXTERNAL_FEATURES
from wardlens.operators.smoothing import SmoothingParams, project_damped_trends
from wardlens.plans import projection
from wardlens.plans.forecast import Forecaster
from wardlens.queries import inputs


def damped_trend(year: int) -> float:
    return 1000 - 800 * 0.9**year


def test_projection_recovers_trend_despite_gaps_and_keeps_short_series_flat(spark):
    series = {
        "damped": {
            year: damped_trend(year) for year in range(16) if year not in (6, 11)
        }
        | {16: None},
        "one": {3: 7.0, None: 9.0},
        "two": {1: 1.0, 2: 5.0},
        "jump": {0: 0.0} | dict.fromkeys(range(1, 9), 50.0),
        "later": {18: 2.0},
    }
    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    series_df = spark.createDataFrame(points, "name string, year int, value double")
    projections = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            project_damped_trends(series_df, ["name"], "year", "value", [17, 20])
        )
    }
    for year in (17, 20):
        assert projections.pop(("damped", year)) == pytest.approx(
            damped_trend(year), abs=0.2
        )
        assert [projections.pop((name, year)) for name in ("one", "two", "jump")] == [
            7,
            5,
            50,
        ]
    assert projections == {("later", 20): 2}
    with pytest.raises(ValueError, match="under 1"):
        project_damped_trends(
            series_df, ["name"], "year", "value", [17], [SmoothingParams(1, 1, 1)]
        )


def test_projection_outperforms_frozen_baseline_and_clips_counts_at_zero(spark):
    covariate_rows = [
        ("ward", year, 100 * (year - 2010), 2025 - year, 5, None, 5)
        for year in range(2014, 2026)
    ]
    schema = ", ".join(
        [
            "municipality string",
            *(f"{name} long" for name in ("transaction_year", *EXTERNAL_FEATURES)),
        ]
    )
    ward_years_df = spark.createDataFrame(covariate_rows, schema)
    errors = (
        projection.compute_projection_errors(ward_years_df)
        .toPandas()
        .set_index("figure")
    )
    guest_errors = errors.loc["actual_foreign_guests"]
    assert (guest_errors["frozen_mae"] == 200).all() and (
        guest_errors["projected_mae"] < 20
    ).all()
    assert "total_counts" not in errors.index
    assert set(
        collect_sorted_rows(
            projection.project_covariates(ward_years_df), *EXTERNAL_FEATURES[1:]
        )
    ) == {(0, 5, None, 5)}


def test_static_forecast_uses_projected_guest_counts_when_enabled(spark, tmp_path):
    tables = {
        "raw_transactions": assign_sale_ids(
            [make_sale(year=year) for year in range(2022, 2026)]
        ),
        "raw_guests": [
            (year, "label", 100 * (year - 2020)) for year in range(2022, 2026)
        ],
        "price_model_terms": make_model_cells(
            (10,), (1, ("actual_foreign_guests", 650, None))
        ),
    }
    market, model = inputs.market_and_model(
        spark, made_up.write_edge_case_dataset(tmp_path, **tables)
    )
    frozen_prices, projected_prices = (
        Forecaster(market, model, projected=projected).static().rows.first()[1:]
        for projected in (False, True)
    )
    assert frozen_prices == (10,) * 6 and projected_prices == (10, 10, 11, 11, 11, 11)


def test_recursive_forecast_propagates_projected_guest_effect_to_lags(spark, tmp_path):
    cells = (
        (10,),
        (1, ("actual_foreign_guests", 650, None)),
        (100, ("median_price_1year_ago", 10.5, 11.5)),
    )
    tables = {
        "raw_transactions": assign_sale_ids(
            [make_sale(year=year) | {"area_sqm": "1"} for year in range(2022, 2026)]
        ),
        "raw_guests": [
            (year, "label", 100 * (year - 2020)) for year in range(2022, 2026)
        ],
        "price_model_terms": make_model_cells(*cells),
    }
    market, model = inputs.market_and_model(
        spark, made_up.write_edge_case_dataset(tmp_path, **tables)
    )
    assert Forecaster(market, model, projected=True).recursive().rows.first()[1:] == (
        10,
        10,
        11,
        111,
        11,
        111,
    )
