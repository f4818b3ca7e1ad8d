"""Test scenarios and forecasts, using models small enough to check by hand."""

from itertools import product

import pandas as pd
import pytest

from tests import made_up
from tests.made_up import make_model_cells, assign_sale_ids, make_sale
from tests.support import run_reference_sql, collect_sorted_rows
from wardlens.columns import EVENT_FLAGS, FROZEN_COLUMNS
from wardlens.plans import replay
from wardlens.plans.forecast import Forecaster
from wardlens.queries import forecasts, inputs
from wardlens.study import FOLDS


@pytest.fixture(scope="module")
def compounding(spark, tmp_path_factory) -> Forecaster:
    """Return a forecaster whose model predicts the previous year's median plus 10.

    The input is two sales of one square metre each, priced at 100 in 2024 and 200 in 2025.
    """
    cells = (
        (lag + 10, ("median_price_1year_ago", lag, lag + 1))
        for lag in range(100, 300, 10)
    )
    data_dir = made_up.write_edge_case_dataset(
        tmp_path_factory.mktemp("compounding"),
        raw_transactions=assign_sale_ids(
            [
                make_sale(year=2024, price=100, area=1),
                make_sale(year=2025, price=200, area=1),
            ]
        ),
        price_model_terms=make_model_cells(*cells),
    )
    return Forecaster(*inputs.market_and_model(spark, data_dir))


def test_predictions_feed_lag_features_without_overwriting_observed_medians(
    compounding,
):
    assert (
        collect_sorted_rows(compounding.recursive().rows)
        == [("北区", 110, 210, 220, 230, 240, 250)] * 2
    )
    history_df = (
        compounding.median_history()
        .where("history_year BETWEEN 2023 AND 2026")
        .drop("municipality")
    )
    assert collect_sorted_rows(history_df) == [
        (2023, False, None),
        (2024, False, 100),
        (2025, False, 200),
        (2026, True, 210),
    ]


def test_changes_between_any_two_forecast_years(compounding):
    assert (
        collect_sorted_rows(compounding.changes(2028, 2026))
        == [("median_price_1year_ago", 230, 210, -20)] * 2
    )
    with pytest.raises(ValueError, match="between 2025 and 2030"):
        compounding.changes(2025, 2031)


def test_scenario_changes_only_dates_flags_and_frozen_covariates(
    spark, awkward_data, tmp_path
):
    scenario = forecasts.scenario_table(spark, awkward_data).toArrow().sort_by("id")
    reordered_dir = made_up.write_edge_case_dataset(
        tmp_path, raw_transactions=made_up.make_edge_case_sales()[::-1]
    )
    assert scenario.equals(
        forecasts.scenario_table(spark, reordered_dir).toArrow().sort_by("id")
    )

    actual = scenario.to_pandas()
    date_columns = ["transaction_year", "transaction_quarter"]
    assert set(map(tuple, actual[date_columns].values)) == set(
        product(range(2026, 2031), range(1, 5))
    )
    features, frozen_covariates, flags = (
        run_reference_sql(name, awkward_data).to_pandas()
        for name in ("feature_table", "frozen_covariates", "ward_year_flags")
    )
    expected = (
        features.drop(
            columns=[
                "transaction_price",
                "price_per_sqm",
                *date_columns,
                *FROZEN_COLUMNS,
                *EVENT_FLAGS,
            ]
        )
        .merge(actual[["id", *date_columns]])
        .merge(frozen_covariates, how="left")
        .merge(flags, how="left")
        .sort_values("id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual, expected, check_like=True, check_dtype=False)


def test_backtest_forecasts_are_close_to_observed_medians(spark, small_data):
    backtest_pdf = forecasts.forecast_replay(spark, small_data).toPandas()
    medians_pdf = run_reference_sql("ward_year_medians", small_data).to_pandas()
    for (_, rows), fold in zip(backtest_pdf.groupby("fold"), FOLDS, strict=True):
        counts = (
            medians_pdf[medians_pdf["transaction_year"].between(*fold.train)]
            .groupby("municipality")["sale_count"]
            .sum()
        )
        expected = [
            (ward, year, count)
            for ward, count in counts.items()
            for year in fold.test.each()
        ]
        assert (
            sorted(
                zip(rows["municipality"], rows["forecast_year"], rows["property_count"])
            )
            == expected
        )
        assert rows["forecast_error"].equals(
            rows["forecast_median"] - rows["observed_median"]
        )
        assert (rows["forecast_error"].abs() / rows["observed_median"]).median() <= 0.25


def test_backtest_has_no_leakage_and_is_null_without_training_prices(spark, tmp_path):
    def run_backtest(future_price):
        sales = [
            make_sale(year=year, price=price, area=2)
            for year, price in ((2016, None), (2019, 80), (2020, future_price))
        ]
        data_dir = made_up.write_edge_case_dataset(
            tmp_path / str(future_price), raw_transactions=assign_sale_ids(sales)
        )
        return collect_sorted_rows(
            replay.backtest_forecasts(inputs.market(spark, data_dir), FOLDS[:2]).drop(
                "municipality"
            )
        )

    for future_price in (100, 900):
        assert run_backtest(future_price) == [
            *((1, year, 1, None, None, None) for year in (2017, 2018)),
            (1, 2019, 1, None, 40, None),
            (2, 2020, 2, 40, future_price / 2, 40 - future_price / 2),
            *((2, year, 2, 40, None, None) for year in (2021, 2022)),
        ]
