"""Test that multi-fold models clean each sale once and compute shared values once per ward and year."""

import math
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests import made_up
from tests.support import collect_sorted_rows
from wardlens.columns import MEDIAN_PRICE, WARD, YEAR
from wardlens.plans import valuation
from wardlens.plans.forecast import Forecaster
from wardlens.queries import forecasts, inputs
from wardlens.study import FOLDS, Years


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written with ``DataFrameWriter.parquet`` during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="module")
def sales_data(tmp_path_factory) -> str:
    # These sales are synthetic test data.
    sales = [
        made_up.make_sale(
            ward=("北区", "此花区", "西区")[index % 3],
            year=2014 + index % 13 if index % 50 else None,
            price=(20 + index % 7) * (3 + index % 3) * 100_000 if index % 17 else None,
            area=20 + index % 7,
        )
        for index in range(400)
    ]
    return made_up.write_edge_case_dataset(
        tmp_path_factory.mktemp("sales"),
        raw_transactions=made_up.assign_sale_ids(sales),
    )


def count_raw_sales_scans(dfs) -> int:
    return sum(
        any("raw_transactions" in path for path in df.inputFiles()) for df in dfs
    )


def test_backtest_scans_raw_sales_once_and_matches_single_fold_forecast(
    spark, sales_data, written
):
    backtest_df = forecasts.forecast_replay(spark, sales_data)
    assert count_raw_sales_scans([*written, backtest_df]) == 1

    market, (train, test) = inputs.market(spark, sales_data), FOLDS[1]
    model = valuation.build_price_regressor().fit(
        valuation.build_training_table(market, train)
    )
    train_market = replace(market, sales=market.sales.filter(col(YEAR).between(*train)))
    single_fold_df = (
        Forecaster(train_market, model, years=Years(train.last, test.last))
        .median_history()
        .filter("is_forecast")
    )
    medians = collect_sorted_rows(
        backtest_df.filter("fold = 2"), WARD, "forecast_year", "forecast_median"
    )
    assert len(medians) == 9 and medians == collect_sorted_rows(
        single_fold_df, WARD, "history_year", MEDIAN_PRICE
    )
