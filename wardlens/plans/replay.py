"""Backtest the recursive forecast to measure how errors accumulate as predicted medians are reused as lags."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from wardlens.columns import MEDIAN_PRICE, WARD, YEAR
from wardlens.functions.numeric import constant_array
from wardlens.model.additive import AdditiveModel
from wardlens.model.evaluation import by_fold
from wardlens.operators.lookups import attach
from wardlens.plans import scenario, valuation
from wardlens.plans.features import Market
from wardlens.plans.forecast import Forecaster
from wardlens.staging import run_concurrently, materialize_with_cleanup
from wardlens.study import FOLDS, Fold, Years


def sale_input_columns() -> list[str | Column]:
    """Return the sale columns that a materialized market needs for training and forecasting."""
    return [*valuation.SALE_INPUTS, scenario.sampled_quarter()]


def backtest_forecasts(
    market: Market, folds: Sequence[Fold] = FOLDS, projected: bool = False
) -> DataFrame:
    """Return the forecast and observed median unit prices and their difference per ``fold``, ward and test year.

    Each fold fits a model on its training years only and forecasts the ``property_count`` sales from those years, with
    the last training year as the origin. The forecast is null if the fold has no training prices. External covariates
    are frozen at the origin unless ``projected`` is set. Cleaning and the distance join run once for all fits and folds.
    """
    train_spans = [fold.train for fold in folds]
    all_years = Years(
        min(span.first for span in train_spans), max(span.last for span in train_spans)
    )

    def run_backtests() -> DataFrame:
        materialized = market.stored(*sale_input_columns())
        models = valuation.build_market_regressor(materialized).fit_spans(
            valuation.build_training_table(materialized, all_years), YEAR, train_spans
        )
        tasks = (
            partial(_backtest_fold, materialized, fold, model, projected)
            for fold, model in zip(folds, models)
        )
        return by_fold(run_concurrently(market.sales.sparkSession, *tasks))

    forecasts = materialize_with_cleanup(run_backtests)
    observed = market.ward_years.selectExpr(
        WARD, f"{YEAR} AS forecast_year", f"{MEDIAN_PRICE} AS observed_median"
    )
    joined = attach(forecasts, observed, [WARD, "forecast_year"]).select(
        *forecasts.columns, "observed_median"
    )
    return joined.withColumn(
        "forecast_error", expr("forecast_median - observed_median")
    )


def _backtest_fold(
    market: Market, fold: Fold, model: AdditiveModel | None, projected: bool
) -> DataFrame:
    in_training = col(YEAR).between(*fold.train)
    test_years = explode(constant_array(fold.test.each(), "bigint")).alias(
        "forecast_year"
    )
    wards = (
        market.ward_years.filter(in_training)
        .groupBy(WARD)
        .agg(F.sum("sale_count").alias("property_count"))
    )
    ward_years = wards.select(WARD, test_years, "property_count")
    if model is None:
        return ward_years.withColumn("forecast_median", lit(None).cast("double"))
    train_market = replace(market, sales=market.sales.filter(in_training))
    years = Years(fold.train.last, fold.test.last)
    history = Forecaster(
        train_market, model, years=years, projected=projected
    ).median_history()
    medians = history.selectExpr(
        WARD, "history_year AS forecast_year", f"{MEDIAN_PRICE} AS forecast_median"
    )
    return attach(ward_years, medians, [WARD, "forecast_year"])
