"""Scenario and forecast queries. These use the model stored in ``data_dir`` unless ``model_path`` is given."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import WARD, YEAR
from wardlens.model import explain
from wardlens.plans import features, intervals, outlook, projection, replay, scenario
from wardlens.plans.forecast import Forecaster
from wardlens.plans.segments import SEGMENT_SOURCE_COLUMNS
from wardlens.queries import inputs
from wardlens.staging import materialize
from wardlens.study import BASE_YEAR, FORECAST_YEARS


def frozen_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's guest count, resident count and lags for the last observed year."""
    statistics = {
        "guests": inputs.guests(spark, data_dir),
        "residents": inputs.residents(spark, data_dir),
    }
    return scenario.frozen_covariates(
        features.build_ward_year_stats(inputs.sales(spark, data_dir), **statistics)
    )


def projected_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each ward's guest and resident counts over the forecast years using damped trends."""
    return projection.project_covariates(
        _load_covariates(spark, data_dir)
    ).withColumnRenamed(YEAR, "forecast_year")


def covariate_projection_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of projecting and freezing each covariate, backtested from three past years."""
    return projection.compute_projection_errors(_load_covariates(spark, data_dir))


def scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold property re-dated to a future quarter, with frozen covariates."""
    return scenario.build_scenario_table(inputs.market(spark, data_dir))


def scenario_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties per ward and combination of Expo flags, as a sanity check of the scenario years."""
    return scenario.count_flag_combinations(
        inputs.sales(spark, data_dir), inputs.flag_starts(spark, data_dir), "expo"
    )


def scenario_flag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the integrated resort (IR) flags by ward and year, as a sanity check of the scenario years."""
    return scenario.pivot_flags(
        inputs.sales(spark, data_dir), inputs.flag_starts(spark, data_dir), "ir"
    )


def forecast_static(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast each property's value per year with frozen lags."""
    return (
        _build_forecaster(spark, data_dir, model_path, "id")
        .static()
        .predictions("id", WARD)
    )


def forecast_recursive(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast each property's value per year, feeding each year's ward medians into the next year's lags."""
    return (
        _build_forecaster(spark, data_dir, model_path, "id")
        .recursive()
        .predictions("id", WARD)
    )


def forecast_side_by_side(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the recursive forecast in wide format: one row per property and one column per year."""
    return _build_forecaster(spark, data_dir, model_path, "id").recursive().rows


def forecast_static_side_by_side(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the static forecast in wide format, to show where each property's predictions stop changing."""
    return _build_forecaster(spark, data_dir, model_path, "id").static().rows


def forecast_median_history(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each ward's observed median unit prices, extended by the recursive forecast."""
    return _build_forecaster(spark, data_dir, model_path).median_history()


def forecast_match_rate(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the share of predictions unchanged year over year, to detect flat static or recursive forecasts."""
    forecaster = _build_forecaster(spark, data_dir, model_path)
    return outlook.match_rates(
        {"static": forecaster.static(), "recursive": forecaster.recursive()}
    )


def forecast_ward_index(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    projected: bool = False,
) -> DataFrame:
    """Rank wards by forecast price index per year, using frozen or ``projected`` covariates."""
    forecaster = Forecaster(
        *inputs.market_and_model(spark, data_dir, model_path), projected=projected
    )
    return outlook.ward_ranking(forecaster.recursive())


def explain_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEARS.last,
    recursive: bool = True,
    model_path: str | None = None,
) -> DataFrame:
    """Break down each property's recursive or static forecast for ``year`` into term contributions."""
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    return explain.contributions(
        model, Forecaster(market, model).features_in(year, recursive), "id"
    )


def forecast_change_explained(
    spark: SparkSession,
    data_dir: str,
    before: int = BASE_YEAR,
    after: int = BASE_YEAR + 1,
    recursive: bool = True,
    model_path: str | None = None,
) -> DataFrame:
    """Attribute the change in each property's recursive or static forecast between two years to model terms."""
    return _build_forecaster(spark, data_dir, model_path, "id").changes(
        before, after, recursive
    )


def forecast_replay(
    spark: SparkSession, data_dir: str, projected: bool = False
) -> DataFrame:
    """Backtest the forecast from three past year-end cutoffs against the medians observed since."""
    return replay.backtest_forecasts(
        inputs.market(spark, data_dir, stored=replay.sale_input_columns()),
        projected=projected,
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, level: float = intervals.COVERAGE_LEVEL
) -> DataFrame:
    """Return ward unit price forecasts with prediction intervals based on past errors, and their empirical coverage."""
    return intervals.compute_forecast_intervals(
        inputs.market(spark, data_dir, stored=replay.sale_input_columns()), level
    )


def forecast_segment_screening(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank combinations of ward and property segment by price index in the last forecast year."""
    return outlook.segment_screening(
        _build_forecaster(
            spark, data_dir, model_path, *SEGMENT_SOURCE_COLUMNS
        ).recursive()
    )


def _build_forecaster(
    spark: SparkSession, data_dir: str, model_path: str | None, *carried: str
) -> Forecaster:
    return Forecaster(*inputs.market_and_model(spark, data_dir, model_path), carried)


def _load_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    statistics = {
        "guests": inputs.guests(spark, data_dir),
        "residents": inputs.residents(spark, data_dir),
    }
    ward_years = inputs.sales(spark, data_dir).select(WARD, YEAR).distinct()
    return materialize(features.add_statistics(ward_years, **statistics))
