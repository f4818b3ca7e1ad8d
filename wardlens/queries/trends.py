"""Queries for price trends and quarterly anomalies."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import PERIOD, SERIES
from wardlens.jobs.publishing import study_events
from wardlens.operators import series
from wardlens.plans import counterfactual, level_shifts, trends
from wardlens.plans.event_study import WINDOW_YEARS
from wardlens.queries import inputs
from wardlens.sources.dataset import read_table
from wardlens.staging import create_scratch_dir


def ward_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly prices for each ward and the city into trend, seasonal and residual components."""
    return trends.decompose_ward_prices(inputs.priced_sales(spark, data_dir))


def station_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly prices around each station into trend, seasonal and residual components."""
    return trends.decompose_station_prices(inputs.priced_sales(spark, data_dir))


def trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend growth for each ward and the city from the groundbreaking to the event quarters."""
    return trends.compute_trend_growth(ward_decomposition(spark, data_dir))


def trend_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak trend price of each series and when it occurred."""
    return trends.find_trend_peaks(ward_decomposition(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all residuals, flagging those outside the thresholds derived from the citywide residuals."""
    return trends.flag_residual_anomalies(ward_decomposition(spark, data_dir))


def residual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters with the three highest and three lowest residuals in each series."""
    return series.find_extremes(
        ward_decomposition(spark, data_dir), [SERIES], PERIOD, "resid", count=3
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of residuals for each series, using ten equal-width bins."""
    histogram_df = series.compute_histogram(
        ward_decomposition(spark, data_dir), [SERIES], "resid", bins=10
    )
    return histogram_df.withColumnRenamed("count", "quarter_count")


def milestone_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residuals of each series at the event milestones, to check whether the news affected prices."""
    return trends.get_milestone_residuals(ward_decomposition(spark, data_dir))


def station_growth_vs_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's price growth relative to the city's, with its distance from the venue."""
    stations_df = inputs.geocoded_stations(spark, data_dir)
    return trends.compare_station_growth_to_city(
        inputs.priced_sales(spark, data_dir), stations_df
    )


def distance_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly correlation between unit price and venue distance."""
    stations_df = inputs.geocoded_stations(spark, data_dir)
    return trends.compute_distance_price_correlation(
        inputs.priced_sales(spark, data_dir), stations_df
    )


def distance_price_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly Spearman correlation of unit price and venue distance, robust to geocoding outliers."""
    stations_df = inputs.geocoded_stations(spark, data_dir)
    return trends.compute_distance_price_correlation(
        inputs.priced_sales(spark, data_dir), stations_df, by_rank=True
    )


def event_price_study(
    spark: SparkSession, data_dir: str, window_years: int = WINDOW_YEARS
) -> DataFrame:
    """Compare each ward's price change with the city's around each phase of every event in the calendar."""
    calendar_df = read_table(spark, data_dir, "event_calendar")
    return study_events(
        inputs.sales(spark, data_dir),
        calendar_df,
        create_scratch_dir(spark, "output"),
        window_years,
    )


def event_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event ward's prices with a synthetic control, ranking the gap against those of untreated wards."""
    return counterfactual.estimate_event_counterfactuals(
        *_load_sales_and_calendar(spark, data_dir)
    )


def counterfactual_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untreated donor wards and their weights in each event ward's synthetic control."""
    return counterfactual.compute_event_donor_weights(
        *_load_sales_and_calendar(spark, data_dir)
    )


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts in ward and station prices relative to the city, noting whether an event was announced."""
    return level_shifts.detect_level_shifts(*_load_sales_and_calendar(spark, data_dir))


def _load_sales_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.priced_sales(spark, data_dir), read_table(
        spark, data_dir, "event_calendar"
    )
