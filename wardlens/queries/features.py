"""Queries for the feature table and its intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import LAGS, UNIT_PRICE, WARD, YEAR
from wardlens.jobs.publishing import publish_station_lookup
from wardlens.plans import events, features, prices
from wardlens.queries import inputs
from wardlens.sources.dataset import read_table
from wardlens.staging import materialize, create_scratch_dir
from wardlens.study import EVENTS


def sale_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city sale with its price per square metre."""
    return inputs.priced_sales(spark, data_dir)


def station_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lookup table of station coordinates and distances to the venue."""
    geocoded = inputs.geocoded_stations(spark, data_dir)
    return publish_station_lookup(
        inputs.sales(spark, data_dir), geocoded, create_scratch_dir(spark, "output")
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its ward's median unit price for the five previous years that had sales."""
    priced_sales = inputs.priced_sales(spark, data_dir)
    ward_lags = materialize(
        prices.with_trading_lags(prices.ward_year_medians(priced_sales))
    )
    return prices.add_lags(priced_sales, ward_lags).select(
        "id", WARD, YEAR, UNIT_PRICE, *LAGS
    )


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its ward's median unit price lagged by one to five calendar years."""
    priced_sales = inputs.priced_sales(spark, data_dir)
    ward_lags = materialize(
        prices.with_calendar_lags(prices.ward_year_medians(priced_sales))
    )
    return prices.add_lags(priced_sales, ward_lags).select("id", WARD, YEAR, *LAGS)


def event_phase_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start year of each phase per event and ward."""
    return events.pivot_phase_start_years(read_table(spark, data_dir, "event_calendar"))


def event_flags(
    spark: SparkSession, data_dir: str, event_names: Sequence[str] = EVENTS
) -> DataFrame:
    """Return each sale with flags for the event phases its ward had reached by the sale year."""
    start_years = events.flag_starts(
        read_table(spark, data_dir, "event_calendar"), event_names
    )
    flagged = events.add_event_flags(
        inputs.sales(spark, data_dir).select("id", WARD, YEAR), start_years, event_names
    )
    return flagged.select("id", WARD, YEAR, flagged.colRegex("`(?s).*_flag`"))


def base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales joined with guest, resident and lodging facility counts."""
    sales, guests, residents, facilities = inputs.silver_tables(spark, data_dir)
    return features.build_base_table(sales, guests, residents, materialize(facilities))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with all analysis and model features: statistics, unit price, lags, flags and distance."""
    return inputs.market(spark, data_dir).features()
