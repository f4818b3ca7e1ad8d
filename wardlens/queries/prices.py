"""Queries for median prices by location, period and property segment."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import PERIOD, STATION, WARD, YEAR
from wardlens.plans import hedonic, prices, segments
from wardlens.queries import inputs
from wardlens.study import BASE_YEAR, RUN_UP_YEARS, Years


def ward_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median unit price by ward and year."""
    return prices.ward_year_medians(inputs.priced_sales(spark, data_dir)).dropna(
        subset=[YEAR]
    )


def city_quarter_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact citywide median unit price by quarter."""
    return prices.compute_city_quarter_medians(inputs.priced_sales(spark, data_dir))


def approx_quarter_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quarterly medians for each ward and the city in a single pass."""
    return prices.compute_approx_quarter_medians(inputs.priced_sales(spark, data_dir))


def ward_panel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly medians by ward, with missing quarters interpolated."""
    return prices.build_interpolated_panel(
        prices.compute_quarterly_medians(inputs.priced_sales(spark, data_dir), WARD),
        WARD,
    )


def unfilled_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ward-quarters whose price is still null after interpolation, which excludes them from the trends."""
    return (
        ward_panel_filled(spark, data_dir)
        .filter("filled_price IS NULL")
        .select(WARD, PERIOD, "sale_count")
    )


def station_panel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly medians by station, with missing quarters interpolated."""
    station_sales_df = inputs.priced_sales(spark, data_dir).dropna(subset=[STATION])
    return prices.build_interpolated_panel(
        prices.compute_quarterly_medians(station_sales_df, STATION), STATION
    )


def segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's yearly medians by layout, walk time, building age, renovation and structure."""
    return segments.compute_segment_medians(inputs.priced_sales(spark, data_dir))


def segment_growth_ranking(
    spark: SparkSession, data_dir: str, years: Years = RUN_UP_YEARS
) -> DataFrame:
    """Rank each ward's property segments by price growth in the run-up to the event."""
    return segments.compute_segment_growth(inputs.priced_sales(spark, data_dir), years)


def hedonic_price_index(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each ward's yearly price index, holding property characteristics constant."""
    return hedonic.price_index(inputs.priced_sales(spark, data_dir), base_year)
