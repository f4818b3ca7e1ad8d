"""Data profiling and data quality queries to run before analysis."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import profiling
from wardlens.plans import audits, stations
from wardlens.queries import inputs
from wardlens.sources.dataset import read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of each feature column."""
    return profiling.profile_nulls(inputs.market(spark, data_dir).features())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each feature column, to detect constants and identifiers."""
    return audits.count_distinct_feature_values(inputs.market(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``distinct_counts``, shuffling sketches instead of values."""
    return profiling.approx_count_distinct_values(
        inputs.market(spark, data_dir).features()
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for categorical columns by ward, to find categories too sparse to be reliable."""
    return audits.compute_category_frequencies(inputs.sales(spark, data_dir))


def ward_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five feature rows per ward as a deterministic sample for manual inspection."""
    return audits.preview_ward_features(inputs.market(spark, data_dir))


def sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by ward and quarter, with ward subtotals and a grand total."""
    return audits.sale_counts(inputs.sales(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ward-quarters with no sales."""
    return audits.find_panel_gaps(inputs.sales(spark, data_dir))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched sales for each lookup table, to expose spelling variants and missing years."""
    return audits.compute_lookup_coverage(
        *inputs.silver_tables(spark, data_dir),
        inputs.geocoded_stations(spark, data_dir)
    )


def unresolved_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with no distance, with the reason and affected sale count, so geocoding can be retried."""
    return stations.find_unresolved_stations(
        inputs.sales(spark, data_dir), read_table(spark, data_dir, "geocode_replies")
    )


def ward_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wards by mean floor area per sale."""
    return audits.rank_wards_by_area(inputs.priced_sales(spark, data_dir))
