"""Data quality checks for sales completeness and lookup coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    expr,
    isnotnull,
    quarter,
    year,
)

from wardlens.columns import (
    AREA,
    FEATURE_COLUMNS,
    PERIOD,
    QUARTER,
    SHARED_FEATURES,
    STATION,
    WARD,
    YEAR,
)
from wardlens.operators.lookups import broadcast_if_small, coverage
from wardlens.operators.merging import union_with_label
from wardlens.operators.panels import densify, observed_quarters
from wardlens.operators.profiling import count_distinct_values, rank_value_frequencies
from wardlens.operators.ranking import row_number_by, top_n_per_group
from wardlens.plans.features import LOOKUP_KEYS, Market, rename_year_key
from wardlens.plans.prices import filter_dated_sales
from wardlens.staging import materialize

DESCRIPTIVE_COLUMNS = (
    "layout",
    "structure",
    "current_use",
    "future_use",
    "renovation",
    "transaction_notes",
)


def sale_counts(sales: DataFrame) -> DataFrame:
    """Count sales at ward-quarter, ward and city level, labelled by ``grain``.

    Sales with a null year are included only in the ward and city totals.
    """
    quarterly_counts = _count_sales_per_quarter(sales)
    total = expr("coalesce(sum(sale_count), 0) AS sale_count")
    counts_by_grain = {
        "ward_quarter": quarterly_counts.filter(isnotnull(YEAR)),
        "ward": quarterly_counts.groupBy(WARD).agg(total),
        "city": quarterly_counts.agg(total),
    }
    return union_with_label(counts_by_grain, "grain")


def find_panel_gaps(sales: DataFrame) -> DataFrame:
    """Find ward-quarters with no sales among all combinations of observed wards, years and quarter numbers."""
    quarterly_counts = filter_dated_sales(_count_sales_per_quarter(sales)).select(
        WARD, PERIOD, "sale_count"
    )
    return (
        densify(
            quarterly_counts,
            [WARD],
            PERIOD,
            observed_quarters(quarterly_counts, PERIOD),
        )
        .filter("sale_count IS NULL")
        .select(
            WARD,
            year(PERIOD).cast("bigint").alias(YEAR),
            quarter(PERIOD).cast("bigint").alias(QUARTER),
        )
    )


def compute_lookup_coverage(
    sales: DataFrame,
    guests: DataFrame,
    residents: DataFrame,
    facilities: DataFrame,
    geocoded_stations: DataFrame,
) -> DataFrame:
    """For each lookup, count the sales that are matched, are unmatched or have a null join key."""
    ward_year_counts = materialize(sales.groupBy(WARD, YEAR).count())
    join_inputs = {
        "guests": (ward_year_counts, guests),
        "residents": (ward_year_counts, residents),
        "facilities": (ward_year_counts, facilities),
        "stations": (sales.groupBy(STATION).count(), geocoded_stations),
    }
    coverage_by_lookup = {
        name: coverage(key_counts, rename_year_key(lookup), LOOKUP_KEYS[name])
        for name, (key_counts, lookup) in join_inputs.items()
    }
    renames = {
        outcome: f"{outcome}_sales" for outcome in ("matched", "unmatched", "null_key")
    }
    return union_with_label(coverage_by_lookup, "lookup_name").withColumnsRenamed(
        renames
    )


def count_distinct_feature_values(market: Market) -> DataFrame:
    """Count the distinct values in each feature column.

    Features that are constant within a ward and year have the same values in the ward-year table and are counted there.
    """
    shared_columns = [WARD, *SHARED_FEATURES]
    return count_distinct_values(market.features().drop(*shared_columns)).union(
        count_distinct_values(market.ward_years.select(*shared_columns))
    )


def compute_category_frequencies(sales: DataFrame) -> DataFrame:
    """Count the values of each descriptive column per ward and rank them by frequency."""
    renames = {
        "value": "category_value",
        "count": "sale_count",
        "rank": "frequency_rank",
    }
    return rank_value_frequencies(
        sales, [WARD], DESCRIPTIVE_COLUMNS
    ).withColumnsRenamed(renames)


def preview_ward_features(market: Market, rows_per_ward: int = 5) -> DataFrame:
    """Return features for each ward's first sales by id, enriching only those rows with the full market's lookups."""
    # Select the ids first so that the sort handles two columns instead of the full row.
    preview_ids = materialize(
        top_n_per_group(
            market.sales, [WARD], ["id"], rows_per_ward, "preview_no"
        ).select("id", "preview_no")
    )
    preview_sales = market.sales.join(broadcast_if_small(preview_ids), "id")
    return (
        replace(market, sales=preview_sales)
        .joined()
        .select(*FEATURE_COLUMNS, "preview_no")
    )


def rank_wards_by_area(priced_sales: DataFrame) -> DataFrame:
    """Rank wards by ascending mean floor area, to check whether area is a proxy for location."""
    mean_areas = priced_sales.groupBy(WARD).agg(avg(AREA).alias("mean_area_sqm"))
    return mean_areas.withColumn(
        "area_rank", row_number_by([asc_nulls_last("mean_area_sqm"), WARD])
    )


def _count_sales_per_quarter(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.groupBy(WARD, YEAR, QUARTER).agg(count("*").alias("sale_count"))
    )
