"""Tests that comparing station and city price growth avoids unnecessary shuffling."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.support import get_query_plan, collect_sorted_rows
from wardlens.columns import DISTANCE, QUARTER, STATION, UNIT_PRICE, YEAR
from wardlens.operators import quantiles
from wardlens.plans import trends


def make_skewed_sales_df(spark):
    """Return twelve quarters of skewed sales and a station distance lookup.

    One station has a third of the sales, some sales have a null station, and the rest are spread
    across 100 low-volume stations.
    """
    sales_df = spark.range(3600).select(
        expr(
            "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 30 > 1 THEN string(id div 36) END"
        ).alias(STATION),
        expr("2023 + id div 12 % 3").alias(YEAR),
        expr("1 + id div 3 % 4").alias(QUARTER),
        expr("double(1000 + id * 7 % 500)").alias(UNIT_PRICE),
    )
    return sales_df, spark.createDataFrame(
        [("busy", 1.5)], f"{STATION} string, {DISTANCE} double"
    )


def test_only_city_and_high_volume_stations_use_histogram_medians(spark, monkeypatch):
    sort_based_rows = collect_sorted_rows(
        trends.compare_station_growth_to_city(*make_skewed_sales_df(spark))
    )
    original_histogram = quantiles._histogram
    bucketed_keys = set()

    def spy_histogram(df, keys, resolution):
        bucketed_keys.update(collect_sorted_rows(df.select(keys[0]).distinct()))
        return original_histogram(df, keys, resolution)

    monkeypatch.setattr(quantiles, "_histogram", spy_histogram)
    monkeypatch.setitem(quantiles.median_by.__kwdefaults__, "group_limit", 50)
    assert (
        collect_sorted_rows(
            trends.compare_station_growth_to_city(*make_skewed_sales_df(spark))
        )
        == sort_based_rows
    )
    assert len(sort_based_rows) == 101 and bucketed_keys == {(None,), ("busy",)}


def test_gap_filling_and_decomposition_reuse_median_partitioning(spark, monkeypatch):
    original_decompose, plans = trends.decompose, []

    def spy_decompose(*args):
        components_df = original_decompose(*args)
        plans.append(get_query_plan(components_df))
        return components_df

    monkeypatch.setattr(trends, "decompose", spy_decompose)
    persisted_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        trends.compare_station_growth_to_city(*make_skewed_sales_df(spark)).count()
        == 101
    )
    assert plans and not any(
        re.search(r"Exchange hashpartitioning\(series", plan) for plan in plans
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdds_before


@pytest.mark.parametrize("group_limit", [quantiles.MAX_GROUP_ROWS, 20])
def test_null_and_duplicate_handling_is_independent_of_group_limit(
    spark, monkeypatch, group_limit
):
    monkeypatch.setitem(quantiles.median_by.__kwdefaults__, "group_limit", group_limit)
    # The synthetic prices are linear, so the trend equals the series. Only the city series has sales in 2022.
    linear_sales = [
        (2022 + step // 4, 1 + step % 4, 50.0 + 10 * step) for step in range(16)
    ]
    rows = [(None, *sale) for sale in linear_sales] + [
        ("a", *sale) for sale in linear_sales[4:]
    ] * 2
    rows += [
        ("gaps", *linear_sales[4]),
        ("gaps", *linear_sales[15]),
        ("gaps", 2024, 1, None),
        ("unpriced", 2024, 1, None),
    ]
    rows += [("a", None, 1, 9.0), ("a", 2024, 1, None), ("late", *linear_sales[6])]
    sales_df = spark.createDataFrame(
        rows, f"{STATION} string, {YEAR} long, {QUARTER} long, {UNIT_PRICE} double"
    )
    stations_df = spark.createDataFrame(
        [("a", 1.5)], f"{STATION} string, {DISTANCE} double"
    )
    expected_growth = pytest.approx(100)
    expected_excess_growth = pytest.approx(0, abs=1e-9)
    result = collect_sorted_rows(
        trends.compare_station_growth_to_city(sales_df, stations_df)
    )
    assert result == [
        ("a", 25, 1.5, expected_growth, expected_excess_growth),
        ("gaps", 3, None, expected_growth, expected_excess_growth),
    ]


def test_station_growth_is_empty_without_sales(spark):
    sales_df, stations_df = make_skewed_sales_df(spark)
    assert (
        collect_sorted_rows(
            trends.compare_station_growth_to_city(sales_df.limit(0), stations_df)
        )
        == []
    )
