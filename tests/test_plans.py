"""Tests that physical plans use the intended joins, shuffles and scans for large inputs."""

import re

import pytest

from tests.support import get_query_plan, session_settings
from wardlens.queries import features, forecasts, modelling, prices, trends


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so the small sales table is planned like a large one."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_main_plan_branch(df) -> str:
    """Return the operators above the plan's first file scan, which process the large input."""
    return get_query_plan(df).split("FileScan")[0]


@pytest.mark.parametrize(
    "query",
    [
        features.feature_table,
        forecasts.scenario_table,
        modelling.score_sales,
        modelling.explain_sales,
        forecasts.forecast_static,
    ],
)
def test_enrichment_and_scoring_avoid_shuffles_and_python_udfs(spark, tiny_data, query):
    operators = get_main_plan_branch(query(spark, tiny_data))
    assert "BroadcastHashJoin" in operators
    assert not re.search("Exchange|SortMergeJoin|Python|Arrow", operators)


@pytest.mark.parametrize(
    "query", [prices.station_panel_filled, trends.station_decomposition]
)
def test_panel_queries_use_one_shuffle_and_no_joins(spark, tiny_data, query):
    plan = get_query_plan(query(spark, tiny_data))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Join|Cartesian", plan)


def test_medians_push_down_city_filter_and_prune_columns(spark, tiny_data):
    plan = get_query_plan(prices.ward_year_medians(spark, tiny_data), "formatted")
    assert "StringStartsWith(municipality,大阪市)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = set(re.findall(r"(\w+):", read_schema))
    assert columns == {
        "municipality",
        "transaction_price",
        "area_sqm",
        "transaction_period",
    }
