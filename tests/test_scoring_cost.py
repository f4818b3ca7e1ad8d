"""Tests that scoring code can be JIT-compiled in any session and avoids storing redundant data per sale."""

import re

import pytest

from tests.support import get_query_plan, session_settings
from wardlens.plans import valuation
from wardlens.plans.forecast import Forecaster
from wardlens.queries import inputs

# The JVM does not JIT-compile methods above this bytecode size, however often they run.
JIT_METHOD_LIMIT_BYTES = 8000


def max_codegen_method_size(df) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_query_plan(df.select("*"), "codegen"),
                ),
            )
        )


@pytest.fixture(scope="module")
def market_and_model(spark, tiny_data):
    return inputs.market_and_model(spark, tiny_data)


def test_scoring_codegen_stays_under_jit_limit(market_and_model):
    market, model = market_and_model
    assert (
        max_codegen_method_size(
            model.transform(market.features()).select("id", "prediction")
        )
        < JIT_METHOD_LIMIT_BYTES
    )


def test_materialized_scores_are_complete_without_duplicating_ward_features(
    spark, market_and_model
):
    market, model = market_and_model
    expected_df = valuation.valued_sales(model, market)
    materialized_df = valuation.materialize_scored_sales(model, market)
    assert (
        materialized_df.select(*expected_df.columns).orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )
    columns_per_file = [
        spark.read.parquet(path).columns for path in materialized_df.inputFiles()
    ]
    assert not any(
        "id" in columns and "facility_count" in columns for columns in columns_per_file
    )


def test_forecast_codegen_stays_under_jit_limit(market_and_model):
    forecaster = Forecaster(*market_and_model)
    assert (
        max_codegen_method_size(forecaster._scored_properties())
        < JIT_METHOD_LIMIT_BYTES
    )
    assert max_codegen_method_size(forecaster.static().rows) < JIT_METHOD_LIMIT_BYTES
