"""Tests for the lookup join, merge, ranking and profiling operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tests.support import get_query_plan, collect_sorted_rows, session_settings
from wardlens.operators import lookups, profiling
from wardlens.operators.lookups import SkewSafeLookup, attach, require_unique_keys
from wardlens.operators.merging import union_with_label, upsert
from wardlens.operators.ranking import rank_descending, top_n_per_group
from wardlens.staging import materialize

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_attach_preserves_rows_and_broadcasts_small_lookup(spark):
    df = spark.createDataFrame(
        [("a", 0), ("a", 0), ("b", 0), (None, 0)], "key string, value int"
    )
    lookup_df = materialize(
        spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    )
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = attach(df, lookup_df, ["key"])
        assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (None, None),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


def test_attach_uses_adaptive_skew_join_for_large_lookup(spark):
    ids_df = spark.range(0, 900_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "id + 1 AS value")
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | skew_conf):
        summary_df = attach(skewed_df, lookup_df, ["key"]).agg(
            count_if(expr("value = key + 1")), F.max("payload")
        )
        assert summary_df.collect()[0][0] == 900_000
    assert "skew=true" in get_query_plan(
        summary_df
    ) and "Broadcast" not in get_query_plan(summary_df)


def test_lookup_salts_hot_and_null_keys_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 500)
    skewed_df = spark.range(90_000).selectExpr(
        "id", "array(0, NULL, id)[id % 3] AS key"
    )
    lookup = SkewSafeLookup.prepare(
        spark.range(50_000).selectExpr("id AS key", "id + 1 AS value"), "key", skewed_df
    )
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_pdf = (
            lookup.attach_to(skewed_df)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf["id"]) == list(range(90_000)) and set(joined_pdf) == {
        "id",
        "key",
        "value",
        "task",
    }
    assert joined_pdf["value"].equals(
        (joined_pdf["key"] + 1).where(joined_pdf["key"] < 50_000)
    )
    assert joined_pdf["task"].value_counts().max() < 20_000


def test_duplicate_lookup_key_raises(spark):
    lookup_df = require_unique_keys(
        spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, name string"),
        ["id"],
        "Names",
    )
    with pytest.raises(PySparkException, match='Names holds a key twice: {"id":1}'):
        attach(spark.range(3), lookup_df, ["id"]).count()


def test_upsert_replaces_whole_rows_and_reports_outcome(spark):
    schema = "key int, value double"
    target_df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], schema)
    updates_df = spark.createDataFrame(
        [(2, None), (3, 3.0001), (4, None), (5, None)], schema
    )
    expected = [(1, 1.0), (2, None), (3, 3.0001), (4, None), (5, None)]
    for tolerance, matched_outcome in [(None, "updated"), (0.001, "kept")]:
        outcomes = ["kept", "updated", matched_outcome, matched_outcome, "inserted"]
        assert collect_sorted_rows(
            upsert(target_df, updates_df, ["key"], tolerance)
        ) == [(*row, o) for row, o in zip(expected, outcomes)]


def test_union_with_label_matches_columns_by_name(spark):
    dfs_by_label = {
        "x": spark.sql("SELECT 1 AS a, 2 AS b"),
        "y": spark.sql("SELECT 3 AS b"),
    }
    assert collect_sorted_rows(union_with_label(dfs_by_label, "source")) == [
        ("x", 1, 2),
        ("y", None, 3),
    ]


def test_rank_ties_within_tolerance_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5.0), (2, 5.00000001), (3, 4.0), (4, None)], "id int, measure double"
    )
    assert collect_sorted_rows(
        df.select("id", rank_descending("measure").alias("rank"))
    ) == [(1, 1), (2, 1), (3, 3), (4, None)]


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], ["id"], 2, "place"
    )
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "Partial" in get_query_plan(top_df).split("Exchange")[1]


def test_column_profiles_count_empty_strings_and_include_all_null_columns(spark):
    df = spark.createDataFrame(
        [("", 2**60, None), ("", 2**60 + 1, None), (" ", None, None)],
        "text string, whole bigint, real double",
    )
    expected_null_profile = [
        ("real", "double", 0, 3),
        ("text", "string", 3, 0),
        ("whole", "bigint", 2, 1),
    ]
    assert collect_sorted_rows(profiling.profile_nulls(df)) == expected_null_profile
    assert collect_sorted_rows(profiling.count_distinct_values(df)) == [
        ("real", 0),
        ("text", 2),
        ("whole", 2),
    ]
    assert collect_sorted_rows(profiling.approx_count_distinct_values(df)) == [
        ("real", 0, 0),
        ("text", 3, 2),
        ("whole", 2, 2),
    ]
    assert collect_sorted_rows(profiling.approx_count_distinct_values(df.limit(0))) == [
        ("real", 0, 0),
        ("text", 0, 0),
        ("whole", 0, 0),
    ]


def test_correlation_is_null_for_constants_regardless_of_partitioning(spark):
    rows = [("flat", 0.1, float(y)) for y in range(99)] + [
        ("one", 1.0, 1.0),
        ("none", None, 1.0),
    ]
    rows += [
        ("line", 1.0, 6.0),
        ("line", 2.0, 4.0),
        ("line", 3.0, 2.0),
        ("line", 9.0, None),
    ]
    df = spark.createDataFrame(rows, "key string, x double, y double").repartition(7)
    expected = [
        ("flat", 99, None),
        ("line", 3, pytest.approx(-1)),
        ("none", 0, None),
        ("one", 1, None),
    ]
    assert (
        collect_sorted_rows(profiling.correlation_by(df, ["key"], "x", "y")) == expected
    )
