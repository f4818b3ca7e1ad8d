"""Test that rows with a skewed join key are all enriched and are spread across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.made_up import with_conflicting_columns
from tests.support import session_settings
from wardlens.llm.joins import enrich_documents, document_key
from wardlens.staging import materialize


@pytest.mark.parametrize("crowd_id", ["7", "NULL"])
def test_duplicate_rows_are_spread_across_partitions(spark, either_join, crowd_id):
    columns = [
        f"if(id % 2 = 0, {crowd_id}, id) AS doc_id",
        "if(id % 2 = 0, 'copy', string(id % 4)) AS text",
    ]
    df = with_conflicting_columns(
        spark.range(0, 1200, numPartitions=30).selectExpr(*columns), "parts"
    )
    lookup_df = materialize(
        df.filter("text != '3'")
        .select(*document_key("doc_id", "text"), "text")
        .distinct()
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result = enrich_documents(
            df,
            lookup_df,
            lambda joined_df, lookup: joined_df.withColumn("told", lookup["text"]),
            "doc_id",
            "text",
        )
        rows = result.select(
            "text", "told", spark_partition_id().alias("task")
        ).collect()
    assert result.columns == [*df.columns, "told"]
    assert Counter(row[:2] for row in rows) == {
        ("copy", "copy"): 600,
        ("1", "1"): 300,
        ("3", None): 300,
    }
    assert max(Counter(row.task for row in rows if row.text == "copy").values()) <= 200
