"""Tests for running totals, mid-ranks and rank correlations, using pandas as the reference for ranks."""

import numpy as np
import pytest
from pyspark.sql.functions import bit_xor, col, expr

from tests.support import collect_sorted_rows, session_settings
from wardlens.operators import lookups, running
from wardlens.operators.profiling import rank_correlation_by
from wardlens.operators.running import RunningAggregate, compute_mid_ranks, with_running


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where most rows are in one group and a third share the same ``x`` value."""
    return spark.range(0, 3000, 1, 2).selectExpr(
        "id",
        "if(id % 10 < 8, 'hot', if(id % 10 = 8, 'cold', NULL)) AS name",
        "if(id % 3 = 0, 50, nullif(pmod(xxhash64(id), 400), 7)) AS x",
        "if(id % 17 = 0, NULL, exp(int(coalesce(x, 0) / 40) + pmod(hash(id), 9))) AS y",
    )


def test_segmented_running_aggregates_match_unsegmented(skewed):
    aggregates = {
        "total": RunningAggregate(col("id")),
        "mixed": RunningAggregate(col("id"), bit_xor, lambda a, b: a.bitwiseXOR(b)),
    }
    segmented_df, unsegmented_df = (
        with_running(skewed, ["name"], ["x", "id"], segment, **aggregates)
        for segment in (expr("x div 30"), None)
    )
    assert collect_sorted_rows(segmented_df) == collect_sorted_rows(unsegmented_df)


def test_mid_ranks_are_exact_and_skewed_group_is_range_partitioned(
    spark, monkeypatch, skewed
):
    captured_dfs = []

    def spy_with_running(df, *args, **kwargs):
        captured_dfs.append(df)
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(running, "with_running", spy_with_running)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranks = compute_mid_ranks(skewed, ["name"], "x").toPandas()
    ranked_rows = skewed.dropna(subset="x").toPandas().merge(ranks, how="left")
    assert list(ranked_rows["mid_rank"]) == list(
        ranked_rows.groupby("name", dropna=False)["x"].rank()
    )
    range_sizes = [
        size
        for _, size in collect_sorted_rows(
            captured_dfs[0].where("name = 'hot'").groupBy("_range").count()
        )
    ]
    assert max(range_sizes) < sum(range_sizes) / 2


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_rank_correlation_matches_pandas_with_ties_and_skew(
    monkeypatch, skewed, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 100)
    groups = skewed.dropna(subset=["x", "y"]).fillna("").toPandas().groupby("name")
    expected = [
        (len(group), group["x"].rank().corr(group["y"].rank())) for _, group in groups
    ]
    np.testing.assert_allclose(
        [
            row[1:]
            for row in collect_sorted_rows(
                rank_correlation_by(skewed, ["name"], "x", "y")
            )
        ],
        expected,
    )
