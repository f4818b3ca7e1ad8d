"""Ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rank, row_number, when

# Measures that agree to this many decimals are tied, so that floating-point noise cannot decide a rank.
RANK_DECIMALS = 6


def row_number_by(
    order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> Column:
    """Number rows from 1 in the given order. Intended for aggregated data; use ``top_n_per_group`` on large tables."""
    return (
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)).cast("bigint")
    )


def rank_descending(measure: str, within: Sequence[str] = ()) -> Column:
    """Rank by descending ``measure``, with gaps after ties and null ranks for nulls. Intended for aggregated data."""
    window = Window.partitionBy(*within).orderBy(
        F.round(measure, RANK_DECIMALS).desc_nulls_last()
    )
    return when(isnotnull(measure), rank().over(window)).cast("bigint")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    alias: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``alias``.

    Spark applies the limit to each input partition before the shuffle, so a skewed group costs no more than any other.
    """
    ranked = df.withColumn(
        alias, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(alias) <= n).withColumn(alias, col(alias).cast("bigint"))
