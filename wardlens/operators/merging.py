"""Union and upsert operators for combining tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from wardlens.operators.lookups import broadcast_if_small
from wardlens.staging import materialize


def union_with_label(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union ``tables`` by column name, prepending each table's key as ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(key).alias(label_col), "*") for key, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    tolerance: float | None = None,
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, inserting new keys and replacing matched rows in full.

    Adds an ``outcome`` of ``inserted``, ``updated`` or ``kept``. Every matched row counts as updated, unless a
    ``tolerance`` is given and no measure changed by more than that or between null and non-null. Keys must be
    non-null and unique on both sides.
    """
    measures = [name for name in target_df.columns if name not in keys]
    old, new = col("_old"), col("_new")
    joined_df = target_df.select(*keys, struct(*measures).alias("_old")).join(
        changes_df.select(*keys, struct(*measures).alias("_new")), list(keys), "full"
    )
    is_updated = new.isNotNull()
    if tolerance is not None:
        is_updated &= array_contains(
            array(
                *(_has_changed(old[name], new[name], tolerance) for name in measures)
            ),
            True,
        )
    outcome = (
        when(old.isNull(), "inserted").when(is_updated, "updated").otherwise("kept")
    )
    merged_df = joined_df.select(
        *keys, coalesce(new, old).alias("_row"), outcome.alias("outcome")
    )
    return merged_df.select(
        *(name if name in keys else f"_row.{name}" for name in target_df.columns),
        "outcome",
    )


def filter_affected_groups(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str], year_col: str
) -> DataFrame:
    """Return rows whose ``keys`` occur in ``changes_df``. ``year_col`` is one of the keys, used to prune partitions."""
    affected_keys = materialize(changes_df.select(*keys).dropna().distinct())
    years = [
        row[year_col] for row in affected_keys.select(year_col).distinct().collect()
    ]
    return df.filter(col(year_col).isin(years)).join(
        broadcast_if_small(affected_keys), list(keys), "left_semi"
    )


def _has_changed(old: Column, new: Column, tolerance: float) -> Column:
    return (old.isNull() != new.isNull()) | (F.abs(new - old) > tolerance)
