"""Running totals and ranks within groups of any size.

A window function sorts an entire group in one task. These operators split each group into ordered segments, aggregate
each segment independently and then apply an offset from the preceding segments. The group-wide window therefore
processes only one row per segment.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from wardlens.operators.lookups import broadcast_if_small, join_null_safe
from wardlens.staging import materialize


class RunningAggregate(NamedTuple):
    """A non-null ``value``, its ``aggregate`` and a function to ``combine`` partial results, with 0 as its identity."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = operator.add


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each of the running ``aggregates`` per group, up to and including the current row.

    ``segment`` must be non-decreasing along ``order``, with nulls first in both. If it is None, groups are not split.
    """
    partition_keys = [*keys] if segment is None else [*keys, "_segment"]
    rows = rows if segment is None else rows.withColumn("_segment", segment)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_totals = rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(running_window)
            for name, spec in aggregates.items()
        }
    )
    if segment is None:
        return partial_totals

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_totals = rows.groupBy(*partition_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    offset_struct = struct(
        *(
            spec.aggregate(col(name)).over(preceding_window).alias(name)
            for name, spec in aggregates.items()
        )
    )
    first_offset = col("_before")[next(iter(aggregates))]
    offsets = materialize(
        segment_totals.select(*partition_keys, offset_struct.alias("_before")).filter(
            isnotnull(first_offset)
        )
    )
    running_totals = {
        name: spec.combine(col(name), coalesce(f"_before.{name}", lit(0)))
        for name, spec in aggregates.items()
    }
    joined = join_null_safe(
        partial_totals, broadcast_if_small(offsets), partition_keys, "left"
    )
    return joined.withColumns(running_totals).drop("_segment", "_before")


def compute_mid_ranks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``mid_rank``, the average 1-based rank, for each distinct non-null ``value`` in each group.

    Rows are first aggregated into value counts and then range-partitioned evenly, so neither a large group nor a
    frequent value ends up in a single task.
    """
    value_counts = (
        rows.dropna(subset=value).groupBy(*keys, value).agg(count("*").alias("_ties"))
    )
    # Range boundaries are sampled. Materialize the partitions so that a retried task sees the same ones.
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_counts = with_running(
        partitioned,
        keys,
        [value],
        col("_range"),
        _through=RunningAggregate(col("_ties")),
    )
    return cumulative_counts.select(
        *keys, value, expr("_through - (_ties - 1) / 2 AS mid_rank")
    )
