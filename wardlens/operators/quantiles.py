"""Exact medians and quantiles for groups of any size.

Spark's exact percentile holds every distinct value of a group in one task, and its approximate percentile depends on
the order in which partitions are merged. These operators build histograms with logarithmic buckets instead. Bucket
counts support map-side aggregation, spread a skewed group over many reducers and do not depend on partitioning. Only
the buckets that contain a requested quantile are then refined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    signum,
    struct,
    when,
)

from wardlens.operators.lookups import broadcast_if_small, join_null_safe
from wardlens.staging import materialize, materialize_with_metrics

# Maximum number of rows per group to sort in a single task.
MAX_GROUP_ROWS = 50_000

# If a pass is needed anyway, it also narrows groups above this fraction of the limit to avoid shuffling their rows.
_MIN_WORTHWHILE_FRACTION = 0.02

# Buckets per factor of e in successive passes. A median refines only one bucket per group, so it can use finer ones.
_MEDIAN_RESOLUTIONS = (2**6, 2**18, 2**30, 2**42, None)
_EDGE_RESOLUTIONS = tuple(2**bits for bits in range(10, 53, 6))


def median_by(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str,
    *,
    weight: str | None = None,
    largest_group: int | None = None,
    many_groups: bool = False,
    sparse_key: str | None = None,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median of ``value`` per group, ignoring nulls and averaging the two middle values.

    Returns the keys, ``row_count``, ``value_count`` (non-null values) and the median as ``alias``. ``weight`` names a
    column of frequency weights. Passing the size of the ``largest_group`` can save a pass. Set ``many_groups`` to
    count group sizes first, which is cheaper than building histograms when groups are small.
    If a few of many groups are known to be large, set ``sparse_key`` to a key with few rows for most of its values.
    Rows are then shuffled by that key alone, and the result stays partitioned by it. Medians for its hot values are
    precomputed per group and enter that shuffle as two weighted rows each.

    A median does not change when all values on one side of it are replaced by the nearest of them. A group with more
    than ``group_limit`` rows is therefore narrowed to the rows in its median bucket plus one weighted row per side,
    using finer buckets on each pass, until it is small enough to sort.
    """
    result_columns = [*keys, "row_count", "value_count", alias]
    values, keys = _select_weighted_values(rows, keys, value, weight)
    if sparse_key:
        partition_key = keys[result_columns.index(sparse_key)]
        hot_rows, other_rows = _split_hot_keys(values, partition_key, group_limit)
        hot_medians = median_by(
            hot_rows, keys, "value", "median", weight="weight", group_limit=group_limit
        )
        summary_rows = hot_medians.selectExpr(
            *keys, "stack(2, median, value_count, NULL, row_count - value_count)"
        )
        values = other_rows.union(summary_rows).repartition(partition_key)
        largest_group = group_limit
    if largest_group is None and many_groups:
        largest_group = (
            values.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )

    for pass_index, resolution in enumerate(_MEDIAN_RESOLUTIONS):
        if largest_group is not None and largest_group <= group_limit:
            break
        values = materialize(values) if pass_index else values
        buckets = _histogram(values, keys, resolution)
        large_groups = _find_median_brackets(buckets, keys).filter(
            col("rows") > group_limit * _MIN_WORTHWHILE_FRACTION
        )
        brackets, max_counts = materialize_with_metrics(
            large_groups, rows=F.max("rows"), rows_inside=F.max("rows_inside")
        )
        if (max_counts["rows"] or 0) <= group_limit:
            break
        values = _narrow_to_brackets(values, keys, brackets)
        largest_group = max_counts["rows_inside"]

    middle_pair = _with_cumulative_weights(values, keys, "value").filter(
        "value_count BETWEEN 2 * below AND 2 * through"
    )
    medians = middle_pair.groupBy(*keys, "row_count", "value_count").agg(
        F.min("value") / 2 + F.max("value") / 2
    )
    return medians.toDF(*result_columns)


def compute_quantile_edges(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    num_quantiles: int,
    weight: str | None = None,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact edges that split each group, of any size, into ``num_quantiles`` equal-frequency bins.

    Returns the keys, ``edge_no`` (1 to ``num_quantiles - 1``), ``value_count`` and ``edge_value``. The input is scanned
    once and aggregated into value counts. While any group has more than ``group_limit`` distinct values, each bucket
    without an edge is merged into one weighted row, which leaves the edges unchanged.
    """
    result_columns = [*keys, "edge_no", "value_count", "edge_value"]
    values, keys = _select_weighted_values(rows, keys, value, weight)
    value_counts = (
        values.dropna(subset="value")
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    value_counts, metrics = materialize_with_metrics(value_counts, rows=count("*"))
    fits_one_task = metrics["rows"] <= group_limit
    for resolution in () if fits_one_task else _EDGE_RESOLUTIONS:
        if (
            value_counts.groupBy(*keys)
            .count()
            .filter(col("count") > group_limit)
            .isEmpty()
        ):
            break
        value_counts = materialize(
            _merge_non_edge_buckets(value_counts, keys, resolution, num_quantiles)
        )

    return (
        _with_edge_numbers(
            value_counts.coalesce(1) if fits_one_task else value_counts,
            keys,
            "value",
            num_quantiles,
        )
        .filter("first_edge <= last_edge")
        .select(
            *keys, explode(sequence("first_edge", "last_edge")), "value_count", "value"
        )
        .toDF(*result_columns)
    )


def _select_weighted_values(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None
) -> tuple[DataFrame, list[str]]:
    """Select the keys, ``value`` and ``weight``. Keys are aliased to avoid collisions; also return the aliases."""
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    values = rows.select(
        *keys,
        col(value).cast("double"),
        (col(weight) if weight else lit(1)).cast("bigint"),
    )
    return values.toDF(*key_aliases, "value", "weight"), key_aliases


def _split_hot_keys(
    values: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``key`` occurs more than ``limit`` times and the rest, whose groups all fit the limit."""
    hot_keys = broadcast_if_small(
        materialize(
            values.groupBy(key).count().filter(col("count") > limit).select(key)
        )
    )
    return join_null_safe(values, hot_keys, [key], "left_semi"), join_null_safe(
        values, hot_keys, [key], "left_anti"
    )


def _find_median_brackets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's size (``rows``), median bucket and weighted summaries of all other rows (``stand_ins``).

    The bucket spans ``low`` to ``high`` and contains ``rows_inside`` rows. There is no such bucket if the median falls
    between two buckets or in a bucket of equal values, because the summaries alone then determine the median.
    """
    side = (
        when(isnull("low"), "null")
        .when(expr("2 * below >= value_count"), "upper")
        .when(expr("2 * through <= value_count OR low = high"), "lower")
        .otherwise("middle")
    )

    def when_side(name: str, column: str) -> Column:
        return when(col("side") == name, col(column))

    nearest_values = {
        "null": lit(None),
        "lower": F.max(when_side("lower", "high")),
        "upper": F.min(when_side("upper", "low")),
    }
    side_summaries = (
        struct(value.alias("value"), F.sum(when_side(name, "weight")).alias("weight"))
        for name, value in nearest_values.items()
    )
    return (
        _with_cumulative_weights(buckets, keys, "low")
        .withColumn("side", side)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.min(when_side("middle", "low")).alias("low"),
            F.max(when_side("middle", "high")).alias("high"),
            F.sum(when_side("middle", "rows").otherwise(0)).alias("rows_inside"),
            array(*side_summaries).alias("stand_ins"),
        )
    )


def _narrow_to_brackets(
    values: DataFrame, keys: Sequence[str], brackets: DataFrame
) -> DataFrame:
    """Replace rows outside their group's bracket with weighted summary rows. Groups without a bracket are unchanged."""
    with_bounds = join_null_safe(
        values, broadcast_if_small(brackets.drop("stand_ins")), keys, "left"
    )
    retained_rows = with_bounds.filter(
        "rows_inside IS NULL OR value BETWEEN low AND high"
    ).select(*values.columns)
    return retained_rows.union(
        brackets.select(*keys, inline("stand_ins")).filter("weight IS NOT NULL")
    )


def _with_edge_numbers(
    rows: DataFrame, keys: Sequence[str], value: str, num_quantiles: int
) -> DataFrame:
    """Add the range of edge numbers each row covers. Edge k is the value at rank ceil(k * n / num_quantiles)."""
    return (
        _with_cumulative_weights(rows, keys, value)
        .withColumn(
            "first_edge", expr(f"(below * {num_quantiles}) div value_count + 1")
        )
        .withColumn(
            "last_edge",
            expr(
                f"least((through * {num_quantiles}) div value_count, {num_quantiles - 1})"
            ),
        )
    )


def _merge_non_edge_buckets(
    value_counts: DataFrame, keys: Sequence[str], resolution: int, num_quantiles: int
) -> DataFrame:
    """Merge each bucket of ``value_counts`` that contains no quantile edge into one weighted row."""
    buckets = materialize(
        _with_edge_numbers(
            _histogram(value_counts, keys, resolution), keys, "low", num_quantiles
        )
    )
    bucket_keys = [*keys, "sign", "step"]
    has_edge = col("first_edge") <= col("last_edge")
    edge_buckets = broadcast_if_small(buckets.filter(has_edge).select(*bucket_keys))
    edge_rows = join_null_safe(
        value_counts.select("*", *_bucket_columns(resolution)),
        edge_buckets,
        bucket_keys,
        "left_semi",
    )
    return edge_rows.select(*value_counts.columns).union(
        buckets.filter(~has_edge).select(*keys, "low", "weight")
    )


def _bucket_columns(resolution: int | None) -> list[Column]:
    """Return the two bucket key columns. Without a resolution, each distinct value gets its own bucket."""
    step_expr = (
        "value" if resolution is None else f"floor(ln(abs(value)) * {resolution})"
    )
    return [signum("value").alias("sign"), expr(step_expr).alias("step")]


def _histogram(
    values: DataFrame, keys: Sequence[str], resolution: int | None
) -> DataFrame:
    """Compute the row count, total weight and value range per group and bucket. Nulls share one bucket."""
    return values.groupBy(*keys, *_bucket_columns(resolution)).agg(
        count("*").alias("rows"),
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _with_cumulative_weights(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add exclusive (``below``) and inclusive (``through``) cumulative weights of non-null values, and group counts."""
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_weight = expr(f"nvl2({value}, weight, 0)")
    sums = {
        "through": F.sum(value_weight).over(running_window),
        "value_count": F.sum(value_weight).over(group_window),
        "row_count": F.sum("weight").over(group_window),
    }
    return rows.withColumns(sums).withColumn("below", col("through") - value_weight)
