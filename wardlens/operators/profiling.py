"""Column profiling operators. Each scans its input once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from wardlens.functions.numeric import constant_array
from wardlens.operators.lookups import SkewSafeLookup, attach
from wardlens.operators.running import compute_mid_ranks
from wardlens.staging import run_concurrently, materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14

# Merge sketches in two stages so that no single task receives one from every input partition.
_MERGE_GROUPS = 512


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, ``data_type``, ``non_null_count`` and ``null_count`` for each column."""
    types = constant_array((data_type for _, data_type in rows.dtypes), "string")
    return (
        rows.agg(
            count("*").alias("total"), array(*map(count, rows.columns)).alias("filled")
        )
        .select("total", posexplode("filled").alias("column_no", "non_null_count"))
        .select(
            _column_name(rows),
            types[col("column_no")].alias("data_type"),
            "non_null_count",
            expr("total - non_null_count AS null_count"),
        )
    )


def count_distinct_values(rows: DataFrame) -> DataFrame:
    """Return ``column_name`` and the exact ``distinct_count`` of non-null values for each column.

    Columns of the same type are stacked to keep shuffled rows narrow. Using one ``count_distinct`` per column
    would copy every row at full width once per column.
    """
    types = list(dict.fromkeys(data_type for _, data_type in rows.dtypes))
    value_cols = [f"value_{i}" for i in range(len(types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(i),
                *(
                    f"`{name}`" if value_type == data_type else "NULL"
                    for value_type in types
                ),
            ]
        )
        for i, (name, data_type) in enumerate(rows.dtypes)
    )
    counts = array(
        *(expr(f"count_if(column_no = {i})") for i in range(len(rows.columns)))
    )
    return (
        rows.selectExpr(
            f"stack({len(rows.columns)}, {stack_args}) AS (column_no, {', '.join(value_cols)})"
        )
        .dropna(how="all", subset=value_cols)
        .distinct()
        .agg(counts.alias("counts"))
        .select(posexplode("counts").alias("column_no", "distinct_count"))
        .select(_column_name(rows), "distinct_count")
    )


def approx_count_distinct_values(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, the exact ``non_null_count`` and a HyperLogLog ``approx_distinct`` for each column."""
    # Hash values first: the sketch does not accept doubles and would ignore empty strings.
    partial_aggs = []
    non_null_counts = []
    estimates = []
    for i, name in enumerate(rows.columns):
        sketch = (
            f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_SKETCH_BITS})"
        )
        partial_aggs += [
            expr(f"count(`{name}`) AS filled_{i}"),
            expr(f"{sketch} AS sketch_{i}"),
        ]
        non_null_counts.append(expr(f"coalesce(sum(filled_{i}), 0)"))
        estimates.append(expr(f"hll_sketch_estimate(hll_union_agg(sketch_{i}))"))
    return (
        rows.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(*partial_aggs)
        .agg(
            array(*non_null_counts).alias("filled"),
            array(*estimates).alias("estimates"),
        )
        .select("estimates", posexplode("filled").alias("column_no", "non_null_count"))
        .select(
            _column_name(rows),
            "non_null_count",
            get("estimates", "column_no").alias("approx_distinct"),
        )
    )


def rank_value_frequencies(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` and frequency ``rank`` per group, ``column_name`` and ``value`` (including null).

    A free-text column can have as many distinct values as the group has rows, so the window ranks distinct counts
    instead of values. For n rows there are at most sqrt(2n) distinct counts. Null values get a null rank.
    """
    group_cols = [*keys, "column_name"]
    unpivoted_df = rows.unpivot(list(keys), list(columns), "column_name", "value")
    counts = materialize(unpivoted_df.groupBy(*group_cols, "value").count())
    window = Window.partitionBy(*group_cols).orderBy(desc("count"))
    ranks = materialize(
        counts.groupBy(*group_cols, "count")
        .agg(count("value").alias("tied"))
        .select(
            *group_cols,
            "count",
            (F.sum("tied").over(window) - col("tied") + 1).alias("rank"),
        )
    )
    ranked_df = attach(counts, ranks, [*group_cols, "count"])
    return ranked_df.select(
        *group_cols,
        "value",
        "count",
        when(isnotnull("value"), col("rank")).alias("rank"),
    )


def correlation_by(rows: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return each group's ``pair_count`` (rows where both values are non-null) and Pearson ``correlation``.

    The correlation is null if either column is constant. This is checked by comparing min and max, because rounding
    error can leave a variance merged across partitions slightly nonzero.
    """
    is_complete = isnotnull(x) & isnotnull(y)
    pairs = rows.select(
        *keys,
        when(is_complete, col(x)).alias("x"),
        when(is_complete, col(y)).alias("y"),
    )
    has_variance = expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return pairs.groupBy(*keys).agg(
        count("x").alias("pair_count"), when(has_variance, pearson).alias("correlation")
    )


def rank_correlation_by(
    rows: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Like ``correlation_by``, but compute the Spearman rank correlation over each group's complete pairs.

    Ties get their average rank. The result is robust to outliers and captures any monotonic relationship.
    """
    is_complete = isnotnull(x) & isnotnull(y)
    pair_cols = (
        when(is_complete, col(name)).alias(alias)
        for name, alias in ((x, "_x"), (y, "_y"))
    )
    ranked_df = pairs = materialize(
        rows.select(*keys, *pair_cols, monotonically_increasing_id().alias("_row"))
    )

    def build_rank_lookup(column: str) -> SkewSafeLookup:
        key = struct(*keys, column).alias("_key")
        return SkewSafeLookup.prepare(
            compute_mid_ranks(pairs, keys, column).select(key, "mid_rank"),
            "_key",
            pairs.select(key),
        )

    lookups = run_concurrently(
        rows.sparkSession,
        lambda: build_rank_lookup("_x"),
        lambda: build_rank_lookup("_y"),
    )
    for column, rank_lookup in zip(("_x", "_y"), lookups):
        keyed_df = ranked_df.withColumn("_key", struct(*keys, column)).drop(column)
        ranked_df = rank_lookup.attach_to(keyed_df, "_row").withColumnRenamed(
            "mid_rank", column
        )
    return correlation_by(ranked_df, keys, "_x", "_y")


def _column_name(rows: DataFrame) -> Column:
    return constant_array(rows.columns, "string")[col("column_no")].alias("column_name")
