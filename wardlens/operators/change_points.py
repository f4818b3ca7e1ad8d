"""Change point detection: split each series of a panel into constant-mean segments by exact penalised least squares.

Dynamic programming (Auger and Lawrence, 1989) finds the minimum-cost segmentation of every suffix of a series for each
number of change points. Within a task, the computation is vectorized across series of equal length.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

# Segmentations within this tolerance of the minimum cost are treated as tied.
TIE_TOLERANCE = 1e-9

_MAX_COSTS_PER_BATCH = 1 << 19


def segment_by_change_points(
    panel: DataFrame, keys: Sequence[str], period: str, value: str, min_size: int = 4
) -> DataFrame:
    """Return each segment's ``first_period``, ``last_period``, ``value_count``, ``mean`` and ``previous_mean``.

    The change points of a series minimise the sum of squared deviations from the segment means, plus a penalty per
    change point of ln(n) times the mean squared successive difference. This is the Schwarz criterion (BIC) with a noise
    estimate that is robust to level shifts. Ties are broken by fewest change points, then earliest. Null values are
    dropped. Segments have at least ``min_size`` values, and series too short for two segments are excluded.
    """
    if min_size < 1:
        raise ValueError("A stretch has at least one value")

    @arrow_udf("array<int>")
    def find_boundaries(series: pa.Array) -> pa.Array:
        return _find_batch_boundaries(series, min_size)

    def summarize_segment(start: Column, index: Column) -> Column:
        points = col("_points")
        count = col("_bounds")[index + 1] - start
        total = aggregate(
            F.slice(points, start + 1, count), lit(0.0), lambda acc, x: acc + x["value"]
        )
        return struct(
            points[start]["period"].alias("first_period"),
            points[start + count - 1]["period"].alias("last_period"),
            count.cast("bigint").alias("value_count"),
            (total / count).alias("mean"),
        )

    point = struct(
        col(period).alias("period"), col(value).cast("double").alias("value")
    )
    return (
        panel.dropna(subset=value)
        .groupBy(*keys)
        .agg(sort_array(collect_list(point)).alias("_points"))
        .filter(size("_points") >= 2 * min_size)
        .withColumn("_bounds", find_boundaries("_points.value"))
        .withColumn(
            "_stretches",
            transform(F.slice("_bounds", 1, size("_bounds") - 1), summarize_segment),
        )
        .select(
            *keys,
            "_stretches",
            posexplode_outer("_stretches").alias("_number", "_stretch")
        )
        .selectExpr(
            *keys, "_stretch.*", "get(_stretches, _number - 1).mean AS previous_mean"
        )
    )


def find_optimal_boundaries(values: np.ndarray, min_size: int) -> np.ndarray:
    """For each row of ``values``, return a mask of segment boundaries over positions 0 to its length, inclusive."""
    n_series, length = values.shape
    costs = _compute_segment_costs(values, min_size)
    penalty = np.log(length) * np.mean(np.diff(values) ** 2, axis=1)
    # suffix_costs[c][s, i] is the minimum unpenalised cost of series s from position i onward with c splits.
    suffix_costs = [costs[:, :, length]]
    total_costs = [suffix_costs[0][:, 0]]
    while (
        len(suffix_costs) < length // min_size
        and (len(suffix_costs) * penalty <= np.min(total_costs, axis=0)).any()
    ):
        suffix_costs.append((costs + suffix_costs[-1][:, None, :]).min(axis=2))
        total_costs.append(suffix_costs[-1][:, 0] + len(total_costs) * penalty)

    cost_threshold = np.min(total_costs, axis=0) + TIE_TOLERANCE
    n_splits = (np.array(total_costs) <= cost_threshold).argmax(axis=0)
    cost_budget = cost_threshold - n_splits * penalty
    start = np.zeros(n_series, dtype=int)
    is_boundary = np.zeros((n_series, length + 1), dtype=bool)
    is_boundary[:, [0, length]] = True
    for remaining_splits in reversed(range(n_splits.max())):
        active = np.flatnonzero(n_splits > remaining_splits)
        candidate_costs = (
            costs[active, start[active]] + suffix_costs[remaining_splits][active]
        )
        split = (
            candidate_costs
            <= np.maximum(cost_budget[active], candidate_costs.min(axis=1))[:, None]
        ).argmax(axis=1)
        cost_budget[active] -= costs[active, start[active], split]
        start[active], is_boundary[active, split] = split, True
    return is_boundary


def _compute_segment_costs(values: np.ndarray, min_size: int) -> np.ndarray:
    """Return the sum of squared deviations from the mean per (series, start, end); infinite if under ``min_size``."""
    centred = np.pad(values - values.mean(axis=1, keepdims=True), ((0, 0), (1, 0)))
    sums, sum_squares = (
        cumsum[:, None, :] - cumsum[:, :, None]
        for cumsum in np.cumsum([centred, centred**2], axis=2)
    )
    counts = np.arange(centred.shape[1]) - np.arange(centred.shape[1])[:, None]
    return np.where(
        counts >= min_size, sum_squares - sums**2 / np.maximum(counts, 1), np.inf
    )


def _find_batch_boundaries(series: pa.ListArray, min_size: int) -> pa.ListArray:
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    boundaries = [None] * len(series)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            indices,
            min(ceil(len(indices) * length**2 / _MAX_COSTS_PER_BATCH), len(indices)),
        ):
            for i, mask in zip(
                chunk,
                find_optimal_boundaries(
                    values[offsets[chunk, None] + np.arange(length)], min_size
                ),
            ):
                boundaries[i] = np.flatnonzero(mask).tolist()
    return pa.array(boundaries, pa.list_(pa.int32()))
