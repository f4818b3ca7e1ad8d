"""Synthetic control method (Abadie, Diamond and Hainmueller, 2010): compare a treated series with untreated donors.

A weighted average of donors is fitted to the pre-treatment series and serves as its post-treatment counterfactual.
Each donor is also evaluated as a placebo. A real effect produces a gap that few placebos match.

A ``panel`` has one row per case, ``unit`` and ``period``, with a ``value``, a ``before`` flag for pre-treatment periods
and a ``treated`` flag for the treated unit. All units in a case must have the same periods.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardlens.operators.ranking import rank_descending
from wardlens.staging import materialize

# A mean squared prediction error (MSPE) below this is rounding noise and is unsafe to divide by.
_GAP_EPSILON = 1e-18


def fit_donor_weights(
    panel: DataFrame, keys: Sequence[str], ridge: float = 1.0
) -> DataFrame:
    """Fit each ``unit`` to the other untreated units in its case and return each ``donor`` with a positive ``weight``.

    The weights sum to 1 and minimise the pre-treatment MSPE plus an L2 penalty scaled by ``ridge``, which makes the
    solution unique. All pre-treatment data for a case is held in one task.
    """
    if ridge <= 0:
        raise ValueError("The ridge must be positive")

    def fit_case(case: pa.Table) -> pa.Table:
        outcomes = (
            case["path"].combine_chunks().flatten().to_numpy().reshape(len(case), -1)
        )
        untreated = np.flatnonzero(~case["treated"].to_numpy())
        weights = np.zeros((len(case), len(case)))
        for unit, series in enumerate(outcomes):
            donors = untreated[untreated != unit]
            gaps = outcomes[donors] - series
            weights[unit, donors] = minimize_on_simplex(
                gaps @ gaps.T / len(series) + ridge * np.eye(len(donors))
            )
        units, donors = np.nonzero(weights)
        donor_pairs = (
            case.select([*keys, "unit"])
            .take(units)
            .append_column("donor", case["unit"].take(donors))
        )
        return donor_pairs.append_column("weight", [weights[units, donors]])

    ordered_values = sort_array(
        collect_list(struct("period", col("value").cast("double").alias("value")))
    )["value"]
    pre_treatment = (
        panel.filter("before")
        .groupBy(*keys, "unit", "treated")
        .agg(ordered_values.alias("path"))
    )
    schema = pre_treatment.selectExpr(
        *keys, "unit", "unit AS donor", "double(NULL) AS weight"
    ).schema
    return pre_treatment.groupBy(*keys).applyInArrow(
        lambda case: fit_case(case.sort_by("unit")), schema
    )


def estimate_counterfactuals(
    panel: DataFrame, keys: Sequence[str], ridge: float = 1.0
) -> DataFrame:
    """Return the treated rows of the panel with their ``synthetic`` value and the case's ``placebo_rank``.

    Units are scored by their ratio of post-treatment to pre-treatment MSPE, or 0 if it is undefined. The rank is
    1 plus the number of donors with a larger ratio than the treated unit.
    """
    weighted_donors = fit_donor_weights(panel, keys, ridge).join(
        panel.withColumnRenamed("unit", "donor"), [*keys, "donor"]
    )
    synthetic = weighted_donors.groupBy(*keys, "unit", "period").agg(
        expr("sum(weight * value) AS synthetic")
    )
    with_synthetic = materialize(panel.join(synthetic, [*keys, "unit", "period"]))

    squared_error = F.pow(col("value") - col("synthetic"), 2)
    series_keys = [*keys, "unit"]
    pre_mspe, post_mspe = (
        avg(when(condition, squared_error))
        for condition in (col("before"), ~col("before"))
    )
    ratio = coalesce(when(pre_mspe > _GAP_EPSILON, post_mspe / pre_mspe), lit(0.0))
    ratios = with_synthetic.groupBy(*series_keys).agg(ratio.alias("ratio"))
    ranks = ratios.select(
        *series_keys, rank_descending("ratio", keys).alias("placebo_rank")
    )
    return with_synthetic.filter("treated").join(ranks, series_keys)


def rebase_to_pre_period(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebase each unit to a pre-treatment mean of 100, so that synthetic controls match trends rather than levels."""
    pre_mean = avg(when(col("before"), col("value"))).over(
        Window.partitionBy(*keys, "unit")
    )
    return panel.withColumn("value", try_divide("value", pre_mean) * 100)


def minimize_on_simplex(hessian: np.ndarray) -> np.ndarray:
    """Return the non-negative weights w, summing to 1, that minimise w'Hw for a positive definite ``hessian`` H.

    They are proportional to the non-negative v that minimises v'Hv - 2 sum(v), found exactly by the Lawson-Hanson
    active-set method: free the weight with the most negative gradient, and fix at 0 any that would become negative.
    """
    weights = np.zeros(len(hessian))
    is_free = np.zeros(len(hessian), dtype=bool)
    visited = set()
    while (
        is_free.tobytes() not in visited
        and (neg_gradient := ~is_free * (1 - hessian @ weights)).max(initial=0) > 1e-12
    ):
        visited.add(is_free.tobytes())
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(hessian))
            candidate[is_free] = np.linalg.solve(
                hessian[np.ix_(is_free, is_free)], np.ones(is_free.sum())
            )
            if not (infeasible := np.flatnonzero(candidate < 0)).size:
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            is_free[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    return weights / weights.sum()
