"""A hedonic price index that controls for property attributes, so changes in the sales mix are not mistaken for growth.

Log unit price is regressed on ward-year fixed effects and one slope per attribute. By the Frisch-Waugh-Lovell theorem,
the slopes depend only on the covariances within ward-years, so a single aggregation of the sales gives the exact
least-squares fit regardless of the number of fixed effects.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, exp, lit, log

from wardlens.columns import AREA, UNIT_PRICE, WARD, YEAR
from wardlens.functions.numeric import flag, rebase_to_100
from wardlens.operators.lookups import attach
from wardlens.plans.segments import RENOVATION_DONE
from wardlens.staging import materialize
from wardlens.study import BASE_YEAR

# Relative tolerances for treating an attribute as constant or as collinear with the others, respectively.
_MIN_VARIANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-11


def price_index(priced_sales: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute ``sale_count``, ``adjusted_price_per_sqm`` and ``price_index`` per ward and year.

    Prices are adjusted to a flat with the citywide mean size, age, walking time to the station and renovation status.
    Sales missing any of these or a positive unit price are excluded, including from the count. Prices and indexes are
    null if the slopes are not identifiable. Indexes are also null for wards with no sales in ``base_year``.
    """
    variables = {**_attribute_columns(), "log_price": log(UNIT_PRICE)}
    sales = priced_sales.select(
        WARD, YEAR, *(col.cast("double").alias(name) for name, col in variables.items())
    ).dropna()
    pairs = {
        f"{a}_with_{b}": (a, b) for a, b in combinations_with_replacement(variables, 2)
    }
    group_stats = materialize(
        sales.groupBy(WARD, YEAR).agg(
            count("*").alias("sale_count"),
            *(avg(name).alias(name) for name in variables),
            *(covar_pop(*pair).alias(name) for name, pair in pairs.items()),
        )
    )
    pooled = group_stats.selectExpr(
        *(
            f"sum({name} * sale_count) / sum(sale_count)"
            for name in (*variables, *pairs)
        )
    )
    means, within_covariances = np.split(
        np.array(pooled.first(), dtype=float), [len(variables)]
    )
    slopes = _solve_normal_equations(means, within_covariances)

    adjusted_price = lit(None).cast("double")
    if slopes is not None:
        adjustments = (
            (mean - F.col(name)) * slope
            for name, mean, slope in zip(variables, means.tolist(), slopes.tolist())
        )
        adjusted_price = exp(sum(adjustments, F.col("log_price")))
    prices = group_stats.select(
        WARD, YEAR, "sale_count", adjusted_price.alias("adjusted_price_per_sqm")
    )
    base_prices = prices.filter(F.col(YEAR) == base_year).selectExpr(
        WARD, "adjusted_price_per_sqm AS base"
    )
    index = rebase_to_100(F.col("adjusted_price_per_sqm"), F.col("base"))
    return attach(prices, base_prices, [WARD]).select(
        *prices.columns, index.alias("price_index")
    )


def _attribute_columns() -> dict[str, Column]:
    return {
        "log_area": log(AREA),
        "age": F.col(YEAR) - F.col("building_year"),
        "walk": F.col("time_to_station"),
        "renovated": flag(F.col("renovation") == RENOVATION_DONE),
    }


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: np.ndarray
) -> np.ndarray | None:
    """Solve the normal equations with the last variable as the target. Return None if there is no unique solution."""
    covariances = np.zeros((len(means), len(means)))
    rows, columns = np.triu_indices(len(means))
    covariances[rows, columns] = covariances[columns, rows] = upper_triangle
    variances = covariances.diagonal()[:-1]
    if not (variances > _MIN_VARIANCE * means[:-1] ** 2).all():
        return None
    stddevs = np.sqrt(variances)
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, covariances[:-1, -1] / stddevs) / stddevs
