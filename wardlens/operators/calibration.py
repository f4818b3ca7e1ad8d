"""Split-conformal prediction intervals, calibrated solely on past forecast errors.

If a new error is exchangeable with the n calibration errors, it is at most their ceil(level * (n + 1))-th smallest with
probability at least ``level`` (Lei, G'Sell, Rinaldo, Tibshirani and Wasserman, 2018). Errors from different years may
not be exchangeable, so coverage should be measured on held-out errors.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, try_divide, when


def relative_error(forecast: str, observed: str) -> Column:
    """Return the absolute error relative to the forecast, or null if either value is null or the forecast is 0."""
    return try_divide(F.abs(col(forecast) - col(observed)), F.abs(forecast))


def compute_conformal_margins(
    errors_df: DataFrame, keys: Sequence[str], error_col: str, level: float
) -> DataFrame:
    """Return ``calibration_count`` and ``margin`` for each group with at least one non-null error.

    ``margin`` is null if there are too few errors. Intended for errors of aggregates, such as one per ward.
    """
    if not 0 < level < 1:
        raise ValueError("The level must lie between 0 and 1")
    window = Window.partitionBy(*keys).orderBy(error_col)
    count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank = row_number().over(window)
    ranked_df = errors_df.dropna(subset=error_col).withColumns(
        {"_place": rank, "calibration_count": count}
    )
    # Use Decimal: in floating point, 0.55 * 100 is slightly above 55 and would round up to the wrong rank.
    target_rank = ceil(lit(Decimal(str(level))) * (col("calibration_count") + 1))
    margin = F.max(when(col("_place") == target_rank, col(error_col)))
    return ranked_df.groupBy(*keys, "calibration_count").agg(margin.alias("margin"))
