"""Error bands for additive model scores, estimated by refitting on bootstrap resamples of the training data.

Resamples are represented as row weights, so the refits share their passes over the data with the base fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    xxhash64,
)

from wardlens.model.samples import Resample
from wardlens.model.training import AdditiveRegressor, require_rows

NUM_RESAMPLES = 20

# Each refit needs a few megabytes of cross-tabulations per task. Refits beyond this limit require additional passes.
REFIT_BATCH_SIZE = 32


def bootstrap_error_bands(
    regressor: AdditiveRegressor,
    df: DataFrame,
    row_id: str,
    num_resamples: int = NUM_RESAMPLES,
    z_score: float = 1.96,
) -> DataFrame:
    """Fit ``regressor`` to ``df`` and return its cells with their training ``row_count``, ``score_sd`` and bounds.

    For each resample, all scores are refitted jointly on the same cells and centred on that resample.
    ``score_sd`` is the sample standard deviation of a cell's refitted scores. ``lower_bound`` and ``upper_bound``
    are ``score +/- z_score * score_sd``. They capture sampling variability but not smoothing bias.

    Sample weights are derived from ``row_id``, so they do not depend on row order or partitioning. Rows sharing an id
    are sampled together (a cluster bootstrap), which suits correlated rows. Empty resamples are skipped, and
    ``score_sd`` is 0 if fewer than two resamples remain.
    """
    if num_resamples < 2:
        raise ValueError("A standard deviation takes at least two resamples")
    base_variant = regressor.own_variant(df)
    packed = regressor.pack(df, xxhash64(row_id), [base_variant])
    resamples = [
        base_variant._replace(sample=Resample(i)) for i in range(num_resamples)
    ]

    pairs, cells = None, None
    for start in range(0, num_resamples, REFIT_BATCH_SIZE):
        fitted = require_rows(
            regressor.fit_singles(
                packed, [base_variant, *resamples[start : start + REFIT_BATCH_SIZE]]
            )
        )
        if pairs is None:
            (pairs,) = fitted.best_pairs(
                fitted.fits[:1], regressor.getOrDefault(regressor.numPairs)
            )
        fitted = fitted.with_pairs([pairs] * len(fitted.fits))
        batch_cells = fitted.table(fitted.fits[0], refits=fitted.fits[1:])
        cells = batch_cells if cells is None else _append_refits(cells, batch_cells)

    score = col("score")
    margin = z_score * col("score_sd")
    cells_with_sd = cells.withColumn(
        "score_sd", _standard_deviation(col("refitted"), near=score)
    ).drop("refitted")
    return cells_with_sd.withColumns(
        {"lower_bound": score - margin, "upper_bound": score + margin}
    )


def _append_refits(cells: DataFrame, batch_cells: DataFrame) -> DataFrame:
    joined_df = cells.join(
        batch_cells.selectExpr("cell_id", "refitted AS further"), "cell_id"
    )
    return joined_df.withColumn("refitted", concat("refitted", "further")).drop(
        "further"
    )


def _standard_deviation(values: Column, near: Column) -> Column:
    """Return an array's sample standard deviation, shifting by a value ``near`` its mean for numerical stability."""
    total = aggregate(values, lit(0.0), lambda acc, value: acc + (value - near))
    sum_squares = aggregate(
        values, lit(0.0), lambda acc, value: acc + F.pow(value - near, 2)
    )
    variance = try_divide(
        sum_squares - try_divide(total * total, size(values)), size(values) - 1
    )
    return sqrt(greatest(variance, lit(0.0)))
