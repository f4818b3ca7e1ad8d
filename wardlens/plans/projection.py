"""Extrapolate guest and resident counts with damped trends instead of holding them constant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, lit

from wardlens.columns import EXTERNAL_FEATURES, WARD, YEAR
from wardlens.model.evaluation import by_fold
from wardlens.operators.lookups import attach
from wardlens.operators.smoothing import project_damped_trends
from wardlens.study import FOLDS, SCENARIO_YEARS, Fold, Years


def project_covariates(
    ward_years: DataFrame, years: Years = SCENARIO_YEARS
) -> DataFrame:
    """Project each ward's external covariates over ``years``, based on its earlier years with sales.

    Counts are floored at 0. Covariates never observed for a ward are null, and wards with none observed are omitted.
    """
    return (
        _compute_projections(ward_years, years)
        .groupBy(WARD, YEAR)
        .pivot("figure", list(EXTERNAL_FEATURES))
        .max("projected")
    )


def compute_projection_errors(
    ward_years: DataFrame, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Compute the test MAE of frozen and projected values per ``fold`` and covariate (``figure``).

    Both are evaluated on the same ``compared_count`` ward-years. The frozen baseline is the last observed value.
    """
    projected = by_fold([_compute_projections(ward_years, fold.test) for fold in folds])
    joined = attach(
        projected, _unpivot_covariates(ward_years), [WARD, YEAR, "figure"]
    ).dropna(subset="value")
    return joined.groupBy("fold", "figure").agg(
        count("*").alias("compared_count"),
        expr("avg(abs(last_value - value)) AS frozen_mae"),
        expr("avg(abs(projected - value)) AS projected_mae"),
    )


def _unpivot_covariates(ward_years: DataFrame) -> DataFrame:
    return ward_years.unpivot([WARD, YEAR], list(EXTERNAL_FEATURES), "figure", "value")


def _compute_projections(ward_years: DataFrame, years: Years) -> DataFrame:
    history = _unpivot_covariates(ward_years).filter(col(YEAR) < years.first)
    projected = project_damped_trends(
        history, [WARD, "figure"], YEAR, "value", years.each()
    )
    return projected.withColumn("projected", greatest("projected", lit(0.0)))
