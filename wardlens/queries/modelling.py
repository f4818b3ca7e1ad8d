"""Queries that train and evaluate the price model, and score and explain sales with a saved model.

The saved model is loaded from the ``price_model_terms`` table in ``data_dir`` unless ``model_path`` is given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.columns import PRICE, YEAR
from wardlens.jobs.appraisal import appraise
from wardlens.jobs.publishing import MODEL_FOLDER, publish_model
from wardlens.jobs.tuning import publish_validated_model
from wardlens.model import binning, evaluation, explain
from wardlens.model.additive import INTERCEPT
from wardlens.model.bootstrap import NUM_RESAMPLES
from wardlens.model.validation import BIN_LIMITS, SMOOTHINGS
from wardlens.plans import scenario, valuation
from wardlens.queries import inputs
from wardlens.staging import create_scratch_dir
from wardlens.study import FOLDS, TRAINING_YEARS, Fold, Years


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and features for each sale, after validating that the scenario table has the same features."""
    market = inputs.market(spark, data_dir)
    design_df = valuation.design_matrix(market.features())
    valuation.require_same_features(design_df, scenario.build_scenario_table(market))
    return design_df


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's role in each fold of the expanding-window backtest."""
    return evaluation.assign_folds(inputs.sales(spark, data_dir), YEAR, FOLDS).select(
        "fold", "id", YEAR, "fold_role"
    )


def feature_bin_edges(
    spark: SparkSession, data_dir: str, years: Years = TRAINING_YEARS
) -> DataFrame:
    """Compute the quantile bin edges used to discretize each numeric feature during training."""
    training_df = _training_table(spark, data_dir, years)
    return binning.bin_edges(
        training_df, valuation.NUMERIC_FEATURES, shared=valuation.WARD_YEAR_FEATURES
    )


def additive_model_fit(
    spark: SparkSession, data_dir: str, years: Years = TRAINING_YEARS
) -> DataFrame:
    """Train the price model on sales in ``years`` and return its saved cell table."""
    return publish_model(
        _training_table(spark, data_dir, years), create_scratch_dir(spark, "output")
    )


def validated_model_fit(
    spark: SparkSession,
    data_dir: str,
    bin_limits: Sequence[int] = BIN_LIMITS,
    smoothings: Sequence[float] = SMOOTHINGS,
) -> DataFrame:
    """Return the out-of-time error for each bin limit and smoothing. The best is refitted and saved as a pipeline."""
    output_dir = create_scratch_dir(spark, "output")
    return publish_validated_model(
        inputs.market(spark, data_dir), output_dir, bin_limits, smoothings
    )


def term_error_bands(
    spark: SparkSession,
    data_dir: str,
    years: Years = TRAINING_YEARS,
    resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Return the model's cells with a bootstrap error band for each score, to distinguish effects from noise."""
    return valuation.error_bands(inputs.market(spark, data_dir), years, resamples)


def pair_interaction_ranking(
    spark: SparkSession, data_dir: str, years: Years = TRAINING_YEARS
) -> DataFrame:
    """Rank all feature pairs by their gain over the main effects. The top pairs become interaction terms."""
    return valuation.build_price_regressor().rank_pairs(
        _training_table(spark, data_dir, years)
    )


def fitted_term_importance(
    spark: SparkSession, data_dir: str, years: Years = TRAINING_YEARS
) -> DataFrame:
    """Train and save a model, then rank its features by importance."""
    market = inputs.market(spark, data_dir)
    cells_df = publish_model(
        valuation.build_training_table(market, years),
        create_scratch_dir(spark, "output"),
    )
    model = valuation.load_model(cells_df)
    return valuation.feature_importance(
        model,
        valuation.filter_training_rows(valuation.valued_sales(model, market), years),
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error on the three years after each of three expanding training windows."""
    return valuation.backtest(
        inputs.market(spark, data_dir, stored=valuation.SALE_INPUTS)
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest predictions for each holdout sale."""
    return valuation.holdout_predictions(
        inputs.market(spark, data_dir, stored=("id", *valuation.SALE_INPUTS))
    )


def explain_holdout(
    spark: SparkSession, data_dir: str, fold: Fold = FOLDS[-1]
) -> DataFrame:
    """Return predictions, actual prices and term contributions for error analysis of a fold (the last by default)."""
    return valuation.explain_holdout(inputs.market(spark, data_dir), fold)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score, explain and forecast each sale with a saved model, training and saving one first if none is given."""
    market = inputs.market(spark, data_dir)
    output_dir = create_scratch_dir(spark, "output")
    if model_path is None:
        publish_model(valuation.build_training_table(market), output_dir)
    return appraise(market, model_path or f"{output_dir}/{MODEL_FOLDER}", output_dir)


def score_sales(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each sale with the saved model."""
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    return valuation.valued_sales(model, market).select("id", PRICE, "prediction")


def score_metrics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the saved model's error by ward and year, for drift monitoring."""
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    return valuation.errors_by_ward_year(valuation.valued_sales(model, market))


def term_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return a global explanation of the saved model: each cell with its sale count and term importance."""
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    usage_df = explain.cell_usage(model, valuation.valued_sales(model, market))
    return usage_df.filter(col("term") != INTERCEPT).withColumnRenamed(
        "row_count", "sale_count"
    )


def explain_sales(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Decompose the saved model's prediction for each sale into term contributions."""
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    return explain.contributions(model, valuation.valued_sales(model, market), "id")


def _training_table(spark: SparkSession, data_dir: str, years: Years) -> DataFrame:
    return valuation.build_training_table(inputs.market(spark, data_dir), years)
