"""Feature selection, training, scoring and evaluation for the sale price model."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull

from wardlens.columns import (
    FEATURE_COLUMNS,
    PRICE,
    SALE_COLUMNS,
    SALE_TEXT_COLUMNS,
    SHARED_FEATURES,
    STATION,
    UNIT_PRICE,
    WARD,
    YEAR,
)
from wardlens.model import bootstrap, evaluation, explain
from wardlens.model.additive import AdditiveModel, sum_contributions
from wardlens.model.axes import get_categorical_columns
from wardlens.model.selection import FeatureSelector
from wardlens.model.shared import SharedFeatureTable
from wardlens.model.training import AdditiveRegressor
from wardlens.operators.lookups import attach, broadcast_if_small, join_null_safe
from wardlens.operators.ranking import row_number_by
from wardlens.plans.features import Market
from wardlens.staging import materialize
from wardlens.study import FOLDS, TRAINING_YEARS, Fold, Years

# The target, the unit price (target leakage), identifiers, and constant or redundant columns.
NON_FEATURE_COLUMNS = (
    PRICE,
    UNIT_PRICE,
    "id",
    "property_type",
    "price_info_class",
    "municipality_code",
    "area_no_max_limit_flag",
    "time_no_max_limit_flag",
    STATION,
)
MODEL_FEATURES = tuple(
    name for name in FEATURE_COLUMNS if name not in NON_FEATURE_COLUMNS
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in SALE_TEXT_COLUMNS
)
WARD_YEAR_FEATURES = (WARD, *SHARED_FEATURES)

# Sale columns a materialized market needs for the target and features. The flag is used to impute top-coded areas.
SALE_INPUTS = (
    PRICE,
    "area_no_max_limit_flag",
    *(name for name in SALE_COLUMNS if name in MODEL_FEATURES),
)

# Terms are centred to within this many yen, so an error band must be further than this from 0 to indicate an effect.
MIN_EFFECT = 1


def select_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the model features. Used for all training, test and scenario data."""
    return df.select(*keep_cols, *MODEL_FEATURES)


def design_matrix(features: DataFrame) -> DataFrame:
    """Select the id, target and features of each sale, without encoding, scaling or imputation."""
    return select_features(features, "id", PRICE)


def require_same_features(training: DataFrame, scoring: DataFrame) -> None:
    """Raise ``ValueError`` unless both tables have the same feature names, order and categorical features."""

    def get_feature_signature(df: DataFrame) -> list[tuple[str, bool]]:
        categorical_cols = get_categorical_columns(df)
        return [
            (name, name in categorical_cols)
            for name in df.columns
            if name not in NON_FEATURE_COLUMNS
        ]

    expected = get_feature_signature(training)
    actual = get_feature_signature(scoring)
    if expected != actual:
        differing = sorted({name for name, _ in set(expected) ^ set(actual)})
        raise ValueError(
            f"Scoring and training features differ in {', '.join(differing) or 'their order'}"
        )


def build_price_regressor() -> AdditiveRegressor:
    """Build the estimator that predicts sale price from the model features."""
    return AdditiveRegressor(
        inputCols=list(MODEL_FEATURES), labelCol=PRICE, sharedCols=WARD_YEAR_FEATURES
    )


def build_market_regressor(market: Market) -> AdditiveRegressor:
    """Build a price regressor for ``market`` that processes shared features once per ward-year, not per sale."""
    return build_price_regressor().sharing(
        SharedFeatureTable(market.ward_years.select(*WARD_YEAR_FEATURES), [WARD, YEAR])
    )


def build_price_pipeline(regressor: AdditiveRegressor | None = None) -> Pipeline:
    """Build a feature selection and regression pipeline. Once fitted, it scores feature and scenario tables as is."""
    regressor = regressor or build_price_regressor()
    selector = FeatureSelector(droppedCols=NON_FEATURE_COLUMNS, keptCols=["id", PRICE])
    return Pipeline(stages=[selector, regressor.copy({regressor.inputCols: []})])


def filter_training_rows(sales: DataFrame, years: Years = TRAINING_YEARS) -> DataFrame:
    """Filter to sales within ``years`` that have a non-null price."""
    return sales.filter(isnotnull(PRICE) & col(YEAR).between(*years))


def build_training_table(
    market: Market, years: Years = TRAINING_YEARS, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols``, the target and the features of the training rows, prepared for multi-pass fitting.

    Sales are cleaned once and materialized with sale-level features only; ward-year features are joined from a lookup.
    """
    if market.is_stored:
        return select_features(
            filter_training_rows(market.features(), years), *keep_cols, PRICE
        )
    sale_features = [name for name in MODEL_FEATURES if name not in WARD_YEAR_FEATURES]
    sales = materialize(
        filter_training_rows(market.features(), years).select(
            *keep_cols, PRICE, WARD, YEAR, *sale_features
        )
    )
    return select_features(
        attach(sales, market.ward_years.select(*WARD_YEAR_FEATURES), [WARD, YEAR]),
        *keep_cols,
        PRICE,
    )


def load_model(table: DataFrame) -> AdditiveModel:
    """Load a stored price model, rejecting it if it uses features outside ``MODEL_FEATURES``."""
    model = AdditiveModel(table, set(SALE_TEXT_COLUMNS))
    model.require_features(MODEL_FEATURES)
    return model


def backtest(features: DataFrame | Market, folds: Sequence[Fold] = FOLDS) -> DataFrame:
    """Compute the price model's out-of-time error per fold, from a feature table or a ``Market`` (faster).

    Test rows use the observed medians of previous years as lags, so this measures one-year-ahead accuracy.
    """
    regressor, df = _prepare_cross_validation(
        features, lambda table: select_features(table, PRICE)
    )
    return evaluation.backtest(regressor, df, PRICE, YEAR, folds)


def holdout_predictions(
    features: DataFrame | Market, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Return each test-year sale with its price and the prediction of a model trained on earlier years."""
    predictions = evaluation.holdout_predictions(
        *_prepare_cross_validation(features, design_matrix, "id"), YEAR, folds
    )
    return predictions.select("id", "fold", PRICE, "prediction")


def explain_holdout(market: Market, fold: Fold) -> DataFrame:
    """Fit on the fold's training years and return each test sale's price, prediction and term contributions."""
    model = build_price_regressor().fit(build_training_table(market, fold.train))
    holdout = valued_sales(model, market).filter(col(YEAR).between(*fold.test))
    return explain.contributions(model, holdout, "id", PRICE, "prediction")


def error_bands(
    market: Market,
    years: Years = TRAINING_YEARS,
    resamples: int = bootstrap.NUM_RESAMPLES,
) -> DataFrame:
    """Return each price model cell with its ``sale_count``, 95% bootstrap interval and ``clear_of_zero`` flag."""
    bands = bootstrap.bootstrap_error_bands(
        build_price_regressor(),
        build_training_table(market, years, ["id"]),
        "id",
        resamples,
    )
    excludes_zero = (col("lower_bound") > MIN_EFFECT) | (
        col("upper_bound") < -MIN_EFFECT
    )
    return bands.withColumnRenamed("row_count", "sale_count").withColumn(
        "clear_of_zero", excludes_zero
    )


def feature_importance(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Rank the main effects (single-feature terms) by their importance to the predictions for ``df``."""
    main_effects = explain.term_importance(model, df).filter(
        col("term").isin(*MODEL_FEATURES)
    )
    return main_effects.withColumn(
        "importance_rank", row_number_by([desc("importance"), "term"])
    )


def valued_sales(model: AdditiveModel, market: Market) -> DataFrame:
    """Score each sale in the market, returning its features, model slots and ``prediction``.

    Terms that depend only on ward and year are summed in the ward-year table rather than once per sale.
    """
    model.require_features(MODEL_FEATURES)
    terms = model.split(WARD_YEAR_FEATURES)
    ward_years = model.with_slots(market.ward_years).withColumn(
        "ward_part", sum_contributions(terms.shared)
    )
    sales = replace(market, ward_years=ward_years).joined()
    return model.with_slots(sales).withColumn(
        "prediction", col("ward_part") + sum_contributions(terms.own + terms.mixed)
    )


def materialize_scored_sales(model: AdditiveModel, market: Market) -> DataFrame:
    """Materialize ``valued_sales`` for reuse. Ward-year columns are stored separately rather than per sale."""
    ward_years = materialize(model.with_slots(market.ward_years))
    shared_cols = (name for name in ward_years.columns if name not in (WARD, YEAR))
    scored_sales = materialize(
        valued_sales(model, replace(market, ward_years=ward_years)).drop(*shared_cols)
    )
    return join_null_safe(
        scored_sales, broadcast_if_small(ward_years), [WARD, YEAR], "left"
    )


def errors_by_ward_year(scored_sales: DataFrame) -> DataFrame:
    """Compute error metrics per ward and year, excluding sales with a missing price or year."""
    priced_sales = scored_sales.dropna(subset=[PRICE, YEAR])
    return priced_sales.groupBy(WARD, YEAR).agg(
        count("*").alias("sale_count"), *evaluation.error_measures(PRICE)
    )


def price_gaps(scored_sales: DataFrame) -> DataFrame:
    """Return each scored sale with its ``price_gap``: actual price minus predicted price."""
    return scored_sales.select(
        "id",
        WARD,
        PRICE,
        "prediction",
        (col(PRICE) - col("prediction")).alias("price_gap"),
    )


def _prepare_cross_validation(
    features: DataFrame | Market,
    select_columns: Callable[[DataFrame], DataFrame],
    *keep_cols: str,
) -> tuple[AdditiveRegressor, DataFrame]:
    """Return the estimator and selected features, materialized for reuse (sale-level columns only for a ``Market``)."""
    if not isinstance(features, Market):
        return build_price_regressor(), materialize(select_columns(features))
    market = features.stored(*keep_cols, *SALE_INPUTS)
    return build_market_regressor(market), select_columns(market.features())
