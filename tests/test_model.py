"""Tests for scoring against a cell-by-cell reference, and training against synthetic effects and holdout years."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.made_up import make_model_cells
from tests.support import (
    run_reference_sql,
    reference_contributions,
    get_query_plan,
    collect_sorted_rows,
)
from wardlens.columns import EVENT_FLAGS
from wardlens.model import additive
from wardlens.model.additive import AdditiveModel
from wardlens.plans import valuation
from wardlens.queries import inputs, modelling
from wardlens.staging import materialize
from wardlens.study import FOLDS

FEATURES = ["size", "age", "kind", "note", "rare_flag", "constant", "absent"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows whose label is a known sum of main effects, one interaction and noise."""
    features_df = spark.range(6000).selectExpr(
        "id",
        "if(id % 50 = 0, NULL, pmod(xxhash64(id, 1), 1000) / 10) AS size",
        "pmod(xxhash64(id, 2), 40) AS age",
        "array('a', 'b', '', NULL)[pmod(xxhash64(id, 3), 4)] AS kind",
        "if(id % 3 = 0, concat('note ', id), NULL) AS note",
        "bigint(id % 101 = 0) AS rare_flag",
        "7L AS constant",
        "double(NULL) AS absent",
    )
    signal_expr = "100 * coalesce(size, 20) + if(kind <=> 'a', 3000 + 150 * (age - 20), 0) + 8000 * rare_flag"
    noise_expr = "pmod(xxhash64(id, 4), 401) - 200"
    return materialize(
        features_df.selectExpr(
            "*",
            f"{signal_expr} AS truth",
            f"bigint({signal_expr}) + {noise_expr} AS label",
        )
    )


@pytest.mark.parametrize("joined", [False, True])
def test_scoring_sums_all_matching_cells_in_irregular_model_table(
    spark, monkeypatch, joined
):
    if joined:
        monkeypatch.setattr(additive, "PLANNED_CATEGORIES", 0)
    cells = make_model_cells(
        (1,),
        (2, ("x", None, 5)),
        (4, ("x", 5, 7)),
        (8, ("x", 6, None)),
        (16, ("x",)),
        (32, ("t", "")),
        (64, ("t", "a"), ("x", 5, float("inf"))),
        (128, ("t",), ("x",)),
        (256, ("y",)),
        (512, ("x", 9, 1)),
    )
    cells += [
        {**cells[1], "cell_id": 20, "test_a": "unknown"},
        {**cells[6], "cell_id": 21, "feature_a": None},
    ]
    terms_df = made_up.table(spark, "price_model_terms", cells)
    grid = list(
        product(
            (None, float("nan"), -1e300, 4.9, 5.0, 6.0, 7.0),
            (None, "", "a", "A"),
            (None, 0),
        )
    )
    model = AdditiveModel(terms_df, {"t"})
    scored_df = model.transform(
        spark.createDataFrame(grid, "x double, t string, y int")
    )
    assert joined == any(
        operator in get_query_plan(scored_df)
        for operator in ("Exchange", "Python", "Join")
    )
    scored_df = scored_df.toPandas()
    assert list(scored_df["prediction"]) == list(
        reference_contributions(terms_df.collect(), scored_df)[0].sum(axis=1)
    )


@pytest.mark.parametrize("feature", ["balcony", "price_per_sqm"])
def test_load_model_rejects_unsupported_features(spark, feature):
    with pytest.raises(ValueError, match=f"lack: {feature}"):
        valuation.load_model(
            made_up.table(
                spark, "price_model_terms", make_model_cells((1, (feature, 0, 1)))
            )
        )


def test_coarse_interaction_of_finely_binned_features_has_small_score_grid(spark):
    main_effects = [
        (step, (feature, step, step + 1)) for feature in "xy" for step in range(600)
    ]
    terms_df = made_up.table(
        spark,
        "price_model_terms",
        make_model_cells(*main_effects, (0.5, ("x", 300, None), ("y", None, 7))),
    )
    model = AdditiveModel(terms_df, set())
    assert model.terms[-1].scores.size == 9
    scored_df = model.transform(
        spark.createDataFrame([(299, 6), (300, 6), (300, 7)], "x int, y int")
    )
    assert collect_sorted_rows(scored_df, "prediction") == [
        (305.0,),
        (306.5,),
        (307.0,),
    ]


def test_feature_schema_error_describes_mismatch(spark):
    train_df = spark.sql("SELECT 1 AS transaction_price, 'a' AS layout, 1 AS area_sqm")
    valuation.require_same_features(
        train_df, spark.sql("SELECT 'a' AS layout, 1.5D AS area_sqm, 'x' AS id")
    )
    with pytest.raises(ValueError, match="differ in area_sqm"):
        valuation.require_same_features(
            train_df, spark.sql("SELECT 'a' AS layout, '1' AS area_sqm")
        )
    with pytest.raises(ValueError, match="their order"):
        valuation.require_same_features(train_df, train_df.select("area_sqm", "layout"))


def load_priced_design(data_dir) -> pd.DataFrame:
    design = run_reference_sql("design_matrix", data_dir).to_pandas()
    return design[
        design["transaction_price"].notna()
        & design["transaction_year"].between(2014, 2025)
    ]


@pytest.mark.parametrize("dataset", ["tiny_data", "awkward_data"])
def test_price_model_is_centred_covers_all_rows_and_reports_correct_importance(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    design = load_priced_design(data_dir)
    cells = modelling.additive_model_fit(spark, data_dir).collect()
    scores, match_counts = reference_contributions(cells, design)
    features = list(valuation.MODEL_FEATURES)
    prices = design["transaction_price"].to_numpy()
    assert (
        len({cell.cell_id for cell in cells}) == len(cells)
        and len(scores.columns) == 1 + 37 + 10
    )
    assert (match_counts[features] == 1).all(axis=None) and (match_counts <= 1).all(
        axis=None
    )
    assert (
        abs(scores.pop("intercept")[0] - prices.mean()) < 1
        and (scores.mean().abs() < 1).all()
    )
    assert np.var(prices - scores.sum(axis=1)) < 0.3 * prices.var()

    ranking = (
        modelling.fitted_term_importance(spark, data_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert (
        sorted(ranking["term"]) == sorted(features)
        and ranking["importance"].is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        ranking["importance"], scores[ranking["term"]].abs().mean()
    )
    assert {"area_sqm", "building_year"} <= set(ranking["term"][:5])


@pytest.mark.parametrize("dataset", ["tiny_data", "awkward_data"])
def test_holdout_predictions_outperform_mean_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    design = load_priced_design(data_dir)
    holdout = modelling.holdout_predictions(spark, data_dir).toPandas()
    expected_folds = (
        run_reference_sql("expanding_folds", data_dir)
        .to_pandas()
        .query("fold_role == 'test'")
    )
    assert sorted(zip(holdout["id"], holdout["fold"])) == sorted(
        zip(expected_folds["id"], expected_folds["fold"])
    )
    assert np.isfinite(holdout["prediction"]).all()
    for fold, metrics in zip(
        FOLDS,
        modelling.model_backtest(spark, data_dir).orderBy("fold").collect(),
        strict=True,
    ):
        train_prices = design[design["transaction_year"].between(*fold.train)][
            "transaction_price"
        ]
        test_set = holdout[holdout["fold"] == metrics.fold].dropna()
        assert (metrics.train_rows, metrics.test_rows) == (
            len(train_prices),
            len(test_set),
        )
        assert metrics.baseline_mae == pytest.approx(
            (test_set["transaction_price"] - train_prices.mean()).abs().mean()
        )
        assert metrics.mae == pytest.approx(
            (test_set["transaction_price"] - test_set["prediction"]).abs().mean()
        )
        assert metrics.mae <= min(0.8 * metrics.baseline_mae, metrics.rmse)

    group_cols = ["id", "transaction_price", "prediction"]
    contribution_totals = (
        modelling.explain_holdout(spark, data_dir)
        .groupBy(*group_cols)
        .sum("contribution")
        .orderBy("id")
        .toPandas()
    )
    last_fold = holdout[holdout["fold"] == len(FOLDS)].sort_values(
        "id", ignore_index=True
    )
    pd.testing.assert_frame_equal(
        contribution_totals[group_cols], last_fold[group_cols]
    )
    assert contribution_totals["sum(contribution)"].equals(
        contribution_totals["prediction"]
    )


def test_model_detects_injected_event_uplift_without_residual_bias_on_any_flag(
    spark, small_data
):
    flag_col = "expo_implementation_flag"
    price_col = "transaction_price"
    train_df = valuation.build_training_table(inputs.market(spark, small_data))
    uplifted_df = train_df.withColumn(
        price_col, col(price_col) + 2_000_000 * col(flag_col)
    )
    baseline_model, uplifted_model = (
        valuation.build_price_regressor().fit(df) for df in (train_df, uplifted_df)
    )

    def compute_flag_effect(model):
        scores, _ = reference_contributions(
            model.table.where(col("term") == flag_col).collect(),
            pd.DataFrame({flag_col: [0, 1]}),
        )
        return scores[flag_col].diff()[1]

    assert (
        compute_flag_effect(uplifted_model) - compute_flag_effect(baseline_model)
        > 500_000
    )
    scored = uplifted_model.transform(uplifted_df).toPandas()
    residuals = scored[price_col] - scored["prediction"]
    for flag_residuals in (residuals[scored[name] == 1] for name in EVENT_FLAGS):
        assert (
            flag_residuals.empty
            or abs(flag_residuals.mean()) < 2 * flag_residuals.sem()
        )


def test_all_feature_pairs_are_ranked_and_selection_matches_fitted_interactions(
    spark, tiny_data
):
    ranking = (
        modelling.pair_interaction_ranking(spark, tiny_data)
        .orderBy("pair_rank")
        .toPandas()
    )
    pairs = ranking["feature_a"] + " & " + ranking["feature_b"]
    assert list(ranking["pair_rank"]) == list(range(1, 667)) and pairs.is_unique
    assert ranking["mse_reduction"].astype("float32").is_monotonic_decreasing
    interactions_df = modelling.additive_model_fit(spark, tiny_data).where(
        "feature_b IS NOT NULL"
    )
    assert set(pairs[ranking["selected"]]) == {
        term for (term,) in collect_sorted_rows(interactions_df, "term")
    }
