"""Test synthetic controls against a brute-force search over donor subsets and a known treatment effect."""

from itertools import combinations

import numpy as np
import pytest

from tests import made_up
from tests.made_up import make_raw_sales_df, make_sale
from tests.support import run_reference_sql
from wardlens.operators.synthetic_control import minimize_on_simplex
from wardlens.plans import cleaning, counterfactual
from wardlens.plans.prices import with_unit_price
from wardlens.queries import trends


def brute_force_weights(hessian):
    candidates = []
    for size in range(1, len(hessian) + 1):
        for support in map(list, combinations(range(len(hessian)), size)):
            weights = np.zeros(len(hessian))
            weights[support] = np.linalg.solve(
                hessian[np.ix_(support, support)], np.ones(size)
            )
            candidates.append(weights / weights.sum())
    return min((w for w in candidates if w.min() >= 0), key=lambda w: w @ hessian @ w)


def solve_by_pairwise_exchange(donors, target):
    """Fit donor weights by pairwise coordinate descent.

    Move weight from the highest-gradient active donor to the lowest-gradient donor until their gradients match.
    """
    residuals = donors - target[:, None]
    hessian = residuals.T @ residuals / len(residuals) + np.eye(residuals.shape[1])
    weights = np.eye(residuals.shape[1])[0]
    while True:
        gradient = hessian @ weights
        best = gradient.argmin()
        worst = np.where(weights > 0, gradient, -np.inf).argmax()
        if gradient[worst] - gradient[best] < 1e-8:
            return weights
        curvature = (
            hessian[best, best] + hessian[worst, worst] - 2 * hessian[best, worst]
        )
        step_size = min((gradient[worst] - gradient[best]) / curvature, weights[worst])
        weights[[best, worst]] += step_size, -step_size


def test_weights_match_brute_force_over_donor_subsets():
    rng = np.random.default_rng(0)
    for _ in range(150):
        residuals = rng.normal(
            rng.normal(), rng.choice([0.1, 3, 300]), (rng.integers(1, 7), 3)
        )
        residuals[-1] = residuals[0]
        hessian = residuals @ residuals.T + np.eye(len(residuals))
        np.testing.assert_allclose(
            minimize_on_simplex(hessian), brute_force_weights(hessian), atol=1e-8
        )


def test_recovers_injected_uplift_without_false_positive(spark):
    rng = np.random.default_rng(1)
    latent_factors = 1 + np.cumsum(rng.normal(0.01, 0.03, (2, 32)), axis=1)
    loadings = {f"{index}区": index / 11 for index in range(12)} | {
        "raised": 0.3,
        "plain": 0.6,
        "late": 0.5,
    }
    sales = []
    for ward, loading in loadings.items():
        prices = (
            np.array([loading, 1 - loading])
            @ latent_factors
            * rng.normal(1, 0.003, 32)
            * rng.uniform(1e7, 5e7)
        )
        prices[24:] *= 1.2 if ward == "raised" else 1
        quarters = range(20 if ward == "late" else 0, 32)
        sales += [
            make_sale(ward, 2014 + step // 4, step % 4 + 1, int(prices[step]))
            for step in quarters
        ]
    phases = [
        ("raised", "announcement", 2020),
        ("plain", "announcement", 2020),
        ("absent", "announcement", 2020),
    ]
    phases += [
        ("raised", "development_start", 2015),
        ("raised", "implementation", 2022),
    ]
    calendar_df = made_up.table(
        spark, "event_calendar", [("fair", *phase) for phase in phases]
    )
    sales_df = with_unit_price(cleaning.clean_sales(make_raw_sales_df(spark, sales)))

    result = (
        counterfactual.estimate_event_counterfactuals(sales_df, calendar_df)
        .toPandas()
        .sort_values("quarter_start")
    )
    assert len(result) == 2 * 32 and set(result["donor_count"]) == {12}
    post_period = result.groupby("municipality").tail(8).set_index("municipality")
    effects = (
        (post_period["observed_index"] / post_period["synthetic_index"])
        .groupby("municipality")
        .mean()
    )
    assert dict(effects) == pytest.approx({"raised": 1.2, "plain": 1}, abs=0.01)
    assert (
        set(post_period["placebo_rank"]["raised"]) == {1}
        and post_period["placebo_rank"]["plain"].min() > 2
    )


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_counterfactuals_match_reference_implementation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    filled_panel = (
        run_reference_sql("ward_panel_filled", data_dir)
        .to_pandas()
        .query("filled_price > 0")
    )
    prices = filled_panel.pivot(
        index="quarter_start", columns="municipality", values="filled_price"
    )
    phases = (
        run_reference_sql("event_phase_years", data_dir)
        .to_pandas()
        .melt(["calendar_name", "municipality"])
        .dropna()
    )
    result = (
        trends.event_counterfactual(spark, data_dir)
        .toPandas()
        .sort_values("quarter_start")
    )
    cases = dict(iter(result.groupby(counterfactual.CASE_KEYS)))
    weights_by_case = dict(
        iter(
            trends.counterfactual_donors(spark, data_dir)
            .toPandas()
            .groupby(counterfactual.CASE_KEYS)
        )
    )
    assert cases

    for event, ward, phase, first_year in phases.itertuples(index=False):
        panel = (
            prices.dropna(subset=ward).dropna(axis=1) if ward in prices else prices[:0]
        )
        pre_mask = np.array(
            [quarter.year < first_year for quarter in panel.index], dtype=bool
        )
        donors = panel.columns.difference(phases["municipality"])
        if pre_mask.sum() < 8 or pre_mask.all() or len(donors) < 2:
            continue
        panel, mspe_ratios = 100 * panel / panel[pre_mask].mean(), {}
        for unit in (*donors, ward):
            donor_panel = panel[donors.difference([unit])]
            weights = solve_by_pairwise_exchange(
                donor_panel[pre_mask].to_numpy(), panel[unit][pre_mask].to_numpy()
            )
            squared_errors = (panel[unit] - donor_panel @ weights) ** 2
            mspe_ratios[unit] = (
                squared_errors[~pre_mask].mean() / squared_errors[pre_mask].mean()
                if squared_errors[pre_mask].mean() > 1e-18
                else 0
            )
        rows = cases.pop((event, ward, phase))
        actual_weights = weights_by_case.pop((event, ward, phase)).set_index("donor")[
            "weight"
        ]
        np.testing.assert_allclose(
            rows[["observed_index", "synthetic_index"]].T,
            [panel[ward], donor_panel @ weights],
            1e-6,
        )
        np.testing.assert_allclose(
            actual_weights.reindex(donors, fill_value=0), weights, atol=1e-6
        )
        rank = 1 + sum(
            round(ratio, 6) > round(mspe_ratios[ward], 6)
            for ratio in mspe_ratios.values()
        )
        assert (
            rows[["first_year", "donor_count", "placebo_rank"]]
            == [first_year, len(donors), rank]
        ).all(axis=None)
    assert not cases and not weights_by_case
