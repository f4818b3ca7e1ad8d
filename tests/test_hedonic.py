"""Tests comparing the hedonic index with a least-squares fit on ward-year dummy variables."""

import numpy as np
import pandas as pd
import pytest

from tests.made_up import make_raw_sales_df, make_sale
from tests.support import run_reference_sql, collect_sorted_rows
from wardlens.plans import hedonic
from wardlens.plans.cleaning import clean_sales
from wardlens.plans.prices import with_unit_price
from wardlens.queries import prices

KEYS = ["municipality", "transaction_year"]


@pytest.mark.parametrize("dataset", ["tiny_data", "awkward_data"])
def test_price_index_matches_dummy_variable_regression(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sales = (
        run_reference_sql("sale_unit_prices", data_dir)
        .to_pandas()
        .query("price_per_sqm > 0")
    )
    sales = sales.dropna(
        subset=["transaction_year", "building_year", "time_to_station"]
    )
    age = sales["transaction_year"] - sales["building_year"]
    is_renovated = sales["renovation"] == "改装済み"
    attributes = np.column_stack(
        [np.log(sales["area_sqm"]), age, sales["time_to_station"], is_renovated]
    )
    groups = sales.groupby(KEYS)
    design_matrix = np.hstack(
        [attributes - attributes.mean(axis=0), np.eye(groups.ngroups)[groups.ngroup()]]
    )
    fixed_effects = np.linalg.lstsq(design_matrix, np.log(sales["price_per_sqm"]))[0][
        4:
    ]

    expected = (
        groups.size()
        .reset_index(name="sale_count")
        .assign(adjusted_price_per_sqm=np.exp(fixed_effects))
    )
    base_prices = expected.query("transaction_year == 2025").set_index("municipality")[
        "adjusted_price_per_sqm"
    ]
    expected["price_index"] = (
        100
        * expected["adjusted_price_per_sqm"]
        / expected["municipality"].map(base_prices)
    )
    actual = prices.hedonic_price_index(spark, data_dir).orderBy(*KEYS).toPandas()
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-9)


@pytest.mark.parametrize(
    "spoilt",
    [lambda i: {"area": 37}, lambda i: {"time_to_station": str(i)}],
    ids=["a constant area", "a walk that follows from the age"],
)
def test_rank_deficient_fit_returns_counts_and_null_prices(spark, spoilt):
    def make_collinear_sale(i):
        renovation = None if i % 3 else "改装済み"
        defaults = {
            "area": 30 + i**2,
            "time_to_station": str(i % 4),
            "renovation": renovation,
        }
        return make_sale(
            year=2025, building_year=f"{1990 + i}年", **defaults | spoilt(i)
        )

    priced_df = with_unit_price(
        clean_sales(
            make_raw_sales_df(spark, [make_collinear_sale(i) for i in range(21)])
        )
    )
    assert collect_sorted_rows(hedonic.price_index(priced_df)) == [
        ("北区", 2025, 21, None, None)
    ]
    assert hedonic.price_index(priced_df.where("false")).isEmpty()
