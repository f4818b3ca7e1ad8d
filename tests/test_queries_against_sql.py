"""Tests comparing each SQL-expressible query with an independent reference statement run in DuckDB."""

from functools import cache

import pytest

from tests.made_up import assign_sale_ids, make_sale, write_edge_case_dataset
from tests.support import assert_tables_equal, run_reference_sql
from wardlens.cli import available_queries
from wardlens.operators.quantiles import median_by
from wardlens.queries import inputs
from wardlens.queries.sql import list_statement_names

QUERIES = available_queries()

# Maps each query name to the reference SQL statement that computes its expected rows.
STATEMENTS = {
    **{name: name for name in list_statement_names() if name in QUERIES},
    "materialize_sql_file": "silver_transactions",
    "stream_ward_quarter_medians": "ward_quarter_medians",
    "stream_late_sales": "monthly_arrivals",
    "stream_station_distances": "station_distance_table",
    "stream_score_sales": "price_gaps",
}


@pytest.fixture(scope="session")
def data_without_city_sales(tmp_path_factory):
    out_of_city_sales = assign_sale_ids([make_sale(municipality="堺市北区")])
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("no-sales"), raw_transactions=out_of_city_sales
    )


@pytest.fixture(scope="module")
def shared_markets():
    """Cache ``inputs.market`` so the market shared by many queries is built only once per dataset."""
    return cache(inputs.market)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize(
    "dataset", ["small_data", "awkward_data", "data_without_city_sales"]
)
def test_query_matches_reference_sql(
    spark, request, monkeypatch, shared_markets, dataset, name
):
    monkeypatch.setattr(inputs, "market", shared_markets)
    data_dir = request.getfixturevalue(dataset)
    assert_tables_equal(
        QUERIES[name](spark, data_dir).toArrow(),
        run_reference_sql(STATEMENTS[name], data_dir),
    )
