"""Test cleaning rules and station lookups on inputs small enough to check by hand."""

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.made_up import make_raw_sales_df, make_geocode_response, make_sale
from tests.support import collect_sorted_rows
from wardlens.jobs import warehouse as jobs
from wardlens.plans import cleaning, stations
from wardlens.queries import features

CASES = {
    "area_sqm": (
        ["area_sqm", "area_no_max_limit_flag"],
        {"60": (60, 0), "2,000㎡以上": (None, 1), "1,200": (None, 0), None: (None, 0)},
    ),
    "building_year": (
        ["building_year", "building_before_war_flag"],
        {
            "1998年": (1998, 0),
            "戦前": (None, 1),
            "昭和50年": (None, 0),
            None: (None, 0),
        },
    ),
    "time_to_station": (
        ["time_to_station", "time_range_write_flag", "time_no_max_limit_flag"],
        {
            "7": (7, 0, 0),
            "30分～60分": (45, 1, 0),
            "2H\N{WAVE DASH}": (135, 1, 1),
            "5～9": (None, 1, 0),
            None: (None, 0, 0),
        },
    ),
    "transaction_period": (
        ["transaction_year", "transaction_quarter"],
        {
            "2014年第3四半期": (2014, 3),
            "2014年第３四半期": (2014, 1),
            "令和3年第2四半期": (None, 1),
            None: (None, 1),
        },
    ),
}


@pytest.mark.parametrize("source", CASES)
def test_parses_values_and_sets_flags(spark, source):
    columns, cases = CASES[source]
    cleaned_df = cleaning.clean_sales(
        make_raw_sales_df(
            spark, [make_sale(**{source: raw_value}) for raw_value in cases]
        )
    )
    assert [row[1:] for row in collect_sorted_rows(cleaned_df, "id", *columns)] == list(
        cases.values()
    )


def test_filters_to_city_sales_and_keeps_duplicates(spark):
    municipalities = [
        "大阪市北区",
        "大阪市北区",
        "堺市北区",
        " 大阪市北区",
        "南大阪市",
        None,
    ]
    cleaned_df = cleaning.clean_sales(
        make_raw_sales_df(
            spark,
            [make_sale(municipality=municipality) for municipality in municipalities],
        )
    )
    assert collect_sorted_rows(cleaned_df, "municipality") == [("北区",), ("北区",)]


def test_parse_errors_are_logged_or_abort_write_in_strict_mode(
    spark, warehouse, caplog
):
    malformed_df = make_raw_sales_df(
        spark, [make_sale(price="非公開", area="47.5"), make_sale(area="2,000㎡以上")]
    )
    jobs.clean_sales(warehouse, make_raw_sales_df(spark, [make_sale()]), strict=True)
    with pytest.raises(jobs.NumericParseError):
        jobs.clean_sales(warehouse, malformed_df, strict=True)
    assert warehouse.silver("transactions").read().count() == 1
    assert jobs.clean_sales(warehouse, malformed_df).count() == 2
    assert "2 unreadable numbers" in caplog.text


def test_base_table_raises_on_duplicate_resident_keys_after_cleaning(spark, tmp_path):
    duplicate_key_rows = [
        ("大阪府大阪市中央区", 1, 1, 2, 1, 2025),
        ("京都府京都市中央区", 1, 1, 2, 1, 2025),
    ]
    with pytest.raises(
        PySparkException, match="The residents lookup holds a key twice"
    ):
        features.base_table(
            spark,
            made_up.write_edge_case_dataset(tmp_path, raw_residents=duplicate_key_rows),
        ).count()


def test_geocoding_drops_invalid_responses(spark):
    # These responses are deliberately malformed.
    query, valid_json = make_geocode_response("良", (1, 0), (50, 50))
    invalid_bodies = [
        valid_json + "}",
        valid_json + " x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json[:-1],
    ]
    invalid_bodies += [valid_json.replace('"', "'"), "", "true"]
    responses = [
        make_geocode_response("夢洲", (0, 0)),
        (query, valid_json),
        make_geocode_response("空"),
        make_geocode_response("真", (True, 1)),
        make_geocode_response("無", (None, 1)),
    ]
    responses += [
        (f"壊{index}駅, 大阪府", body) for index, body in enumerate(invalid_bodies)
    ] + [("良駅,大阪府", valid_json)]
    geocoded_df = stations.get_geocoded_stations(
        made_up.table(spark, "geocode_replies", responses)
    )
    assert collect_sorted_rows(geocoded_df) == [
        ("夢洲", 0.0, 0.0, 0.0),
        ("良", 1.0, 0.0, pytest.approx(111.194927)),
    ]


def test_unresolved_venue_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="夢洲"):
        stations.get_geocoded_stations(
            made_up.table(
                spark,
                "geocode_replies",
                [make_geocode_response("夢洲", status="ZERO_RESULTS")],
            )
        )
