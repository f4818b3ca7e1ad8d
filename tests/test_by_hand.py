"""Test queries against hand-computed results on small synthetic datasets that cover boundary values."""

from datetime import date

import pytest
from pytest import approx

from tests.made_up import (
    make_model_cells,
    assign_sale_ids,
    make_geocode_response,
    make_sale,
    write_edge_case_dataset,
)
from tests.support import collect_sorted_rows
from wardlens.plans import events
from wardlens.plans import trends as trend_plans
from wardlens.plans.segments import (
    AGE,
    FAR,
    LAYOUT,
    NEAR,
    NEWER,
    NOT_KNOWN_RENOVATED,
    OLDER,
    RENOVATED,
    WALK,
)
from wardlens.queries import (
    features,
    forecasts,
    inputs,
    prices,
    profiles,
    reports,
    trends,
)
from wardlens.sources.dataset import read_table

HOST_WARD = "此花区"
NEAR_AND_NEWER = {
    "time_to_station": "10",
    "building_year": "2000年",
    "layout": "１Ｋ",
    "renovation": "改装済み",
}
FAR_AND_OLDER = {"time_to_station": "11", "building_year": "1999年", "layout": "５Ｋ"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        make_sale(
            HOST_WARD, 2023, price=100, area=1, nearest_station="甲", **NEAR_AND_NEWER
        ),
        make_sale(
            HOST_WARD, 2025, price=140, area=1, nearest_station="甲", **NEAR_AND_NEWER
        ),
        make_sale(
            HOST_WARD, 2025, price=320, area=2, nearest_station="乙", **NEAR_AND_NEWER
        ),
        make_sale(HOST_WARD, 2023, price=600, area=3, **FAR_AND_OLDER),
        make_sale(HOST_WARD, 2025, price=540, area=3, **FAR_AND_OLDER),
        make_sale("北区", 2024, price=120, area=2),
        make_sale("西区", None, area=None),
    ]
    calendar = [
        ("expo", HOST_WARD, "announcement", 2025),
        ("expo", HOST_WARD, "announcement", 2027),
        ("expo", HOST_WARD, "implementation", 2029),
        ("expo", "北区", "Announcement", 2000),
        ("ir", "西区", "announcement", 2028),
        ("o'fair", "北区", "implementation", 2024),
    ]
    flag_column = "expo_implementation_flag"
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("by-hand"),
        raw_transactions=assign_sale_ids(sales),
        event_calendar=calendar,
        price_model_terms=make_model_cells(
            (200,), (50, (flag_column, 1, None), ("time_to_station", None, 11))
        ),
    )


def test_event_flags_start_in_first_year_of_phase(spark, data_dir):
    assert collect_sorted_rows(features.event_phase_years(spark, data_dir)) == [
        ("expo", HOST_WARD, 2025, None, None, 2029),
        ("ir", "西区", 2028, None, None, None),
        ("o'fair", "北区", None, None, None, 2024),
    ]
    flags = [
        row[3:] for row in collect_sorted_rows(features.event_flags(spark, data_dir))
    ]
    assert flags == [(announced, *[0] * 7) for announced in (0, 1, 1, 0, 1, 0, 0)]


def test_event_flags_support_arbitrary_event_names(spark, data_dir):
    flags_df = features.event_flags(spark, data_dir, ["o'fair"])
    assert flags_df.columns[-1] == "o'fair_implementation_flag"
    assert [row[-1] for row in collect_sorted_rows(flags_df)] == [0, 0, 0, 0, 0, 1, 0]
    long_df = events.build_flags_per_event(
        inputs.sales(spark, data_dir), read_table(spark, data_dir, "event_calendar")
    )
    assert collect_sorted_rows(
        long_df.groupBy("calendar_name").sum("announcement_flag", "implementation_flag")
    ) == [
        ("expo", 3, 0),
        ("ir", 0, 0),
        ("o'fair", 0, 1),
    ]
    assert long_df.count() == 7 * 3


def test_event_study_compares_prices_before_and_after_phase_start(spark, data_dir):
    study_rows = collect_sorted_rows(
        trends.event_price_study(spark, data_dir, window_years=2)
    )
    assert study_rows[0] == approx(
        (
            "expo",
            HOST_WARD,
            "announcement",
            2025,
            2,
            3,
            150,
            160,
            16000 / 150,
            160,
            10000 / 150,
        )
    )
    assert study_rows[1] == (
        "expo",
        HOST_WARD,
        "implementation",
        2029,
        0,
        0,
        *[None] * 5,
    )
    assert study_rows[3] == (
        "o'fair",
        "北区",
        "implementation",
        2024,
        0,
        1,
        None,
        60,
        None,
        100,
        None,
    )


def test_profiling_queries_match_expected_values(spark, data_dir):
    assert collect_sorted_rows(profiles.lookup_coverage(spark, data_dir)) == [
        ("facilities", 5, 2, 0, 2),
        ("guests", 4, 2, 1, 1),
        ("residents", 5, 1, 1, 1),
        ("stations", 3, 0, 4, 0),
    ]
    assert collect_sorted_rows(profiles.ward_area_ranking(spark, data_dir)) == [
        ("北区", 2, 1),
        (HOST_WARD, 2, 2),
        ("西区", None, 3),
    ]
    frequencies_df = profiles.category_frequencies(spark, data_dir).filter(
        "column_name IN ('layout', 'renovation')"
    )
    assert [
        row[2:] for row in collect_sorted_rows(frequencies_df) if row[0] == HOST_WARD
    ] == [
        ("１Ｋ", 3, 1),
        ("５Ｋ", 2, 2),
        (None, 2, None),
        ("改装済み", 3, 1),
    ]


def test_near_and_newer_segment_thresholds_are_inclusive(spark, data_dir):
    rising_segments = ("１Ｋ", NEAR, NEWER, RENOVATED)
    falling_segments = ("５Ｋ", FAR, OLDER, NOT_KNOWN_RENOVATED)
    medians = [
        (label, *stats)
        for label in rising_segments
        for stats in ((2023, 100, 1), (2025, 150, 2))
    ]
    medians += [
        (label, *stats)
        for label in falling_segments
        for stats in ((2023, 200, 1), (2025, 180, 1))
    ]
    columns = (
        "attribute_value",
        "transaction_year",
        "median_price_per_sqm",
        "sale_count",
    )
    other_ward_row = (NOT_KNOWN_RENOVATED, 2024, 60, 1)
    assert collect_sorted_rows(
        prices.segment_medians(spark, data_dir), *columns
    ) == sorted([*medians, other_ward_row])

    report_df = reports.segment_trend_report(spark, data_dir)
    assert collect_sorted_rows(report_df, *columns[:2], "price_per_sqm") == sorted(
        row[:3] for row in medians if row[0] != "５Ｋ"
    )
    expected_growth = [(label, 1, 2, 50, 1) for label in rising_segments] + [
        (label, 1, 1, -10, 5) for label in falling_segments
    ]
    assert sorted(
        row[2:]
        for row in collect_sorted_rows(prices.segment_growth_ranking(spark, data_dir))
    ) == sorted(expected_growth)


def test_scenario_flags_start_in_first_year_of_phase(spark, data_dir):
    assert collect_sorted_rows(forecasts.scenario_flag_counts(spark, data_dir)) == [
        ("北区", 0, 0, 0, 0, 5),
        (HOST_WARD, 1, 0, 0, 0, 15),
        (HOST_WARD, 1, 0, 0, 1, 10),
        ("西区", 0, 0, 0, 0, 5),
    ]
    assert collect_sorted_rows(forecasts.scenario_flag_pivot(spark, data_dir)) == [
        ("北区", *[0] * 20),
        (HOST_WARD, *[0] * 20),
        ("西区", 0, 0, 1, 1, 1, *[0] * 15),
    ]


def test_screening_ranks_segments_with_event_uplift_first(spark, data_dir):
    stats_by_segment = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(
            forecasts.forecast_segment_screening(spark, data_dir)
        )
    }
    assert (
        stats_by_segment[WALK, NEAR] == stats_by_segment[LAYOUT, "１Ｋ"] == (3, 125, 1)
    )
    assert stats_by_segment[AGE, OLDER] == (2, 100, 5)


def test_residual_at_threshold_is_not_flagged_as_anomaly(spark):
    quarters = (date(2015, 7, 1), date(2018, 10, 1), date(2023, 4, 1))
    residuals = {
        "大阪市": (-1.0, 0.0, 1.0),
        "北区": (1.96, 1.961, None),
        "西区": (-1.96, -1.961, 0.0),
    }
    rows = [
        (series, *point)
        for series, values in residuals.items()
        for point in zip(quarters, values)
    ]
    residuals_df = spark.createDataFrame(
        rows, "series string, quarter_start date, resid double"
    )
    flagged_rows = collect_sorted_rows(
        trend_plans.flag_residual_anomalies(residuals_df).filter("series != '大阪市'"),
        "resid",
        "band_limit",
        "spike",
    )
    assert flagged_rows == [
        (-1.961, 1.96, -1),
        (-1.96, 1.96, 0),
        (0, 1.96, 0),
        (1.96, 1.96, 0),
        (1.961, 1.96, 1),
    ]
    assert collect_sorted_rows(
        trend_plans.get_milestone_residuals(residuals_df)
        .filter("series = '北区'")
        .drop("series")
    ) == [
        (date(2015, 7, 28), "候補地発表", quarters[0], 1.96, 0),
        (date(2018, 11, 24), "開催決定", quarters[1], 1.961, 1),
        (date(2023, 4, 13), "起工式", quarters[2], None, None),
        (date(2025, 4, 13), "万博開催", date(2025, 4, 1), None, None),
    ]


def test_station_growth_vs_city_with_linear_prices(spark, tmp_path):
    quarters = enumerate(
        ((year, quarter) for year in range(2022, 2026) for quarter in (1, 2, 3, 4)),
        start=-5,
    )
    sales = [
        make_sale(
            "北区", *period, price=100 + slope * step, area=1, nearest_station=station
        )
        for step, period in quarters
        for station, slope in (("夢洲", 4), ("平", 0))
    ]
    overrides = {
        "raw_transactions": assign_sale_ids(sales),
        "geocode_replies": [make_geocode_response("夢洲", (34, 135))],
    }
    growth = collect_sorted_rows(
        trends.station_growth_vs_city(
            spark, write_edge_case_dataset(tmp_path, **overrides)
        )
    )
    assert growth == [approx(("夢洲", 16, 0, 40, 20)), approx(("平", 16, None, 0, -20))]


def test_geocode_response_must_be_single_valid_json_value(spark, tmp_path):
    valid_json = make_geocode_response("", (34, 135.5))[1]
    valid_bodies = [
        valid_json,
        f" {valid_json}\n",
        valid_json[:-1] + ', "x": 1, "x": {"y": 1, "y": 2}}',
    ]
    invalid_bodies = [
        *(valid_json + suffix for suffix in (",true", ",1", ",true]", "]", " x")),
        valid_bodies[2] + ",1",
    ]
    invalid_bodies += [
        valid_bodies[2].replace('"x"', "'x'"),
        valid_bodies[2].replace("34", '"34"'),
    ]
    responses = [
        (f"{index}駅, 大阪府", body)
        for index, body in enumerate(valid_bodies + invalid_bodies)
    ]
    sales = assign_sale_ids(
        [make_sale(nearest_station=str(index)) for index in range(len(responses))]
    )
    overrides = {
        "raw_transactions": sales,
        "geocode_replies": [make_geocode_response("夢洲", (34, 135.5)), *responses],
    }
    distances_df = features.station_distance_table(
        spark, write_edge_case_dataset(tmp_path, **overrides)
    )
    assert collect_sorted_rows(distances_df.dropna()) == [
        (str(index), 34, 135.5, 0) for index in range(len(valid_bodies))
    ]
