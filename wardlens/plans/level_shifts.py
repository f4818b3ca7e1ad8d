"""Detect level shifts in ward and station prices relative to the city, and flag those preceded by an announcement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from wardlens.columns import MEDIAN_PRICE, PERIOD, QUARTER, STATION, WARD, YEAR
from wardlens.operators.change_points import segment_by_change_points
from wardlens.operators.lookups import attach
from wardlens.plans.prices import (
    filter_dated_sales,
    compute_median_prices,
    compute_quarterly_medians,
)
from wardlens.staging import run_concurrently

AREA_KEY = [WARD, "area_type", "area_name"]

MIN_SEGMENT_QUARTERS = 4
LOOK_BACK_YEARS = 3


def detect_level_shifts(
    priced_sales: DataFrame, calendar: DataFrame, look_back_years: int = LOOK_BACK_YEARS
) -> DataFrame:
    """Return one row per area and segment of quarters, with its ``relative_level`` (city = 100) and ``previous_level``.

    ``announced`` indicates whether an event was announced for the ward in the year of the shift or the preceding
    ``look_back_years``. An area's first segment has no shift, so its ``announced`` and ``previous_level`` are null.
    """
    segments = segment_by_change_points(
        compute_relative_prices(priced_sales),
        AREA_KEY,
        PERIOD,
        "log_ratio",
        MIN_SEGMENT_QUARTERS,
    )
    announcements = (
        calendar.filter("event_type = 'announcement'")
        .groupBy(WARD)
        .agg(collect_set("event_year").alias("years"))
    )
    shift_year = F.year("first_period")
    announced = exists(
        "years", lambda year: year.between(shift_year - look_back_years, shift_year)
    ).eqNullSafe(True)
    return attach(segments, announcements, [WARD]).select(
        *AREA_KEY,
        col("first_period").alias("first_quarter"),
        col("last_period").alias("last_quarter"),
        col("value_count").alias("quarter_count"),
        (100 * exp("mean")).alias("relative_level"),
        (100 * exp("previous_mean")).alias("previous_level"),
        when(isnotnull("previous_mean"), announced).alias("announced"),
    )


def compute_relative_prices(priced_sales: DataFrame) -> DataFrame:
    """Compute the quarterly ``log_ratio`` of local to citywide median unit price for each ward and ward-station pair.

    Quarters where either median is not positive are excluded.
    """
    ward_and_city, stations = run_concurrently(
        priced_sales.sparkSession,
        lambda: compute_quarterly_medians(
            priced_sales.withColumn(WARD, explode(array(WARD, lit(None)))), WARD
        ),
        lambda: filter_dated_sales(
            compute_median_prices(
                priced_sales.dropna(subset=STATION), [WARD, STATION, YEAR, QUARTER]
            )
        ),
    )
    city = ward_and_city.filter(isnull(WARD)).select(
        PERIOD, col(MEDIAN_PRICE).alias("city_median")
    )
    wards, stations = (
        medians.select(WARD, lit(area_type), name_col, PERIOD, MEDIAN_PRICE).toDF(
            *AREA_KEY, PERIOD, "median"
        )
        for medians, area_type, name_col in (
            (ward_and_city.dropna(subset=WARD), "ward", WARD),
            (stations, "station", STATION),
        )
    )
    joined = attach(wards.union(stations), city, [PERIOD]).filter(
        "median > 0 AND city_median > 0"
    )
    return joined.selectExpr(*AREA_KEY, PERIOD, "ln(median / city_median) AS log_ratio")
