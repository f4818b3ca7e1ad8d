"""Column names shared by several plans, and the column order of the wide tables."""

from collections.abc import Sequence

from wardlens.study import EVENTS, PHASES

WARD = "municipality"
STATION = "nearest_station"
YEAR = "transaction_year"
QUARTER = "transaction_quarter"
PERIOD = "quarter_start"
SERIES = "series"
PRICE = "transaction_price"
AREA = "area_sqm"
UNIT_PRICE = "price_per_sqm"
MEDIAN_PRICE = "median_price_per_sqm"
DISTANCE = "distance_to_yumeshima_km"
GUESTS = "actual_foreign_guests"
FACILITIES = "facility_count"

RESIDENT_COUNTS = (
    "foreign_male_counts",
    "foreign_female_counts",
    "total_counts",
    "include_foreign_household_counts",
)

# Lag column name -> offset in years.
LAGS = {f"median_price_{years}year_ago": years for years in range(1, 6)}


def flag_columns(events: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each flag column name to its (event, phase) pair."""
    return {
        f"{event}_{phase}_flag": (event, phase) for event in events for phase in PHASES
    }


EVENT_FLAGS = flag_columns(EVENTS)

SALE_TEXT_COLUMNS = (
    "id",
    "property_type",
    "price_info_class",
    "municipality_code",
    WARD,
    STATION,
    "layout",
    "structure",
    "current_use",
    "future_use",
    "city_planning",
    "renovation",
    "transaction_notes",
)
SALE_COLUMNS = (
    *SALE_TEXT_COLUMNS,
    PRICE,
    "coverage_ratio",
    "floor_area_ratio",
    AREA,
    "area_no_max_limit_flag",
    "building_year",
    "building_before_war_flag",
    "time_range_write_flag",
    "time_no_max_limit_flag",
    "time_to_station",
    YEAR,
    QUARTER,
)
SALE_SCHEMA = ", ".join(
    f"{name} {'string' if name in SALE_TEXT_COLUMNS else 'bigint'}"
    for name in SALE_COLUMNS
)
BASE_COLUMNS = (*SALE_COLUMNS, GUESTS, *RESIDENT_COUNTS, FACILITIES)
FEATURE_COLUMNS = (*BASE_COLUMNS, UNIT_PRICE, *LAGS, *EVENT_FLAGS, DISTANCE)
SCENARIO_COLUMNS = tuple(
    name for name in FEATURE_COLUMNS if name not in (PRICE, UNIT_PRICE)
)

EXTERNAL_FEATURES = (GUESTS, *RESIDENT_COUNTS)

# Columns held constant at their last observed value in a scenario.
FROZEN_COLUMNS = (*EXTERNAL_FEATURES, *LAGS)

# Features shared by all sales in the same ward and year.
SHARED_FEATURES = (YEAR, FACILITIES, *FROZEN_COLUMNS, *EVENT_FLAGS)
