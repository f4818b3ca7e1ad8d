"""Transformations that clean the raw tables into the four silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, create_map, lit, replace, when

from wardlens.columns import (
    AREA,
    FACILITIES,
    GUESTS,
    PRICE,
    QUARTER,
    SALE_COLUMNS,
    WARD,
    YEAR,
)
from wardlens.functions.numeric import flag
from wardlens.functions.text import (
    extract_ward,
    drop_leading,
    leading_year,
    whole_number,
)
from wardlens.study import CITY, PREFECTURE

# Sentinel values the publisher uses for very large areas and pre-war building years.
OPEN_ENDED_AREA = "2,000㎡以上"
PRE_WAR = "戦前"

# Long walk times to the station are published as ranges; map each to a representative number of minutes.
WALK_RANGE_MINUTES = {"30分～60分": 45, "1H～1H30": 75, "1H30～2H": 105, "2H～": 135}
OPEN_ENDED_WALK = "2H～"

# The range separator, and the look-alike character that some encoding converters substitute for it.
TILDE = "\N{FULLWIDTH TILDE}"
WAVE_DASH = "\N{WAVE DASH}"

# Addresses, and the ward names in one year's resident files, start with the prefecture and the city.
ADDRESS_PREFIX = PREFECTURE + CITY
PREFIXED_RESIDENT_YEAR = 2025


def clean_sales(
    raw: DataFrame, *passthrough_columns: str, city: str = CITY
) -> DataFrame:
    """Return the city's sales with typed columns, followed by any raw ``passthrough_columns``.

    Censored values and ranges are flagged. Unparseable numbers become null and their rows are kept;
    ``find_unparseable_values`` lists them. An unparseable quarter defaults to Q1.
    """
    parsed_numbers = _numbers()
    quarter_digit = col("transaction_period").substr(7, 1)
    typed_columns = {
        WARD: drop_leading(col(WARD), len(city)),
        YEAR: parsed_numbers.pop("transaction_period"),
        QUARTER: when(quarter_digit.isin("2", "3", "4"), quarter_digit)
        .otherwise("1")
        .cast("bigint"),
        "area_no_max_limit_flag": flag(col(AREA) == OPEN_ENDED_AREA),
        "building_before_war_flag": flag(col("building_year") == PRE_WAR),
        "time_range_write_flag": flag(_normalize_walk_time().contains(TILDE)),
        "time_no_max_limit_flag": flag(_normalize_walk_time() == OPEN_ENDED_WALK),
        **parsed_numbers,
    }
    columns = (
        typed_columns[name].alias(name) if name in typed_columns else name
        for name in SALE_COLUMNS
    )
    return raw.filter(col(WARD).startswith(city)).select(*columns, *passthrough_columns)


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return the ``id``, ``column_name`` and ``raw_value`` of every unparseable value, without filtering by city."""
    unparseable = _unparseable_value_columns()
    failures = raw.withColumns(unparseable).unpivot(
        "id", list(unparseable), "column_name", "raw_value"
    )
    return failures.filter("raw_value IS NOT NULL")


def unparseable_count_columns() -> list[Column]:
    """Return aggregates that count the unparseable values per raw sales column, each aliased to its column name."""
    return [
        count(value).alias(name) for name, value in _unparseable_value_columns().items()
    ]


def clean_residents(raw: DataFrame) -> DataFrame:
    """Return resident counts with the address prefix stripped from ward names in the one year that includes it."""
    stripped_ward = drop_leading(col(WARD), len(ADDRESS_PREFIX))
    has_prefix = col("survey_year") == PREFIXED_RESIDENT_YEAR
    return raw.withColumn(WARD, when(has_prefix, stripped_ward).otherwise(col(WARD)))


def clean_guests(raw: DataFrame) -> DataFrame:
    """Select the foreign guest count for each year."""
    return raw.select("survey_year", GUESTS)


def count_facilities(lodgings: DataFrame) -> DataFrame:
    """Count lodging facilities by the ward in their address. Those without a ward are grouped under null."""
    ward = extract_ward(col("facility_location"), len(ADDRESS_PREFIX))
    return lodgings.groupBy(ward.alias(WARD)).agg(count("*").alias(FACILITIES))


def _normalize_walk_time() -> Column:
    return replace("time_to_station", lit(WAVE_DASH), lit(TILDE))


def _unparseable_value_columns() -> dict[str, Column]:
    """Map column names to the raw value if it fails to parse and is not a censoring sentinel, otherwise null."""
    sentinels = {AREA: OPEN_ENDED_AREA, "building_year": PRE_WAR}
    unparseable = {}
    for name, parsed in _numbers().items():
        is_censored = col(name) == sentinels[name] if name in sentinels else lit(False)
        unparseable[name] = when(parsed.isNull() & ~is_censored, col(name))
    return unparseable


def _numbers() -> dict[str, Column]:
    """Map raw column names to expressions that parse them as numbers."""
    minutes_by_range = create_map(
        *(lit(item) for entry in WALK_RANGE_MINUTES.items() for item in entry)
    )
    return {
        **{
            name: whole_number(col(name))
            for name in (PRICE, "coverage_ratio", "floor_area_ratio", AREA)
        },
        "time_to_station": coalesce(
            whole_number(col("time_to_station")),
            minutes_by_range[_normalize_walk_time()],
        ),
        **{
            name: leading_year(col(name))
            for name in ("building_year", "transaction_period")
        },
    }
