"""Future scenarios: every past sale stands for a property that might be sold again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from wardlens.columns import (
    EVENT_FLAGS,
    FACILITIES,
    FROZEN_COLUMNS,
    MEDIAN_PRICE,
    EXTERNAL_FEATURES,
    PRICE,
    QUARTER,
    SCENARIO_COLUMNS,
    UNIT_PRICE,
    WARD,
    YEAR,
)
from wardlens.functions.hashing import stable_randint
from wardlens.operators.lookups import attach
from wardlens.plans.events import add_event_flags, event_flag_columns
from wardlens.plans.features import Market
from wardlens.plans.prices import with_unit_price
from wardlens.plans.projection import project_covariates
from wardlens.staging import materialize
from wardlens.study import BASE_YEAR, SCENARIO_YEARS, Years

_SAMPLED_QUARTER = "drawn_quarter"


def frozen_covariates(ward_years: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """The guests, residents and lags of each ward that had a sale in ``year``, to be held constant from then on.

    All sales of a ward and year share these values, so they are also the medians over those sales.
    """
    snapshot = ward_years.filter(col(YEAR) == year)
    return snapshot.selectExpr(
        WARD, *(f"double({name}) AS {name}" for name in FROZEN_COLUMNS)
    )


def build_ward_baseline(
    market: Market, year: int = BASE_YEAR, projected_to: int | None = None
) -> DataFrame:
    """One materialized row per ward with all that a scenario starting from ``year`` needs to know about it.

    That is its ``property_count``, its facilities, its ``history`` (a map from year to median unit price), its
    frozen covariates and the years in which its event flags start. If a year is given for them to be
    ``projected_to``, ``projections`` maps each year up to it to the ward's outside figures.
    """
    observed = when(col(YEAR) <= year, struct(YEAR, MEDIAN_PRICE))
    wards = market.ward_years.groupBy(WARD, FACILITIES).agg(
        F.sum("sale_count").alias("property_count"),
        map_from_entries(collect_list(observed)).alias("history"),
    )
    if projected_to is not None:
        by_year = map_from_entries(
            collect_list(struct(YEAR, struct(*EXTERNAL_FEATURES)))
        ).alias("projections")
        projected = project_covariates(market.ward_years, Years(year + 1, projected_to))
        wards = attach(wards, projected.groupBy(WARD).agg(by_year), [WARD])
    frozen = frozen_covariates(market.ward_years, year)
    return materialize(
        attach(attach(wards, frozen, [WARD]), market.flag_starts, [WARD])
    )


def sampled_quarter() -> Column:
    """The quarter in which a property is sold again. A stored market may keep it in place of the much longer id."""
    return stable_randint(col("id"), "quarter", 1, 4).alias(_SAMPLED_QUARTER)


def select_property_features(market: Market) -> DataFrame:
    """What is a property's own and stays the same from year to year, including a quarter drawn from its id."""
    quarter = (
        col(_SAMPLED_QUARTER)
        if _SAMPLED_QUARTER in market.sales.columns
        else sampled_quarter()
    )
    return (
        with_unit_price(market.sales)
        .withColumn(QUARTER, quarter)
        .drop(PRICE, UNIT_PRICE, YEAR, _SAMPLED_QUARTER)
        .transform(market.with_distance)
    )


def build_scenario_table(market: Market, years: Years = SCENARIO_YEARS) -> DataFrame:
    """The feature table, without prices, of every property sold again in a quarter of ``years`` drawn from its id.

    Event flags are those of the drawn year; outside figures and lags are those of the year before ``years``.
    """
    return (
        attach(
            select_property_features(market),
            build_ward_baseline(market, years.first - 1),
            [WARD],
        )
        .withColumn(YEAR, stable_randint(col("id"), "year", *years))
        .withColumns(event_flag_columns())
        .select(*SCENARIO_COLUMNS)
    )


def count_flag_combinations(
    sales: DataFrame, starts: DataFrame, event: str, years: Years = SCENARIO_YEARS
) -> DataFrame:
    """With every property dated to each of ``years``: the ``property_years`` per ward and combination of flags."""
    ward_years = _build_flagged_ward_years(sales, starts, years)
    return ward_years.groupBy(WARD, *_get_flag_names(event)).agg(
        F.sum("count").alias("property_years")
    )


def pivot_flags(
    sales: DataFrame, starts: DataFrame, event: str, years: Years = SCENARIO_YEARS
) -> DataFrame:
    """Per ward, one column per flag and year. A ward's properties all share the value, so it is their median."""
    columns = (
        expr(
            f"double(max({name}) FILTER (WHERE {YEAR} = {year})) AS {name.removesuffix('_flag')}_{year}"
        )
        for name in _get_flag_names(event)
        for year in years.each()
    )
    return _build_flagged_ward_years(sales, starts, years).groupBy(WARD).agg(*columns)


def _get_flag_names(event: str) -> list[str]:
    return [name for name, (owner, _) in EVENT_FLAGS.items() if owner == event]


def _build_flagged_ward_years(
    sales: DataFrame, starts: DataFrame, years: Years
) -> DataFrame:
    """Flags depend on ward and year alone, so properties are counted first and only the counts are re-dated."""
    wards = sales.groupBy(WARD).count()
    return add_event_flags(
        wards.withColumn(YEAR, explode(sequence(*map(lit, years)))), starts
    )
