"""Flags for the phases of major events that a ward had reached by a given year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, struct, when

from wardlens.columns import WARD, YEAR, flag_columns
from wardlens.functions.numeric import flag
from wardlens.operators.lookups import attach
from wardlens.study import EVENTS, PHASES

FLAG_STARTS = "flag_starts"


def pivot_phase_start_years(calendar: DataFrame) -> DataFrame:
    """Pivot to one row per event and ward, with a start year column for each phase. Unknown phases are ignored."""
    valid_phases = calendar.dropna(subset=[WARD, "event_year"]).filter(
        col("event_type").isin(*PHASES)
    )
    return (
        valid_phases.groupBy("calendar_name", WARD)
        .pivot("event_type", list(PHASES))
        .agg(F.min("event_year"))
    )


def flag_starts(calendar: DataFrame, events: Sequence[str] = EVENTS) -> DataFrame:
    """Return one row per ward with a ``flag_starts`` struct holding the start year of each flag for ``events``."""
    event_col, phase_col, year_col = map(
        col, ("calendar_name", "event_type", "event_year")
    )
    start_years = (
        F.min(when((event_col == event) & (phase_col == phase), year_col)).alias(name)
        for name, (event, phase) in flag_columns(events).items()
    )
    return calendar.groupBy(WARD).agg(struct(*start_years).alias(FLAG_STARTS))


def event_flag_columns(events: Sequence[str] = EVENTS) -> dict[str, Column]:
    """Return the event flag expressions, which require the year and ``flag_starts`` columns."""
    return {
        name: _phase_started_flag(col(FLAG_STARTS)[name])
        for name in flag_columns(events)
    }


def add_event_flags(
    df: DataFrame, start_years: DataFrame, events: Sequence[str] = EVENTS
) -> DataFrame:
    """Add event flags based on each row's ward and year, overwriting any existing ones."""
    return (
        attach(df, start_years, [WARD])
        .withColumns(event_flag_columns(events))
        .drop(FLAG_STARTS)
    )


def build_flags_per_event(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per sale for every ``calendar_name`` found in the calendar, with a flag for each phase."""
    event_names = calendar.agg(collect_set("calendar_name")).scalar()
    sale_events = sales.select("id", WARD, YEAR, event_names.alias("names")).withColumn(
        "calendar_name", explode("names")
    )
    flags = (_phase_started_flag(col(phase)).alias(f"{phase}_flag") for phase in PHASES)
    with_start_years = attach(
        sale_events, pivot_phase_start_years(calendar), ["calendar_name", WARD]
    )
    return with_start_years.select("id", WARD, YEAR, "calendar_name", *flags)


def _phase_started_flag(start_year: Column) -> Column:
    """Return 1 if the row's year is the phase's ``start_year`` or later, otherwise 0."""
    return flag(col(YEAR) >= start_year)
