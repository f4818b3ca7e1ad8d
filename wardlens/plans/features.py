"""Build the base and feature tables by joining sales to ward, year and station lookups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from wardlens.columns import (
    BASE_COLUMNS,
    DISTANCE,
    FEATURE_COLUMNS,
    STATION,
    WARD,
    YEAR,
)
from wardlens.operators.lookups import (
    SkewSafeLookup,
    attach,
    broadcast_if_small,
    join_null_safe,
    require_unique_keys,
)
from wardlens.plans.events import add_event_flags, event_flag_columns, flag_starts
from wardlens.plans.prices import (
    build_upcoming_trading_lags,
    ward_year_medians,
    with_lags_of_any_year,
    with_trading_lags,
    with_unit_price,
)
from wardlens.staging import run_concurrently, materialize

# Lookup name -> join keys in the sales table.
LOOKUP_KEYS = {
    "guests": [YEAR],
    "residents": [WARD, YEAR],
    "facilities": [WARD],
    "stations": [STATION],
}


def rename_year_key(lookup: DataFrame) -> DataFrame:
    """Rename ``survey_year`` to match the year join key of the sales table."""
    return lookup.withColumnRenamed("survey_year", YEAR)


def add_statistics(rows: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Left join any of the silver ``guests``, ``residents`` and ``facilities`` lookups.

    Unmatched rows get nulls. Duplicate keys in a lookup fail the job, since the join would duplicate sales.
    """
    for name, lookup in lookups.items():
        rows = attach(rows, _validate_lookup(name, lookup), LOOKUP_KEYS[name])
    return rows


def build_base_table(
    sales: DataFrame, guests: DataFrame, residents: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Join sales to guests by year, residents by ward and year, and lodging facilities by ward."""
    return add_statistics(
        sales, guests=guests, residents=residents, facilities=facilities
    ).select(*BASE_COLUMNS)


def build_ward_year_stats(sales: DataFrame, **statistics: DataFrame) -> DataFrame:
    """Aggregate sales by ward and year into counts and a median unit price, then add lags and ``statistics``."""
    return add_statistics(
        with_trading_lags(ward_year_medians(with_unit_price(sales))), **statistics
    )


def build_distance_lookup(stations: DataFrame, sales: DataFrame) -> SkewSafeLookup:
    """Build the station-to-venue distance lookup for ``sales``. Unknown or unresolved stations yield null."""
    return SkewSafeLookup.prepare(stations.select(STATION, DISTANCE), STATION, sales)


@dataclass(frozen=True)
class Market:
    """Silver sales and the lookups needed to build their features.

    All added features except the distance are constant within a ward and year. They are precomputed in ``ward_years``,
    so sales need only two joins, and no shuffle as long as the station lookup is small enough to broadcast.
    If ``is_stored`` is set, the sales are materialized with their distance and a subset of their columns.
    """

    sales: DataFrame
    ward_years: DataFrame
    distances: SkewSafeLookup
    statistics: Mapping[str, DataFrame]
    flag_starts: DataFrame
    is_stored: bool = False

    @classmethod
    def prepare(
        cls,
        sales: DataFrame,
        guests: DataFrame,
        residents: DataFrame,
        facilities: DataFrame,
        calendar: DataFrame,
        locate_stations: Callable[[], DataFrame],
        stored_columns: Sequence[str | Column] = (),
    ) -> Market:
        """Build the ward-year and distance lookups concurrently, once for all downstream plans.

        ``locate_stations`` returns a table of station distances. Passing ``stored_columns`` is equivalent to calling
        ``stored``, except that the sales are materialized first and the ward medians are computed from the result.
        """
        statistics = {
            "guests": guests,
            "residents": residents,
            "facilities": facilities,
        }
        start_years = flag_starts(calendar)

        def build_ward_year_features(rows: DataFrame) -> DataFrame:
            return materialize(
                add_event_flags(build_ward_year_stats(rows, **statistics), start_years)
            )

        if stored_columns:
            distances = build_distance_lookup(locate_stations(), sales)
            sales = _materialize_sales(sales, distances, stored_columns)
            return cls(
                sales,
                build_ward_year_features(sales),
                distances,
                statistics,
                start_years,
                is_stored=True,
            )
        ward_years, distances = run_concurrently(
            sales.sparkSession,
            lambda: build_ward_year_features(sales),
            lambda: build_distance_lookup(locate_stations(), sales),
        )
        return cls(sales, ward_years, distances, statistics, start_years)

    def stored(self, *columns: str | Column) -> Market:
        """Return a market whose sales are materialized for reuse, with only ``columns`` and the distance.

        Cleaning and the distance join then run only once. An already materialized market is returned unchanged.
        """
        if self.is_stored:
            return self
        return replace(
            self,
            sales=_materialize_sales(self.sales, self.distances, columns),
            is_stored=True,
        )

    def with_distance(self, sales: DataFrame) -> DataFrame:
        """Add the station-to-venue distance to rows derived from this market's sales."""
        return sales if self.is_stored else self.distances.attach_to(sales)

    def joined(self) -> DataFrame:
        """Return all sales with their unit price and every column of both lookups."""
        sales = join_null_safe(
            with_unit_price(self.sales),
            broadcast_if_small(self.ward_years),
            [WARD, YEAR],
            "left",
        )
        return self.with_distance(sales)

    def features(self) -> DataFrame:
        """Return the feature table, omitting any columns pruned during materialization."""
        joined = self.joined()
        return joined.select(
            *(
                name
                for name in FEATURE_COLUMNS
                if not self.is_stored or name in joined.columns
            )
        )

    def features_of_arrivals(self, new_sales: DataFrame) -> DataFrame:
        """Build features for a batch or stream of new silver sales from a snapshot of the current lookups.

        A new sale may be the first for its ward and year. Features that depend on only one of those keys are therefore
        joined on that key alone, and lags are derived from the ward's most recent prior year with a sale.
        """
        validated = {
            name: _validate_lookup(name, lookup)
            for name, lookup in self.statistics.items()
        }
        lags = build_upcoming_trading_lags(self.ward_years)
        by_year, by_ward, by_ward_year = run_concurrently(
            new_sales.sparkSession,
            lambda: materialize(validated["guests"]),
            lambda: materialize(
                validated["facilities"]
                .join(self.flag_starts, WARD, "full")
                .join(lags, WARD, "full")
            ),
            lambda: materialize(validated["residents"]),
        )
        enriched = (
            with_unit_price(new_sales)
            .transform(attach, by_year, [YEAR])
            .transform(attach, by_ward, [WARD])
            .transform(attach, by_ward_year, [WARD, YEAR])
            .transform(with_lags_of_any_year)
        )
        return self.distances.attach_to(
            enriched.withColumns(event_flag_columns())
        ).select(*FEATURE_COLUMNS)


def _materialize_sales(
    sales: DataFrame, distances: SkewSafeLookup, columns: Sequence[str | Column]
) -> DataFrame:
    """Materialize ``columns`` and the distance, projecting before the join because it may shuffle."""
    column_names = sales.select(*columns).columns
    pruned_sales = sales.select(
        *columns, *(name for name in ("id", STATION) if name not in column_names)
    )
    return materialize(
        distances.attach_to(pruned_sales).select(*column_names, DISTANCE)
    )


def _validate_lookup(name: str, lookup: DataFrame) -> DataFrame:
    return require_unique_keys(
        rename_year_key(lookup), LOOKUP_KEYS[name], f"The {name} lookup"
    )
