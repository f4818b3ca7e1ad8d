"""Annual price forecasts for every property.

All time-varying features (the year, event flags and lags) are shared by the properties in a ward. An additive model
therefore splits into three parts: property terms, scored once; ward-year terms, scored on a table with one row per
ward; and a few interaction terms between the two. A forecast is a single broadcast join that yields one wide row per
property with all of its years, so neither indexes nor year-on-year changes require a shuffle by property.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from wardlens.columns import (
    AREA,
    LAGS,
    MEDIAN_PRICE,
    EXTERNAL_FEATURES,
    SCENARIO_COLUMNS,
    SHARED_FEATURES,
    UNIT_PRICE,
    WARD,
    YEAR,
)
from wardlens.functions.numeric import constant_array
from wardlens.model.additive import (
    AdditiveModel,
    contributions_array,
    term_name_at,
    own_slot,
    sum_contributions,
)
from wardlens.model.axes import slot_column_name
from wardlens.operators.lookups import attach
from wardlens.operators.quantiles import median_by
from wardlens.plans import scenario
from wardlens.plans.events import event_flag_columns
from wardlens.plans.features import Market
from wardlens.staging import run_concurrently, materialize
from wardlens.study import FORECAST_YEARS, Years


def prediction_column_name(year: int) -> str:
    """Return the name of the prediction column for ``year``."""
    return f"pred_{year}"


@dataclass(frozen=True)
class Forecast:
    """A wide forecast: one row per property with its ward, passthrough columns and one prediction column per year."""

    rows: DataFrame
    years: Years
    largest_ward: int

    def by_year(
        self, value_for_year: Callable[[int], Column], alias: str, *id_columns: str
    ) -> DataFrame:
        """Unpivot to one row per property and ``forecast_year``, with ``id_columns`` and the value as ``alias``."""
        values = posexplode(array(*map(value_for_year, self.years.each()))).alias(
            "step", alias
        )
        year = (col("step") + self.years.first).cast("bigint").alias("forecast_year")
        return self.rows.select(*id_columns, values).select(*id_columns, year, alias)

    def predictions(self, *id_columns: str) -> DataFrame:
        """Return the predictions in long format."""
        return self.by_year(
            lambda year: col(prediction_column_name(year)), "prediction", *id_columns
        )


class Forecaster:
    """Forecasts a market's property prices with a model. ``years`` starts at the last observed year.

    ``carried`` lists the sale columns to pass through to the output in addition to the ward. Guest and resident counts
    are held at that year's values unless ``projected`` is set, in which case their trends are extrapolated.
    """

    def __init__(
        self,
        market: Market,
        model: AdditiveModel,
        carried: Sequence[str] = (),
        years: Years = FORECAST_YEARS,
        projected: bool = False,
    ):
        self._market = market
        self._model = model
        self._carried = carried
        self._years = years
        self._terms = model.split(SHARED_FEATURES)
        self._properties, self._wards = run_concurrently(
            market.sales.sparkSession,
            lambda: materialize(self._scored_properties()),
            lambda: scenario.build_ward_baseline(
                market, years.first, projected_to=years.last if projected else None
            ),
        )
        self._largest_ward = self._wards.agg(F.max("property_count")).first()[0] or 0

    def static(self) -> Forecast:
        """Forecast with fixed lags, advancing the year and event flags.

        The model is constant outside its training range, so predictions soon plateau.
        """
        return self._forecast(self._wards, follow_history=False)

    def recursive(self) -> Forecast:
        """Forecast recursively, using each year's predicted ward medians as lags for later years."""
        return self._forecast(self._wards_before(self._years.last), follow_history=True)

    def median_history(self) -> DataFrame:
        """Return the observed ward medians that seed the recursive forecast, along with the predicted ones."""
        years = sequence(
            lit(self._years.first - len(LAGS)).cast("bigint"), lit(self._years.last)
        )
        return (
            self._wards_through(self._years.last)
            .withColumn("history_year", explode(years))
            .withColumn("is_forecast", col("history_year") > self._years.first)
            .selectExpr(
                WARD,
                "history_year",
                "is_forecast",
                f"history[history_year] AS {MEDIAN_PRICE}",
            )
        )

    def features_in(self, year: int, recursive: bool = True) -> DataFrame:
        """Return each property's full feature row for ``year``, as scored by the recursive or static forecast."""
        shared = _build_shared_features(
            self._wards_before(year, recursive=recursive),
            [year],
            follow_history=recursive,
        )
        df = attach(
            scenario.select_property_features(self._market),
            shared.select(WARD, *SHARED_FEATURES),
            [WARD],
        )
        return df.select(*SCENARIO_COLUMNS)

    def changes(self, before: int, after: int, recursive: bool = True) -> DataFrame:
        """Return each property's term contributions that differ between two recursive or static forecast years."""
        wards = self._wards_before(before, after, recursive=recursive)
        df = self._with_states(
            self._ward_states(wards, {before, after}, follow_history=recursive),
            {before, after},
        )
        varying_terms = [*self._terms.shared, *self._terms.mixed]
        earlier, later = (
            contributions_array(varying_terms, _make_slot_resolver(f"in_{year}"))
            for year in (before, after)
        )
        return (
            df.withColumn("later", later)
            .select(
                *self._carried,
                "later",
                posexplode(earlier).alias("term_no", "contribution_before"),
            )
            .select(
                *self._carried,
                term_name_at(varying_terms, "term_no"),
                "contribution_before",
                get("later", "term_no").alias("contribution_after"),
            )
            .withColumn(
                "contribution_change", expr("contribution_after - contribution_before")
            )
            .filter("contribution_change != 0")
        )

    def _scored_properties(self) -> DataFrame:
        """Sum the property-level terms, keeping only the slots needed by interaction terms."""
        properties = scenario.select_property_features(self._market)
        self._model.require_features([*properties.columns, *SHARED_FEATURES])
        columns = dict.fromkeys(
            [*self._carried, WARD, AREA, *self._terms.mixed_slots(SHARED_FEATURES)]
        )
        return self._model.with_slots(properties).select(
            *columns, sum_contributions(self._terms.own).alias("own_part")
        )

    def _wards_before(self, *years: int, recursive: bool = True) -> DataFrame:
        """Return the ward table with the history needed to compute lags for the given forecast years."""
        if not set(years) <= set(self._years.each()):
            raise ValueError(
                f"Forecast years lie between {self._years.first} and {self._years.last}"
            )
        return self._wards_through(max(years) - 1) if recursive else self._wards

    def _wards_through(self, last_year: int) -> DataFrame:
        """Extend each ward's history through ``last_year``. Predictions never overwrite the last observed median."""
        wards = self._wards
        unit_price = try_divide(self._prediction("state", fused=True), col(AREA)).alias(
            UNIT_PRICE
        )
        for year in range(self._years.first + 1, last_year + 1):
            states = self._ward_states(wards, [year], follow_history=True)
            unit_prices = attach(self._properties, states, [WARD]).select(
                WARD, unit_price
            )
            medians = median_by(
                unit_prices,
                [WARD],
                UNIT_PRICE,
                MEDIAN_PRICE,
                largest_group=self._largest_ward,
            )
            history = expr(f"map_concat(history, map({year}L, {MEDIAN_PRICE}))")
            wards = materialize(
                attach(medians, wards, [WARD])
                .withColumn("history", history)
                .select(*wards.columns)
            )
        return wards

    def _ward_states(
        self, wards: DataFrame, years: Iterable[int], follow_history: bool
    ) -> DataFrame:
        """Build a ``state`` struct per ward and year with the shared feature slots and the sum of the shared terms."""
        ward_years = _build_shared_features(wards, years, follow_history)
        slots = [
            slot_column_name(feature)
            for feature in SHARED_FEATURES
            if feature in self._model.axes
        ]
        state = struct(sum_contributions(self._terms.shared).alias("ward_part"), *slots)
        return self._model.with_slots(ward_years).select(
            WARD, YEAR, state.alias("state")
        )

    def _with_states(self, states: DataFrame, years: Iterable[int]) -> DataFrame:
        """Pivot the ward states into ``in_<year>`` columns and join them to the properties."""
        columns = (
            expr(f"first(state) FILTER (WHERE {YEAR} = {year}) AS in_{year}")
            for year in years
        )
        return attach(self._properties, states.groupBy(WARD).agg(*columns), [WARD])

    def _prediction(self, state_col: str, fused: bool = False) -> Column:
        return expr(f"own_part + {state_col}.ward_part") + sum_contributions(
            self._terms.mixed, _make_slot_resolver(state_col), fused
        )

    def _forecast(self, wards: DataFrame, follow_history: bool) -> Forecast:
        years = self._years.each()
        df = self._with_states(self._ward_states(wards, years, follow_history), years)
        predictions = (
            self._prediction(f"in_{year}").alias(prediction_column_name(year))
            for year in years
        )
        return Forecast(
            df.select(*self._carried, WARD, *predictions),
            self._years,
            self._largest_ward,
        )


def _build_shared_features(
    wards: DataFrame, years: Iterable[int], follow_history: bool
) -> DataFrame:
    """Expand each ward to one row per year, with that year's event flags and any projected covariates.

    If ``follow_history`` is set, lags are recomputed from the ward's history.
    """
    lags = (
        {name: expr(f"history[{YEAR} - {offset}]") for name, offset in LAGS.items()}
        if follow_history
        else {}
    )
    projected_features = EXTERNAL_FEATURES if "projections" in wards.columns else ()
    covariates = {
        name: expr(f"coalesce(projections[{YEAR}].{name}, {name})")
        for name in projected_features
    }
    ward_years = wards.withColumn(YEAR, explode(constant_array(years, "bigint")))
    return ward_years.withColumns(event_flag_columns() | lags | covariates)


def _make_slot_resolver(state_col: str) -> Callable[[str], str]:
    """Return a feature-to-slot resolver: shared slots are in the ``state_col`` struct, the rest are top-level."""
    return lambda feature: (
        f"{state_col}.{own_slot(feature)}"
        if feature in SHARED_FEATURES
        else own_slot(feature)
    )
