"""Counterfactual prices for each event ward, estimated with a synthetic control of wards that had no event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, year

from wardlens.columns import PERIOD, WARD
from wardlens.operators import synthetic_control
from wardlens.plans.events import pivot_phase_start_years
from wardlens.plans.prices import build_interpolated_panel, compute_quarterly_medians
from wardlens.staging import materialize
from wardlens.study import PHASES

# A case is one phase of one event in one ward.
CASE_KEYS = ["calendar_name", WARD, "event_type"]

MIN_PRE_PERIOD_QUARTERS = 8
MIN_DONORS = 2


def estimate_event_counterfactuals(
    priced_sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the ``observed_index`` and ``synthetic_index`` per case and quarter, with the case's ``placebo_rank``.

    Both indexes average 100 before the phase's ``first_year``. A rank of 1 means none of the ``donor_count`` untreated
    wards diverged more from its own synthetic control, which happens by chance once in ``donor_count`` + 1 cases.
    """
    return synthetic_control.estimate_counterfactuals(
        build_case_panels(priced_sales, calendar), CASE_KEYS
    ).selectExpr(
        *CASE_KEYS,
        f"period AS {PERIOD}",
        "first_year",
        "donor_count",
        "value AS observed_index",
        "synthetic AS synthetic_index",
        "placebo_rank",
    )


def compute_event_donor_weights(
    priced_sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each ``donor`` ward and its ``weight`` per case, to assess whether the synthetic control is credible."""
    weights = synthetic_control.fit_donor_weights(
        build_case_panels(priced_sales, calendar), CASE_KEYS
    )
    return weights.filter(col("unit") == col(WARD)).drop("unit")


def build_case_panels(priced_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Materialize panels for cases with enough pre-treatment quarters, a post-treatment quarter and enough donors.

    A case covers the quarters in which its ward's gap-filled price is positive. Its donors are the wards that have no
    phase of any event and have positive prices in all of those quarters.
    """
    interpolated = build_interpolated_panel(
        compute_quarterly_medians(priced_sales, WARD), WARD
    ).filter("filled_price > 0")
    prices = materialize(
        interpolated.select(WARD, PERIOD, "filled_price").toDF(
            "unit", "period", "value"
        )
    )
    treated_wards = pivot_phase_start_years(calendar)
    phases = treated_wards.unpivot(
        CASE_KEYS[:2], list(PHASES), "event_type", "first_year"
    ).dropna(subset="first_year")
    case_window = Window.partitionBy(*CASE_KEYS)
    unit_window = Window.partitionBy(*CASE_KEYS, "unit")

    treated_prices = (
        phases.join(prices, col(WARD) == col("unit"))
        .withColumn("before", year("period") < col("first_year"))
        .withColumns(
            {
                "quarters": count("*").over(case_window),
                "earlier": count_if("before").over(case_window),
            }
        )
        .filter(f"earlier >= {MIN_PRE_PERIOD_QUARTERS} AND earlier < quarters")
    )
    untreated_prices = prices.join(
        treated_wards.select(col(WARD).alias("unit")), "unit", "left_anti"
    )
    panel = (
        treated_prices.unionByName(
            treated_prices.drop("unit", "value").join(untreated_prices, "period")
        )
        .withColumn("complete", count("*").over(unit_window) == col("quarters"))
        .filter("complete")
        .withColumn("treated", col("unit") == col(WARD))
        .withColumn(
            "donor_count",
            count_if(~col("treated")).over(Window.partitionBy(*CASE_KEYS, "period")),
        )
        .filter(col("donor_count") >= MIN_DONORS)
    )
    return materialize(
        synthetic_control.rebase_to_pre_period(
            panel.drop("quarters", "earlier", "complete"), CASE_KEYS
        )
    )
