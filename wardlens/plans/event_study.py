"""Ward price changes around each event phase, compared with citywide changes over the same years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    try_add,
    try_subtract,
)

from wardlens.columns import MEDIAN_PRICE, UNIT_PRICE, WARD, YEAR
from wardlens.functions.numeric import rebase_to_100
from wardlens.operators.lookups import attach, broadcast_if_small, join_null_safe
from wardlens.plans.events import pivot_phase_start_years
from wardlens.plans.prices import compute_median_prices
from wardlens.staging import materialize
from wardlens.study import PHASES

WINDOW_YEARS = 3


def compute_price_changes(
    priced_sales: DataFrame, calendar: DataFrame, window_years: int = WINDOW_YEARS
) -> DataFrame:
    """Compute the price change for every event, ward and phase in the calendar, regardless of event name.

    Compares the ``window_years`` before the phase's ``first_year`` with an equal window starting that year. Returns the
    ward's counts and exact median unit prices, ``ward_index`` (the later median indexed to the earlier), the equivalent
    ``city_index`` and ``relative_index`` (ward indexed to city). Windows shared by several phases are computed once.
    """
    if window_years < 1:
        raise ValueError("A window has at least one year")
    phases = pivot_phase_start_years(calendar).unpivot(
        ["calendar_name", WARD], list(PHASES), "event_type", "first_year"
    )
    window_starts = {
        "before": try_subtract("first_year", lit(window_years)),
        "after": col("first_year"),
    }
    result = materialize(phases.filter(isnotnull("first_year")))
    windows = result.select(
        WARD, explode(array(*window_starts.values())).alias("start")
    )
    medians = materialize(_compute_window_medians(priced_sales, windows, window_years))

    for side, start in window_starts.items():
        ward_medians = medians.drop("sale_count").toDF(
            WARD, "start", f"{side}_count", f"{side}_median"
        )
        city_medians = medians.filter(isnull(WARD)).selectExpr(
            "start", f"{MEDIAN_PRICE} AS city_{side}"
        )
        result = attach(
            attach(result.withColumn("start", start), ward_medians, [WARD, "start"]),
            city_medians,
            ["start"],
        )
    ward_index = rebase_to_100(col("after_median"), col("before_median"))
    city_index = rebase_to_100(col("city_after"), col("city_before"))
    return result.fillna({"before_count": 0, "after_count": 0}).select(
        *phases.columns,
        *(
            f"{side}_{measure}"
            for measure in ("count", "median")
            for side in window_starts
        ),
        ward_index.alias("ward_index"),
        city_index.alias("city_index"),
        rebase_to_100(ward_index, city_index).alias("relative_index"),
    )


def _compute_window_medians(
    priced_sales: DataFrame, windows: DataFrame, window_years: int
) -> DataFrame:
    """Compute median prices over ``window_years`` from each ``start``, per ward and citywide (as a null ward)."""

    def add_citywide_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(WARD, explode(array(WARD, lit(None))))

    offsets = explode(sequence(lit(0), lit(window_years - 1)))
    window_lookup = add_citywide_rows(windows).distinct().withColumn("offset", offsets)
    window_lookup = window_lookup.select(
        WARD, "start", try_add("start", "offset").alias(YEAR)
    )
    sales = add_citywide_rows(priced_sales.select(WARD, YEAR, UNIT_PRICE).dropna())
    return compute_median_prices(
        join_null_safe(sales, broadcast_if_small(window_lookup), [WARD, YEAR], "inner"),
        [WARD, "start"],
    )
