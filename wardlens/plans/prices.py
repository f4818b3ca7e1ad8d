"""Prices per square metre, their medians over time, and quarterly panels of those medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardlens.columns import (
    AREA,
    LAGS,
    MEDIAN_PRICE,
    PERIOD,
    PRICE,
    QUARTER,
    SERIES,
    STATION,
    UNIT_PRICE,
    WARD,
    YEAR,
)
from wardlens.functions.quarters import quarter_label, quarter_start
from wardlens.operators.lookups import attach
from wardlens.operators.panels import (
    densify,
    interpolate_linear,
    lag_by_calendar,
    lag_by_position,
    observed_quarters,
)
from wardlens.operators.quantiles import median_by
from wardlens.staging import materialize
from wardlens.study import CITY

# Top-coded areas are imputed with this limit, above which the publisher does not report exact values.
AREA_LIMIT_SQM = 2000


def with_unit_price(sales: DataFrame) -> DataFrame:
    """Impute top-coded areas and add the price per square metre (null if either input is null or the area is zero)."""
    area = when(col("area_no_max_limit_flag") == 1, AREA_LIMIT_SQM).otherwise(col(AREA))
    return sales.withColumns({AREA: area, UNIT_PRICE: try_divide(col(PRICE), area)})


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Drop sales with a null year and add the quarter start date."""
    return sales.filter(isnotnull(YEAR)).withColumn(
        PERIOD, quarter_start(col(YEAR), col(QUARTER))
    )


def compute_median_prices(
    priced_sales: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    sparse_key: str | None = None,
) -> DataFrame:
    """Compute ``sale_count``, ``priced_count`` (sales with a unit price) and the exact median unit price per group."""
    medians = median_by(
        priced_sales,
        keys,
        UNIT_PRICE,
        MEDIAN_PRICE,
        weight=weight,
        many_groups=STATION in keys,
        sparse_key=sparse_key,
    )
    return medians.withColumnsRenamed(
        {"row_count": "sale_count", "value_count": "priced_count"}
    )


def ward_year_medians(priced_sales: DataFrame) -> DataFrame:
    """Compute the median unit price per ward and year. Sales with a null year form their own group in each ward."""
    return compute_median_prices(priced_sales, [WARD, YEAR])


def with_trading_lags(yearly_medians: DataFrame) -> DataFrame:
    """Add lagged ward medians, most recent first, skipping years with no sales."""
    return lag_by_position(
        yearly_medians, [WARD, isnull(YEAR)], YEAR, MEDIAN_PRICE, LAGS
    )


def build_upcoming_trading_lags(lagged_medians: DataFrame) -> DataFrame:
    """Collect ``upcoming_lags`` per ward: each year with a sale, latest first, with the lags that apply after it."""
    shifted_lags = (
        col(source_col).alias(lag)
        for lag, source_col in zip(LAGS, (MEDIAN_PRICE, *LAGS))
    )
    latest_first = sort_array(collect_list(struct(YEAR, *shifted_lags)), asc=False)
    return (
        lagged_medians.filter(isnotnull(YEAR))
        .groupBy(WARD)
        .agg(latest_first.alias("upcoming_lags"))
    )


def with_lags_of_any_year(rows: DataFrame) -> DataFrame:
    """Derive lags from each row's ``upcoming_lags``, matching ``with_trading_lags`` even for years beyond the data."""
    latest = get(F.filter("upcoming_lags", lambda entry: entry[YEAR] < col(YEAR)), 0)
    return rows.withColumn("upcoming_lags", latest).withColumns(
        {lag: col("upcoming_lags")[lag] for lag in LAGS}
    )


def with_calendar_lags(yearly_medians: DataFrame) -> DataFrame:
    """Drop null years and add ward medians lagged by calendar year. A lag is null if its year has no median."""
    return lag_by_calendar(
        yearly_medians.filter(isnotnull(YEAR)), [WARD], YEAR, MEDIAN_PRICE, LAGS
    )


def add_lags(sales: DataFrame, lagged_medians: DataFrame) -> DataFrame:
    """Join lags to sales by ward and year, excluding the same-year median to avoid target leakage."""
    return attach(sales, lagged_medians.select(WARD, YEAR, *LAGS), [WARD, YEAR])


def compute_city_quarter_medians(priced_sales: DataFrame) -> DataFrame:
    """Compute the citywide median unit price per quarter."""
    return filter_dated_sales(
        compute_median_prices(priced_sales, [YEAR, QUARTER])
    ).select(
        YEAR,
        QUARTER,
        PERIOD,
        quarter_label(col(YEAR), col(QUARTER)).alias("quarter_label"),
        "priced_count",
        MEDIAN_PRICE,
    )


def compute_quarterly_medians(
    priced_sales: DataFrame, key: str, sparse: bool = False
) -> DataFrame:
    """Compute and materialize medians per ``key`` and quarter, for quarters with sales.

    Set ``sparse`` when most values of ``key`` have few sales. The result is then partitioned by ``key`` and is
    not materialized, since that would lose the partitioning.
    """
    medians = compute_median_prices(
        priced_sales, [key, YEAR, QUARTER], sparse_key=key if sparse else None
    )
    quarterly_medians = filter_dated_sales(medians).select(
        key, PERIOD, "sale_count", MEDIAN_PRICE
    )
    return quarterly_medians if sparse else materialize(quarterly_medians)


def build_interpolated_panel(
    medians: DataFrame, key: str, grid_source: DataFrame | None = None
) -> DataFrame:
    """Densify the output of ``compute_quarterly_medians`` and add a linearly interpolated ``filled_price``.

    The quarter grid combines the years and quarter numbers in ``grid_source``, which defaults to ``medians``.
    """
    grid = observed_quarters(medians if grid_source is None else grid_source, PERIOD)
    panel = densify(medians, [key], PERIOD, grid).fillna({"sale_count": 0})
    return interpolate_linear(panel, [key], PERIOD, MEDIAN_PRICE, "filled_price")


def compute_approx_quarter_medians(
    priced_sales: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Approximate quarterly ward and city medians in one pass, with relative rank error at most ``1 / accuracy``."""
    estimates = priced_sales.groupingSets(
        [[WARD, YEAR, QUARTER], [YEAR, QUARTER]], WARD, YEAR, QUARTER
    ).agg(
        count(UNIT_PRICE).alias("priced_count"),
        percentile_approx(UNIT_PRICE, 0.5, accuracy).alias("approx_median"),
    )
    series = coalesce(WARD, lit(CITY)).alias(SERIES)
    return filter_dated_sales(estimates.filter("priced_count > 0")).select(
        series, PERIOD, "priced_count", "approx_median"
    )
