"""Price trend decomposition, growth and anomaly detection for wards, stations and the city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    trunc,
    when,
)

from wardlens.columns import (
    DISTANCE,
    MEDIAN_PRICE,
    PERIOD,
    QUARTER,
    SERIES,
    STATION,
    UNIT_PRICE,
    WARD,
    YEAR,
)
from wardlens.operators import series
from wardlens.operators.decomposition import decompose
from wardlens.operators.lookups import attach
from wardlens.operators.profiling import correlation_by, rank_correlation_by
from wardlens.plans.features import build_distance_lookup
from wardlens.plans.prices import (
    filter_dated_sales,
    build_interpolated_panel,
    compute_quarterly_medians,
)
from wardlens.staging import kept_partitioned, materialize
from wardlens.study import (
    CITY,
    EVENT_QUARTERS,
    GROUNDBREAKING_QUARTER,
    HOST_WARD,
    MILESTONES,
    CONTROL_WARD,
)

# Z-score for a two-sided 95% interval of a normal distribution.
BAND_SIGMAS = 1.96


def decompose_ward_prices(
    priced_sales: DataFrame, wards: Sequence[str] | None = None
) -> DataFrame:
    """Return trend, seasonal and residual components by ``series`` for the city and ``wards`` (all by default)."""
    ward = col(WARD) if wards is None else when(col(WARD).isin(*wards), col(WARD))
    medians = _compute_medians_with_city(priced_sales, ward)
    return _decompose_with_city(medians, calendar_cells=medians).fillna({SERIES: CITY})


def decompose_station_prices(priced_sales: DataFrame) -> DataFrame:
    """Decompose each station's interpolated price series into trend, seasonal and residual components."""
    panel = build_interpolated_panel(
        compute_quarterly_medians(priced_sales.filter(isnotnull(STATION)), STATION),
        STATION,
    )
    return decompose(panel, [STATION], PERIOD, "filled_price")


def compare_trends(
    priced_sales: DataFrame, wards: Sequence[str] = (HOST_WARD, CONTROL_WARD)
) -> DataFrame:
    """Return the trend prices of ``wards`` and of the city."""
    return decompose_ward_prices(priced_sales, wards).select(
        PERIOD, col("trend").alias(UNIT_PRICE), SERIES
    )


def compute_trend_growth(components: DataFrame) -> DataFrame:
    """Compute each series' trend growth from the groundbreaking quarter to each event quarter."""
    end_quarters = {
        f"growth_{name}_pct": quarter for name, quarter in EVENT_QUARTERS.items()
    }
    growth = series.compute_growth(
        components, [SERIES], PERIOD, "trend", GROUNDBREAKING_QUARTER, end_quarters
    )
    return growth.withColumnRenamed("base", "base_trend")


def find_trend_peaks(components: DataFrame) -> DataFrame:
    """Find each series' peak trend price and quarter, along with the overall peak across all series."""
    peaks = materialize(
        series.find_peaks(components, [SERIES], PERIOD, "trend").toDF(
            SERIES, "peak_trend", "peak_quarter"
        )
    )
    return peaks.withColumn("overall_peak", peaks.agg(F.max("peak_trend")).scalar())


def flag_residual_anomalies(
    components: DataFrame, sigmas: float = BAND_SIGMAS
) -> DataFrame:
    """Flag each residual as above (1), within (0) or below (-1) a band around zero.

    All series share a band based on the standard deviation of the city's residuals, so a ward is compared against
    market-wide volatility rather than its own.
    """
    residuals = materialize(components.select(SERIES, PERIOD, "resid").dropna())
    city_stddev = (
        residuals.filter(col(SERIES) == CITY).agg(stddev_samp("resid")).scalar()
    )
    spike = expr("bigint(resid > band_limit) - bigint(resid < -band_limit)")
    return residuals.withColumn("band_limit", city_stddev * sigmas).withColumn(
        "spike", spike
    )


def create_milestone_table(spark: SparkSession) -> DataFrame:
    """Create a table of Expo milestones for annotating dashboard charts."""
    return spark.range(0, 1, numPartitions=1).select(inline(_milestones_array()))


def get_milestone_residuals(components: DataFrame) -> DataFrame:
    """Return each series' residual and spike flag for each milestone quarter, or nulls where there is no residual."""
    components = materialize(components.select(SERIES, PERIOD, "resid"))
    series_milestones = (
        components.select(SERIES).distinct().select(SERIES, inline(_milestones_array()))
    )
    return (
        series_milestones.withColumn(PERIOD, trunc("milestone_date", "quarter"))
        .join(flag_residual_anomalies(components), [SERIES, PERIOD], "left")
        .select(SERIES, "milestone_date", "label", PERIOD, "resid", "spike")
    )


def compare_station_growth_to_city(
    priced_sales: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each station's trend growth to the last event quarter, excess over city growth, and venue distance."""
    sales = materialize(priced_sales.select(STATION, YEAR, QUARTER, UNIT_PRICE))
    end_quarters = {"growth_pct": max(EVENT_QUARTERS.values())}
    with kept_partitioned(
        _compute_medians_with_city(sales, col(STATION), sparse=True)
    ) as medians:
        components = _decompose_with_city(
            medians, calendar_cells=medians.filter(isnotnull(SERIES))
        )
        growth = materialize(
            series.compute_growth(
                components,
                [SERIES],
                PERIOD,
                "trend",
                GROUNDBREAKING_QUARTER,
                end_quarters,
            )
        )
        sale_counts = materialize(
            medians.groupBy(SERIES).agg(F.sum("sale_count").alias("sale_count"))
        )
    city_growth = growth.filter(isnull(SERIES)).select("growth_pct").scalar()
    return (
        growth.filter("growth_pct IS NOT NULL")
        .join(sale_counts, SERIES)
        .withColumnRenamed(SERIES, STATION)
        .transform(attach, stations.select(STATION, DISTANCE), [STATION])
        .select(STATION, "sale_count", DISTANCE, "growth_pct")
        .withColumn("excess_points", col("growth_pct") - city_growth)
    )


def compute_distance_price_correlation(
    priced_sales: DataFrame, stations: DataFrame, by_rank: bool = False
) -> DataFrame:
    """Correlate unit price with distance to the venue per quarter, using rank correlation if ``by_rank`` is set."""
    with_distance = build_distance_lookup(stations, priced_sales).attach_to(
        filter_dated_sales(priced_sales)
    )
    return (rank_correlation_by if by_rank else correlation_by)(
        with_distance, [PERIOD], DISTANCE, UNIT_PRICE
    )


def _compute_medians_with_city(
    priced_sales: DataFrame, location: Column, sparse: bool = False
) -> DataFrame:
    """Compute quarterly medians per non-null ``location`` and citywide (null ``series``) in a single pass."""
    series_keys = when(location.isNull(), array(location)).otherwise(
        array(location, lit(None))
    )
    return compute_quarterly_medians(
        priced_sales.withColumn(SERIES, explode(series_keys)), SERIES, sparse
    )


def _decompose_with_city(cells: DataFrame, calendar_cells: DataFrame) -> DataFrame:
    """Decompose the output of ``_compute_medians_with_city``.

    Location series are interpolated over the quarters in ``calendar_cells``; the city series is used as is.
    Interpolation leaves the data partitioned by location, so the union comes after decomposition to avoid another
    shuffle. The city series has only one row per quarter, so it is decomposed in a single task.
    """
    city = cells.filter(isnull(SERIES))
    locations = cells.filter(isnotnull(SERIES))
    location_components = decompose(
        build_interpolated_panel(locations, SERIES, calendar_cells),
        [SERIES],
        PERIOD,
        "filled_price",
    )
    return location_components.union(
        decompose(city.repartition(1), [SERIES], PERIOD, MEDIAN_PRICE)
    )


def _milestones_array() -> Column:
    entries = (
        struct(lit(day).alias("milestone_date"), lit(label).alias("label"))
        for day, label in MILESTONES
    )
    return array(*entries)
