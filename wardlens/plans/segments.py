"""Price analysis by property segment: layout, walking time to the station, age, renovation and structure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from wardlens.columns import MEDIAN_PRICE, UNIT_PRICE, WARD, YEAR
from wardlens.functions.numeric import percent_change
from wardlens.operators.ranking import rank_descending
from wardlens.plans.prices import compute_median_prices
from wardlens.study import HOST_WARD, RUN_UP_YEARS, Years

SEGMENT_KEYS = ("attribute_type", "attribute_value")
SEGMENT_SOURCE_COLUMNS = (
    "layout",
    "time_to_station",
    "building_year",
    "renovation",
    "structure",
)

# Dashboard labels for the attributes and for the two categories of each derived attribute.
LAYOUT = "間取り"
WALK = "駅距離"
AGE = "築年数"
RENOVATION = "リノベ有無"
STRUCTURE = "構造"
NEAR = "駅徒歩10分以内（駅チカ）"
FAR = "駅徒歩11分以上（駅トオ）"
NEWER, OLDER = "築浅", "築古"
RENOVATED = "リノベ済み"
NOT_KNOWN_RENOVATED = "未リノベ・不明"

# Category thresholds, and the layouts that are common enough to chart.
MAX_NEAR_WALK_MINUTES = 10
NEWER_BUILDING_MIN_YEAR = 2000
RENOVATION_DONE = "改装済み"
MAIN_LAYOUTS = ("１Ｋ", "２ＬＤＫ", "３ＬＤＫ", "４ＬＤＫ")


def segment_labels() -> dict[str, Column]:
    """Map each attribute to its label expression. Nulls stay null, but a null renovation counts as not renovated."""
    is_near = col("time_to_station") <= MAX_NEAR_WALK_MINUTES
    is_newer = col("building_year") >= NEWER_BUILDING_MIN_YEAR
    return {
        LAYOUT: col("layout"),
        WALK: when(is_near, NEAR).when(~is_near, FAR),
        AGE: when(is_newer, NEWER).when(~is_newer, OLDER),
        RENOVATION: when(col("renovation") == RENOVATION_DONE, RENOVATED).otherwise(
            NOT_KNOWN_RENOVATED
        ),
        STRUCTURE: col("structure"),
    }


def explode_segments(
    sales: DataFrame, *keep_cols: str, labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpivot to one row per sale and segment, retaining ``keep_cols``, so one aggregation covers all segments."""
    labels = labels or segment_labels()
    labeled = sales.select(
        *keep_cols, *(label.alias(attribute) for attribute, label in labels.items())
    )
    return labeled.unpivot(list(keep_cols), list(labels), *SEGMENT_KEYS).filter(
        "attribute_value IS NOT NULL"
    )


def compute_segment_medians(
    priced_sales: DataFrame, labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the sale count and median unit price per ward, segment and year."""
    segmented = explode_segments(
        priced_sales.filter(isnotnull(YEAR)), WARD, YEAR, UNIT_PRICE, labels=labels
    )
    return compute_median_prices(segmented, [WARD, *SEGMENT_KEYS, YEAR]).drop(
        "priced_count"
    )


def compute_segment_trend(priced_sales: DataFrame, ward: str = HOST_WARD) -> DataFrame:
    """Compute one ward's yearly segment medians for the dashboard, excluding structure and uncommon layouts."""
    labels = segment_labels()
    labels[LAYOUT] = when(labels[LAYOUT].isin(*MAIN_LAYOUTS), labels[LAYOUT])
    del labels[STRUCTURE]
    medians = compute_segment_medians(priced_sales.filter(col(WARD) == ward), labels)
    return medians.select(
        "attribute_value", YEAR, col(MEDIAN_PRICE).alias(UNIT_PRICE), "attribute_type"
    )


def compute_segment_growth(
    priced_sales: DataFrame, years: Years = RUN_UP_YEARS
) -> DataFrame:
    """Compute each segment's median price growth from the first to the last of ``years``, ranked within its ward."""

    def value_for_year(year: int, column: str) -> Column:
        return F.max(when(col(YEAR) == year, col(column)))

    return (
        compute_segment_medians(priced_sales.filter(col(YEAR).isin(*years)))
        .groupBy(WARD, *SEGMENT_KEYS)
        .agg(
            value_for_year(years.first, "sale_count").alias("start_count"),
            value_for_year(years.last, "sale_count").alias("end_count"),
            percent_change(
                value_for_year(years.first, MEDIAN_PRICE),
                value_for_year(years.last, MEDIAN_PRICE),
            ).alias("growth_pct"),
        )
        .filter("growth_pct IS NOT NULL")
        .withColumn("growth_rank", rank_descending("growth_pct", within=[WARD]))
    )
