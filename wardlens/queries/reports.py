"""Queries that write the dashboard files and return their contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.columns import PERIOD, SERIES, UNIT_PRICE, WARD, YEAR
from wardlens.functions.quarters import quarter_start
from wardlens.jobs import publishing
from wardlens.operators.merging import union_with_label
from wardlens.queries import inputs
from wardlens.sources.dataset import read_table
from wardlens.staging import create_scratch_dir
from wardlens.study import TRAINING_YEARS, Years


def trend_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price trends of the host ward, the ward not selected to host, and the city."""
    return publishing.publish_trends(
        inputs.sales(spark, data_dir), create_scratch_dir(spark, "output")
    )


def segment_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the host ward's yearly median unit price by layout, walk time, building age and renovation."""
    return publishing.publish_segments(
        inputs.sales(spark, data_dir), create_scratch_dir(spark, "output")
    )


def forecast_index_report(
    spark: SparkSession, data_dir: str, training_years: Years = TRAINING_YEARS
) -> DataFrame:
    """Publish each ward's forecast price index, using a model trained on ``training_years``."""
    return publishing.publish_forecast(
        inputs.market(spark, data_dir),
        create_scratch_dir(spark, "output"),
        training_years,
    )


def publish_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end from the source files and return the union of its three reports."""
    reports = publishing.publish_study(
        inputs.create_temp_warehouse(spark),
        inputs.get_source_folders(spark, data_dir),
        read_table(spark, data_dir, "event_calendar"),
        inputs.geocoded_stations(spark, data_dir),
        create_scratch_dir(spark, "output"),
    )
    report_columns = {
        "trend": (SERIES, col(PERIOD), UNIT_PRICE),
        "segment": ("attribute_value", _year_start(YEAR), UNIT_PRICE),
        "forecast": (WARD, _year_start("forecast_year"), "rate_of_increase"),
    }
    aligned_reports = {
        name: reports[name].select(
            col(label).alias("label"), start.alias("period_start"), measure
        )
        for name, (label, start, measure) in report_columns.items()
    }
    return union_with_label(aligned_reports, "report")


def _year_start(year: str) -> Column:
    return quarter_start(col(year), lit(1))
