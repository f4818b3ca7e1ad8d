"""Shared query inputs: cleaned views of the input tables, and temporary storage for jobs."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from wardlens.jobs.appraisal import load_price_model
from wardlens.jobs.warehouse import Deliveries
from wardlens.model.additive import AdditiveModel
from wardlens.plans import cleaning, events, stations
from wardlens.plans.features import Market
from wardlens.plans.prices import with_unit_price
from wardlens.sources.dataset import read_table, table_path
from wardlens.sources.files import restore_folder, small_file_session
from wardlens.sources.tables import Warehouse
from wardlens.staging import run_concurrently, create_scratch_dir


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned city sales."""
    return cleaning.clean_sales(read_table(spark, data_dir, "raw_transactions"))


def priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned city sales with their unit prices."""
    return with_unit_price(sales(spark, data_dir))


def guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign guest counts per year."""
    return cleaning.clean_guests(read_table(spark, data_dir, "raw_guests"))


def residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign resident counts per ward and year."""
    return cleaning.clean_residents(read_table(spark, data_dir, "raw_residents"))


def facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lodging facility counts per ward."""
    return cleaning.count_facilities(read_table(spark, data_dir, "raw_lodgings"))


def silver_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the cleaned sales, guests, residents and facilities tables, in that order."""
    return [
        loader(spark, data_dir) for loader in (sales, guests, residents, facilities)
    ]


def geocoded_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully geocoded stations with their distance to the venue."""
    return stations.get_geocoded_stations(
        read_table(spark, data_dir, "geocode_replies")
    )


def flag_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start year of each event flag per ward."""
    return events.flag_starts(read_table(spark, data_dir, "event_calendar"))


def market(
    spark: SparkSession, data_dir: str, stored: Sequence[str | Column] = ()
) -> Market:
    """Build a ``Market`` of sales and lookups. Multi-pass queries list the columns to materialize in ``stored``."""
    calendar = read_table(spark, data_dir, "event_calendar")
    load_stations = partial(geocoded_stations, spark, data_dir)
    return Market.prepare(
        *silver_tables(spark, data_dir), calendar, load_stations, stored
    )


def market_and_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> tuple[Market, AdditiveModel]:
    """Load the market and the price model at ``model_path``, defaulting to the model stored in ``data_dir``."""
    resolved_path = model_path or table_path(data_dir, "price_model_terms")
    return tuple(
        run_concurrently(
            spark,
            lambda: market(spark, data_dir),
            lambda: load_price_model(spark, resolved_path),
        )
    )


def delivered_folder(spark: SparkSession, data_dir: str, archive: str) -> str:
    """Extract an archive table's files to a new temporary directory that lasts for the application's lifetime."""
    scratch_dir = create_scratch_dir(spark, archive)
    restore_folder(
        read_table(small_file_session(spark), data_dir, archive), scratch_dir
    )
    return scratch_dir


def get_source_folders(spark: SparkSession, data_dir: str) -> Deliveries:
    """Extract each source's archive table with ``delivered_folder`` and return the paths."""
    archives = (
        "transaction_files",
        "resident_files",
        "guest_workbooks",
        "lodging_files",
    )
    return Deliveries(
        *run_concurrently(
            spark,
            *(partial(delivered_folder, spark, data_dir, name) for name in archives),
        )
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse with raw and silver zones unique to this run."""
    run_id = uuid.uuid4().hex[:12]
    return Warehouse(
        spark,
        create_scratch_dir(spark, "warehouse"),
        f"raw_{run_id}",
        f"silver_{run_id}",
    )
