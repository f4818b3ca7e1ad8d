"""Queries that backfill a streaming job from the stored inputs in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.stations import STATION_SCHEMA
from wardlens.queries import inputs
from wardlens.session import clone_session
from wardlens.sources.dataset import read_table, table_path
from wardlens.sources.versions import VersionedFolder
from wardlens.staging import create_scratch_dir
from wardlens.streaming import enrichment, ingest, summaries
from wardlens.streaming.runner import run_available_now, replay_arrivals, items_per_part

BACKFILL_BATCHES = 3


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sale files from a landing directory and return the silver sales table."""
    landing_dir = inputs.delivered_folder(spark, data_dir, "transaction_files")
    batch_size = items_per_part(
        read_table(spark, data_dir, "transaction_files").count(), BACKFILL_BATCHES
    )
    return ingest.pick_up_new_files(
        spark, landing_dir, create_scratch_dir(spark, "stream"), batch_size
    )


def stream_ward_quarter_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update exact ward-quarter medians incrementally and return the table after the final micro-batch."""
    work_dir = create_scratch_dir(spark, "stream")
    table = VersionedFolder(spark, f"{work_dir}/medians")
    job = summaries.ward_quarter_medians(
        _backfill_stream(spark, data_dir, work_dir), table, f"{work_dir}/tally"
    )
    run_available_now(job, f"{work_dir}/progress")
    return table.read()


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by ward and month, and how many were late records for an already reported quarter."""
    work_dir = create_scratch_dir(spark, "stream")
    table = VersionedFolder(spark, f"{work_dir}/arrivals")
    arrivals_df = _backfill_stream(
        clone_session(spark, summaries.SMALL_STATE_CONF), data_dir, work_dir
    )
    run_available_now(
        summaries.monthly_arrivals(arrivals_df, table), f"{work_dir}/progress"
    )
    return table.read()


def stream_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station lookup table incrementally, adding new stations as sales arrive."""
    work_dir = create_scratch_dir(spark, "stream")
    responses_df = read_table(spark, data_dir, "geocode_replies")
    job = enrichment.extend_station_lookup(
        _backfill_stream(spark, data_dir, work_dir),
        responses_df,
        f"{work_dir}/stations",
    )
    run_available_now(job, f"{work_dir}/progress")
    return spark.read.schema(STATION_SCHEMA).parquet(f"{work_dir}/stations")


def stream_score_sales(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each sale in the city with the saved model as it arrives."""
    work_dir = create_scratch_dir(spark, "stream")
    market, model = inputs.market_and_model(spark, data_dir, model_path)
    job = enrichment.score_arrivals(
        _backfill_stream(spark, data_dir, work_dir), market, model, f"{work_dir}/scored"
    )
    run_available_now(job, f"{work_dir}/progress")
    return spark.read.parquet(f"{work_dir}/scored")


def _backfill_stream(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    return replay_arrivals(
        spark,
        table_path(data_dir, "raw_transactions"),
        f"{work}/landing",
        BACKFILL_BATCHES,
    )
