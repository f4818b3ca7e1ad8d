"""Helpers for creating streaming sources and running streaming queries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.sources.dataset import SCHEMAS, read_input
from wardlens.sources.files import stream_options


def read_arrivals_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream raw sales, including ``received_at``, from a directory of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["raw_transactions"])
    return reader.options(**stream_options(files_per_batch)).parquet(path)


def replay_arrivals(
    spark: SparkSession, source_path: str, landing_path: str, batches: int
) -> DataFrame:
    """Replay a raw sales table as a stream of about ``batches`` micro-batches to backfill a job.

    A file cannot span batches, so a table with too few files is first rewritten to ``landing_path`` as smaller files.
    """
    source_df = read_input(spark, source_path, "raw_transactions")
    if len(source_df.inputFiles()) < batches:
        rows_per_file = items_per_part(
            source_df.count(), batches * spark.sparkContext.defaultParallelism
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_path)
        source_path = landing_path
        source_df = read_input(spark, landing_path, "raw_transactions")
    return read_arrivals_stream(
        spark, source_path, items_per_part(len(source_df.inputFiles()), batches)
    )


def items_per_part(num_items: int, num_parts: int) -> int:
    """Return ``num_items / num_parts`` rounded up, with a minimum of one."""
    return max(math.ceil(num_items / num_parts), 1)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process all data that has arrived since the last run with this ``checkpoint``, then stop."""
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
