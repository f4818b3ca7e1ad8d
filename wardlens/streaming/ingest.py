"""Stream sales files into the raw table, and new raw rows into the silver table.

Both jobs use Spark's file sink, whose metadata log commits each batch exactly once. The silver job reads the raw
table, so each file is parsed once and a sale has the same id in both tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.columns import SALE_SCHEMA
from wardlens.plans.cleaning import clean_sales
from wardlens.plans.ingest import parse_raw_sales
from wardlens.sources.dataset import RAW_SALE_SCHEMA
from wardlens.sources.files import stream_options, read_folder_stream
from wardlens.streaming.runner import run_available_now

_RAW_FILES_PER_BATCH = 10_000


def append_raw_sales(
    spark: SparkSession, input_dir: str, raw_path: str, files_per_batch: int
) -> DataStreamWriter:
    """Append the records of each new file in ``input_dir`` to the table at ``raw_path``."""
    files_df = read_folder_stream(spark, input_dir, files_per_batch)
    return (
        parse_raw_sales(files_df).writeStream.format("parquet").option("path", raw_path)
    )


def append_silver_sales(
    spark: SparkSession, raw_path: str, silver_path: str
) -> DataStreamWriter:
    """Clean the rows committed by ``append_raw_sales`` and append them to the table at ``silver_path``."""
    raw_df = (
        spark.readStream.schema(RAW_SALE_SCHEMA)
        .options(**stream_options(_RAW_FILES_PER_BATCH))
        .parquet(raw_path)
    )
    return clean_sales(raw_df).writeStream.format("parquet").option("path", silver_path)


def pick_up_new_files(
    spark: SparkSession, input_dir: str, root: str, files_per_batch: int
) -> DataFrame:
    """Ingest new files from ``input_dir`` into ``raw`` and ``silver`` under ``root``, and return the silver table."""
    raw_path = f"{root}/raw"
    silver_path = f"{root}/silver"
    run_available_now(
        append_raw_sales(spark, input_dir, raw_path, files_per_batch),
        f"{raw_path}-progress",
    )
    run_available_now(
        append_silver_sales(spark, raw_path, silver_path), f"{silver_path}-progress"
    )
    return spark.read.schema(SALE_SCHEMA).parquet(silver_path)
