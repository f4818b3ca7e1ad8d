"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardlens.sources.dataset import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
    text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id,
    turn, role, text).
    """
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out evaluation split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
