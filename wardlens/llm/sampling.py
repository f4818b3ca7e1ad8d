"""Deterministic hash-based sampling for training sets of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_sample_hash_threshold(
    df: DataFrame, sample_hash: Column, sample_size: int
) -> int:
    """Return the inclusive threshold that selects up to ``sample_size`` distinct values of the 64-bit ``sample_hash``.

    Filtering on the threshold gives the same sample regardless of partitioning. Only the hashes are sorted to find it.
    """
    distinct_hashes = df.select(sample_hash.alias("ticket")).distinct()
    return (
        distinct_hashes.orderBy("ticket")
        .limit(sample_size)
        .agg(F.max("ticket"))
        .first()[0]
        or 0
    )
