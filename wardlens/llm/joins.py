"""Joins where both sides scale with the corpus. A side is broadcast only if it is materialized and known to be small."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardlens.operators.lookups import SkewSafeLookup
from wardlens.staging import materialize, estimate_size_bytes

# These tables are mostly hashes and ids, which take about ten times their on-disk size once loaded into a hash table.
BROADCAST_BYTES = 2 * 1024 * 1024

ROWS_PER_SALT = 200_000

# Salt only the most skewed keys so the key list can be broadcast. Any other key covers a tiny fraction of the rows.
_MAX_SKEWED_KEYS = 50_000


def is_small(stored: DataFrame) -> bool:
    """Return whether a materialized table's files total at most ``BROADCAST_BYTES``."""
    return estimate_size_bytes(stored) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small."""
    return broadcast(stored) if is_small(stored) else stored


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | Column
) -> DataFrame:
    """Left join to a ``lookup`` with one row per ``key``, salting skewed keys by ``spread_by``."""
    return join_materialized_lookup(rows, materialize(lookup), key, spread_by)


def join_materialized_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str | Column
) -> DataFrame:
    """Like ``join_lookup``, for a ``table`` that is already materialized."""
    if is_small(table):
        return rows.join(broadcast(table), key, "left")
    return SkewSafeLookup.salted(table, key, rows, ROWS_PER_SALT).attach_to(
        rows, spread_by
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, n_salts: int, how: str
) -> DataFrame:
    """Join to a much smaller materialized ``table``. Broadcast it if small, else salt every key ``n_salts`` ways."""
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    salt_col = temp_column_name()
    replicated = table.withColumn(salt_col, explode(sequence(lit(0), lit(n_salts - 1))))
    salted = rows.withColumn(
        salt_col, pmod(xxhash64(spread_by), lit(n_salts)).cast("int")
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes documents with null or duplicate ids."""
    return [
        col(id_col).alias("doc_id"),
        xxhash64(col(text_col).cast("string")).alias("text_hash"),
    ]


def enrich_documents(
    documents: DataFrame,
    facts: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Left join materialized ``facts``, one row per ``document_key``, to the documents without altering their columns.

    ``transform`` receives the joined rows and the facts as a struct column, which is null for unmatched documents. If
    the join requires a shuffle, keys skewed by duplicate rows are salted by source partition id.
    """
    fact_col, skew_col, salt_col, replica_col = (temp_column_name() for _ in range(4))
    doc_id, text_hash = document_key(id_col, text_col)

    def matches_key(struct_col: str) -> Column:
        return doc_id.eqNullSafe(col(struct_col)["doc_id"]) & (
            text_hash == col(struct_col)["text_hash"]
        )

    lookup = broadcast_if_small(facts).select(struct("*").alias(fact_col))
    join_condition = matches_key(fact_col)
    if (
        not is_small(facts)
        and (skewed_keys := _find_skewed_keys(documents.select(doc_id, text_hash)))
        is not None
    ):
        skewed_keys = broadcast(skewed_keys).select(struct("*").alias(skew_col))
        n_salts = coalesce(col(skew_col)["parts"], lit(1))
        same_key = [
            col(fact_col)[name].eqNullSafe(col(skew_col)[name])
            for name in ("doc_id", "text_hash")
        ]
        lookup = lookup.join(skewed_keys, same_key, "left").select(
            fact_col, explode(sequence(lit(0), n_salts - 1)).alias(replica_col)
        )
        documents = documents.join(
            skewed_keys, matches_key(skew_col), "left"
        ).withColumn(salt_col, spark_partition_id() % n_salts)
        join_condition &= col(salt_col) == col(replica_col)
    return transform(
        documents.join(lookup, join_condition, "left").drop(
            skew_col, salt_col, replica_col
        ),
        col(fact_col),
    ).drop(fact_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _find_skewed_keys(keys: DataFrame) -> DataFrame | None:
    """Return skewed document keys with their salt counts (``parts``), or None without reading text if no id is skewed."""

    def compute_salt_counts(rows: DataFrame) -> DataFrame:
        n_salts = ceil(count("*") / ROWS_PER_SALT).alias("parts")
        return rows.groupBy(*rows.columns).agg(n_salts).filter("parts > 1")

    if compute_salt_counts(keys.select("doc_id")).isEmpty():
        return None
    return materialize(
        compute_salt_counts(keys).orderBy(desc("parts")).limit(_MAX_SKEWED_KEYS)
    )
