"""Lookup joins that enrich a large table without dropping or duplicating its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardlens.staging import materialize, estimate_size_bytes

BROADCAST_BYTES = 16 * 1024 * 1024

# Keys with more rows than this are salted into buckets of about this size before the shuffle.
ROWS_PER_SALT = 1_000_000


def is_small(lookup: DataFrame) -> bool:
    """Return whether the estimated size of the data underlying ``lookup`` is at most ``BROADCAST_BYTES``.

    A small aggregate of a large table counts as large until it has been materialized.
    """
    return estimate_size_bytes(lookup) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is small. Larger lookups are shuffled and rely on AQE to handle skew."""
    return broadcast(lookup) if is_small(lookup) else lookup


def attach(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup`` to ``rows``, replacing non-key columns of the same name. Unmatched rows get nulls."""
    value_cols = [name for name in lookup.columns if name not in keys]
    return rows.drop(*value_cols).join(broadcast_if_small(lookup), list(keys), "left")


def join_null_safe(
    rows: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to group-level data using null-safe key equality, matching ``groupBy`` semantics."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        group_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class SkewSafeLookup:
    """A lookup table that grows with the data and tolerates skew on any join key value, including null.

    Small tables are broadcast. Larger ones use a salted join: input rows for each of the ``hot_keys`` are spread
    across salt buckets, and the matching lookup row is replicated once per bucket.
    """

    table: DataFrame
    key: str
    hot_keys: DataFrame | None

    @classmethod
    def prepare(cls, lookup: DataFrame, key: str, rows: DataFrame) -> SkewSafeLookup:
        """Materialize ``lookup`` to get its actual size and, if it is large, find the hot keys in ``rows``."""
        return cls.of_stored(materialize(lookup), key, rows)

    @classmethod
    def of_stored(cls, table: DataFrame, key: str, rows: DataFrame) -> SkewSafeLookup:
        """Like ``prepare``, but for a ``table`` that is already materialized."""
        return (
            cls(table, key, hot_keys=None)
            if is_small(table)
            else cls.salted(table, key, rows, ROWS_PER_SALT)
        )

    @classmethod
    def salted(
        cls, table: DataFrame, key: str, rows: DataFrame, rows_per_salt: int
    ) -> SkewSafeLookup:
        """Prepare a materialized ``table`` for a shuffle join, salting keys with over ``rows_per_salt`` input rows."""
        salt_counts = rows.groupBy(key).agg(
            ceil(count("*") / rows_per_salt).alias("_parts")
        )
        return cls(table, key, materialize(salt_counts.filter("_parts > 1")))

    @property
    def takes_a_shuffle(self) -> bool:
        return self.hot_keys is not None

    def attach_to(self, rows: DataFrame, row_id: str | Column = "id") -> DataFrame:
        """Left join to ``rows`` like ``attach``. The salt is hashed from ``row_id`` so task retries are deterministic."""
        if not self.takes_a_shuffle:
            return attach(rows, self.table, [self.key])
        salted_df = self._with_parts(rows).withColumn(
            "_salt", pmod(xxhash64(row_id), "_parts")
        )
        replicated_df = self._with_parts(self.table).withColumn(
            "_salt", expr("explode(sequence(0L, _parts - 1))")
        )
        return (
            salted_df.drop("_parts")
            .join(replicated_df.drop("_parts"), [self.key, "_salt"], "left")
            .drop("_salt")
        )

    def _with_parts(self, side: DataFrame) -> DataFrame:
        return join_null_safe(
            side, broadcast_if_small(self.hot_keys), [self.key], "left"
        ).fillna({"_parts": 1})


def require_unique_keys(lookup: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``lookup`` unchanged, except that a job that reads it fails if it holds a key twice."""
    error_message = concat(lit(f"{name} holds a key twice: "), to_json(struct(*keys)))
    return (
        lookup.withColumn("_holders", count("*").over(Window.partitionBy(*keys)))
        .filter(assert_true(col("_holders") == 1, error_message).isNull())
        .drop("_holders")
    )


def coverage(
    key_counts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single-row summary of how many rows have a match in ``lookup``.

    ``key_counts`` has a row ``count`` per key (or any finer grouping), so hot keys are already aggregated.
    The result has ``matched``, ``unmatched`` and ``null_key`` row counts and the number of distinct ``unmatched_keys``.
    """
    lookup_keys = lookup.select(*keys, lit(True).alias("known")).distinct()
    joined_df = attach(
        key_counts.groupBy(*keys).agg(F.sum("count").alias("count")), lookup_keys, keys
    )
    has_null_key = array_contains(array(*(isnull(key) for key in keys)), True)
    is_unmatched = isnull("known") & ~has_null_key
    conditions = {
        "matched": col("known"),
        "unmatched": is_unmatched,
        "null_key": has_null_key,
    }
    return joined_df.agg(
        *(
            coalesce(F.sum(when(cond, col("count"))), lit(0)).alias(name)
            for name, cond in conditions.items()
        ),
        count_if(is_unmatched).alias("unmatched_keys"),
    )
