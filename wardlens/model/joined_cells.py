"""Model cells for high-cardinality features, kept distributed and joined instead of inlined in the query plan."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_json,
    xxhash64,
)

from wardlens.functions.numeric import constant_array
from wardlens.model.axes import Axis, Condition, slot_column_name
from wardlens.operators.lookups import SkewSafeLookup, attach
from wardlens.staging import materialize


class CellKind(NamedTuple):
    """The term, join key features and residual condition shared by cells that differ only in category values."""

    number: int
    term: str
    keys: tuple[str, ...]
    rest: Condition


def add_cell_join_keys(
    cells: DataFrame, categorical_features: Collection[str]
) -> DataFrame:
    """Add each cell's ``_categories`` join key and the ``keys``, ``rest`` and ``kind`` hash of its ``CellKind``."""
    conditions = array(
        *(
            struct(*(col(f"{name}_{side}").alias(name) for name in Condition._fields))
            for side in "ab"
        )
    )
    equality_conditions = F.filter(
        conditions, lambda cond: (cond.test == "equal") & cond.category.isNotNull()
    )
    key_conditions = F.filter(
        equality_conditions, lambda cond: cond.feature.isin(*categorical_features)
    )
    residual = get(
        F.filter(
            array_except(conditions, key_conditions),
            lambda cond: cond.feature.isNotNull(),
        ),
        0,
    )
    keyed_df = cells.withColumns(
        {
            "_categories": key_conditions["category"],
            "keys": key_conditions["feature"],
            "rest": residual,
        }
    )
    return keyed_df.withColumn(
        "kind", xxhash64(to_json(struct("term", "keys", "rest")))
    )


@dataclass(frozen=True)
class JoinedCells:
    """A term's cells that match on categories of the ``keys`` features and, optionally, slots of the ``other`` feature.

    ``table`` has one row per category combination, with an array of its cells and the slots of ``other`` each covers.
    The join adds that array to each input row in place of a slot index, in the ``slot_column_name(name)`` column.
    """

    name: str
    term: str
    keys: tuple[str, ...]
    other: str | None
    table: DataFrame
    expected: SkewSafeLookup | None = None

    @classmethod
    def gather(
        cls,
        name: str,
        cells: DataFrame,
        kinds: Sequence[CellKind],
        axes: Mapping[str, Axis],
    ) -> JoinedCells:
        """Build from ``add_cell_join_keys`` output, for ``kinds`` that differ only in their condition on ``other``."""
        _, term, keys, (other, *_) = kinds[0]
        covered_slots = (
            np.flatnonzero(axes[other].meeting(kind.rest)).tolist() if other else [0]
            for kind in kinds
        )
        slots_by_kind = map_from_arrays(
            constant_array((kind.number for kind in kinds), "bigint"),
            constant_array(covered_slots, "array<int>"),
        )
        cell_array = array_sort(
            collect_list(struct("cell_id", "score", "slots"))
        ).alias(slot_column_name(name))
        matched_df = cells.withColumn("slots", slots_by_kind[col("kind")]).filter(
            "slots IS NOT NULL"
        )
        return cls(
            name,
            term,
            keys,
            other,
            materialize(matched_df.groupBy("_categories").agg(cell_array)),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.keys, self.other) if self.other else self.keys

    def cells(self) -> DataFrame:
        """Return the ``cell_id``, ``term`` and ``score`` of every cell."""
        exploded_df = self.table.select(inline(slot_column_name(self.name)))
        return exploded_df.select("cell_id", lit(self.term).alias("term"), "score")

    def expecting(self, history_df: DataFrame) -> JoinedCells:
        """Return a copy with hot keys precomputed from ``history_df``."""
        return replace(self, expected=self._lookup_for(history_df))

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Join the table to ``df``: broadcast if small, otherwise salted. Salting a stream requires ``expecting``."""
        if df.isStreaming and self.expected is None:
            return attach(self._keyed(df), self.table, ["_categories"]).drop(
                "_categories"
            )
        primitive_cols = [name for name, data_type in df.dtypes if "<" not in data_type]
        lookup = self.expected or self._lookup_for(df)
        return lookup.attach_to(self._keyed(df), row_id=xxhash64(*primitive_cols)).drop(
            "_categories"
        )

    def holding_sql(self, slot_sql: Callable[[str], str]) -> str:
        """Return a SQL expression for the array of cells that match a row."""
        row_slot = slot_sql(self.other) if self.other else "0"
        return f"filter({slot_sql(self.name)}, cell -> array_contains(cell.slots, {row_slot}))"

    def contribution_sql(self, slot_sql: Callable[[str], str]) -> str:
        """Return a SQL expression that sums the scores of the cells that match a row."""
        return f"coalesce(aggregate({self.holding_sql(slot_sql)}, 0D, (total, cell) -> total + cell.score), 0D)"

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_categories", array(*self.keys))

    def _lookup_for(self, df: DataFrame) -> SkewSafeLookup:
        return SkewSafeLookup.of_stored(self.table, "_categories", self._keyed(df))
