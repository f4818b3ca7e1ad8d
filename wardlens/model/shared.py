"""Group-level features, which are counted, binned and scored once per group instead of once per row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlens.operators.lookups import broadcast_if_small, join_null_safe


class SharedFeatureTable(NamedTuple):
    """Materialized group-level features. ``groups`` has one row per combination of ``keys`` present in the data."""

    groups: DataFrame
    keys: Sequence[str]

    @property
    def features(self) -> list[str]:
        return self.groups.columns

    def attach(self, df: DataFrame, group_df: DataFrame) -> DataFrame:
        """Left join the group-level columns of ``group_df`` to ``df`` using null-safe key equality."""
        return join_null_safe(df, broadcast_if_small(group_df), self.keys, "left")
