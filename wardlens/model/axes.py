"""Feature axes that map values to integer slots (bin indices). Slot 0 is always reserved for nulls."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnan, isnotnull, when

from wardlens.functions.numeric import constant_array, without_whole_stage_codegen

# Fallback slot for categories that have no dedicated slot.
OTHER_CATEGORY_SLOT = 1


class Condition(NamedTuple):
    """A model cell's predicate on one feature: ``range`` (low <= value < high), ``equal`` or ``missing``."""

    feature: str | None = None
    test: str | None = None
    low: float | None = None
    high: float | None = None
    category: str | None = None


@dataclass(frozen=True)
class RangeAxis:
    """A numeric feature binned at ascending ``edges``. Slots 1 and up are ranges; the first and last are unbounded."""

    feature: str
    edges: tuple[float, ...]

    @classmethod
    def spanning(cls, feature: str, conditions: Iterable[Condition]) -> RangeAxis:
        """Build an axis with an edge at every finite bound of ``conditions``, so no condition splits a slot."""
        bounds = {
            bound
            for cond in conditions
            if cond.test == "range"
            for bound in (cond.low, cond.high)
        }
        return cls(
            feature,
            tuple(
                sorted(bound + 0.0 for bound in bounds - {None} if math.isfinite(bound))
            ),
        )

    @property
    def size(self) -> int:
        return len(self.edges) + 2

    def conditions(self) -> list[Condition | None]:
        """Return the condition that defines each slot."""
        ranges = zip((None, *self.edges), (*self.edges, None))
        return [
            Condition(self.feature, "missing"),
            *(Condition(self.feature, "range", *bounds) for bounds in ranges),
        ]

    def slots_of(self, values: pa.Array) -> np.ndarray:
        """Return the slot index of each value in a batch."""
        numeric_values = values.to_numpy(zero_copy_only=False).astype(float)
        return np.where(
            np.isnan(numeric_values),
            0,
            np.searchsorted(self.edges, numeric_values, side="right") + 1,
        )

    def slots_on(self, coarse_axis: RangeAxis) -> np.ndarray:
        """Map each slot to the slot containing it on ``coarse_axis``, which has a subset of the edges."""
        return coarse_axis.slots_of(pa.array([None, -math.inf, *self.edges]))

    def meeting(self, condition: Condition) -> np.ndarray:
        """Return a boolean mask of the slots that satisfy ``condition``. Its finite bounds must be axis edges."""
        lower_bounds = np.array([-math.inf, *self.edges])
        low = -math.inf if condition.low is None else condition.low
        high = math.inf if condition.high is None else condition.high
        in_range = (
            (lower_bounds >= low) & (lower_bounds < high) & (condition.test == "range")
        )
        return np.concatenate([[condition.test == "missing"], in_range])

    def coarsened(self, counts: np.ndarray, num_bins: int) -> RangeAxis:
        """Return an axis with about ``num_bins`` equal-frequency bins, given the row ``counts`` per current slot."""
        cdf = np.cumsum(counts[1:-1]) / max(counts[1:].sum(), 1)
        edge_indices = np.flatnonzero((counts[1:-1] > 0) & (cdf < 1))
        if len(edge_indices) >= num_bins:
            edge_indices = np.unique(
                [
                    edge_indices[np.abs(cdf[edge_indices] - i / num_bins).argmin()]
                    for i in range(1, num_bins)
                ]
            )
        return RangeAxis(self.feature, tuple(self.edges[i] for i in edge_indices))

    def basis(self) -> np.ndarray:
        """Return the basis matrix for scores: a null indicator column and one step function per edge.

        Penalizing steps rather than levels smooths scores across adjacent bins.
        """
        steps = np.tri(self.size) / math.sqrt(max(len(self.edges), 1))
        return np.column_stack([np.eye(self.size)[0], steps[:, 2:]])


@dataclass(frozen=True)
class CategoryAxis:
    """A categorical feature. ``categories`` map to slots 2 and up; any other non-null value maps to slot 1."""

    feature: str
    categories: tuple[str, ...]

    @classmethod
    def spanning(cls, feature: str, conditions: Iterable[Condition]) -> CategoryAxis:
        """Build an axis with a slot for every category referenced by ``conditions``."""
        categories = (
            cond.category
            for cond in conditions
            if cond.test == "equal" and cond.category is not None
        )
        return cls(feature, tuple(dict.fromkeys(categories)))

    @property
    def size(self) -> int:
        return len(self.categories) + 2

    def conditions(self) -> list[Condition | None]:
        """Return each slot's condition, or None for the "other" slot, which no single condition describes."""
        equality_conditions = (
            Condition(self.feature, "equal", category=category)
            for category in self.categories
        )
        return [Condition(self.feature, "missing"), None, *equality_conditions]

    def slots_of(self, values: pa.Array) -> np.ndarray:
        """Return the slot index of each value in a batch."""
        indices = (
            pc.index_in(values, pa.array(self.categories, values.type))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(values.is_null(), 0, indices + 2)

    def slots_on(self, coarse_axis: CategoryAxis) -> np.ndarray:
        """Map each slot to the slot containing it on ``coarse_axis``, which has a subset of the categories."""
        return np.concatenate(
            [[0, 1], coarse_axis.slots_of(pa.array(self.categories, pa.string()))]
        )

    def meeting(self, condition: Condition) -> np.ndarray:
        """Return a boolean mask of the slots that satisfy ``condition``."""
        mask = np.zeros(self.size, dtype=bool)
        mask[0] = condition.test == "missing"
        if condition.test == "equal" and condition.category is not None:
            mask[self.categories.index(condition.category) + 2] = True
        return mask

    def coarsened(self, counts: np.ndarray, num_bins: int) -> CategoryAxis:
        """Return an axis that maps categories rarer than ``1 / num_bins**2`` to "other", given ``counts`` per slot."""
        frequent_indices = np.flatnonzero(counts[2:] * num_bins**2 >= counts.sum())
        return CategoryAxis(
            self.feature, tuple(self.categories[i] for i in frequent_indices)
        )

    def basis(self) -> np.ndarray:
        """Return the basis matrix for scores: one indicator column per slot."""
        return np.eye(self.size)


Axis = RangeAxis | CategoryAxis


class SlotEncoding(NamedTuple):
    """Maps a row's slots to a flat index into a term's ``size`` grid entries by summing one offset per feature."""

    size: int
    offsets: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, grid: Sequence[Axis], source_axes: Mapping[str, Axis]) -> SlotEncoding:
        """Build the encoding onto the flattened ``grid`` for rows binned on identical or finer ``source_axes``."""
        sizes = [axis.size for axis in grid]
        offsets = {
            axis.feature: source_axes[axis.feature].slots_on(axis)
            * math.prod(sizes[i + 1 :])
            for i, axis in enumerate(grid)
        }
        return cls(math.prod(sizes), offsets)

    def places_of(self, slots: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the flat index of each row in a batch, given its slot for each feature."""
        return sum(offsets[slots[feature]] for feature, offsets in self.offsets.items())

    def look_up(
        self, values: np.ndarray, slots: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Look up ``values`` at each row's flat index. A single feature needs one lookup per row instead of two."""
        if len(self.offsets) != 1:
            return values[self.places_of(slots)]
        ((feature, offsets),) = self.offsets.items()
        return values[offsets][slots[feature]]


def build_axes(
    conditions: Iterable[Condition], categorical_features: Container[str]
) -> dict[str, Axis]:
    """For each feature in ``conditions``, build the coarsest axis on which no condition splits a slot."""
    conditions_by_feature = defaultdict(list)
    for condition in conditions:
        conditions_by_feature[condition.feature].append(condition)
    return {
        feature: (
            CategoryAxis if feature in categorical_features else RangeAxis
        ).spanning(feature, feature_conditions)
        for feature, feature_conditions in conditions_by_feature.items()
    }


def slot_column_name(feature: str) -> str:
    """Return the name of the slot index column for ``feature``."""
    return f"slot_of_{feature}"


def get_categorical_columns(df: DataFrame) -> set[str]:
    """Return the string columns, which models treat as categorical. All other columns are treated as numeric."""
    return {name for name, data_type in df.dtypes if data_type == "string"}


def with_slots(df: DataFrame, axes: Iterable[Axis]) -> DataFrame:
    """Add a slot index column for each axis, named by ``slot_column_name``. NaN is treated as null."""
    index_exprs, bucketized_axes, sizes = {}, {}, {}
    for axis in axes:
        name = slot_column_name(axis.feature)
        sizes[name] = axis.size
        if isinstance(axis, CategoryAxis):
            index_exprs[name] = array_position(
                constant_array(axis.categories, "string"), col(axis.feature)
            )
        elif axis.edges:
            bucketized_axes[name] = axis
        else:
            index_exprs[name] = when(isnotnull(axis.feature) & ~isnan(axis.feature), 0)
    df = df.withColumns(index_exprs)
    if bucketized_axes:
        df = Bucketizer(
            inputCols=[axis.feature for axis in bucketized_axes.values()],
            outputCols=list(bucketized_axes),
            splitsArray=[
                [-math.inf, *axis.edges, math.inf] for axis in bucketized_axes.values()
            ],
            handleInvalid="keep",
        ).transform(df)
    # Bucketizer puts NaN in an extra final bucket, which the modulo maps to slot 0.
    slot_exprs = {
        name: f"coalesce((int(`{name}`) + 1) % {size}, {without_whole_stage_codegen('0')})"
        for name, size in sizes.items()
    }
    return df.withColumns({name: F.expr(expr) for name, expr in slot_exprs.items()})
