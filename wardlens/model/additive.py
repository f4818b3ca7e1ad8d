"""Represent an additive model as a table of cells and use it to score rows.

A cell adds its score to every row that satisfies its conditions. For scoring, each term's cells are inlined into the
query plan as a score array indexed by slot (bin index), so prediction is a projection with no join, shuffle or Python
UDF. Only cells of high-cardinality categorical features use a join instead (``joined_cells``), with the same result.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, get
from pyspark.sql.types import StructType

from wardlens.functions.numeric import constant_array, without_whole_stage_codegen
from wardlens.model.axes import (
    Axis,
    SlotEncoding,
    Condition,
    build_axes,
    slot_column_name,
    with_slots,
)
from wardlens.model.joined_cells import CellKind, JoinedCells, add_cell_join_keys
from wardlens.model.shared import SharedFeatureTable

CELL_SCHEMA = (
    "cell_id bigint, term string, "
    "feature_a string, test_a string, low_a double, high_a double, category_a string, "
    "feature_b string, test_b string, low_b double, high_b double, category_b string, "
    "score double"
)
INTERCEPT = "intercept"

# Cells of features with more categories than this are joined rather than inlined. Joined cells have no count limit.
PLANNED_CATEGORIES = 400

# Tables with up to this many cells are collected to the driver to count their categories.
_SMALL_TABLE_MAX_ROWS = 10_000

# Ranges are always inlined in the query plan, up to this limit. A fitted model has a few thousand at any data size.
MAX_RANGE_CELLS = 250_000


class Cell(NamedTuple):
    """One row of a model table. A condition with no feature matches every row."""

    cell_id: int | None
    term: str
    first: Condition
    second: Condition
    score: float

    @property
    def conditions(self) -> list[Condition]:
        return [
            condition
            for condition in (self.first, self.second)
            if condition.feature is not None
        ]


def own_slot(feature: str) -> str:
    """Return the quoted SQL identifier of the slot column for ``feature``."""
    return f"`{slot_column_name(feature)}`"


class Term:
    """Cells that share a term name, mapped onto the grid defined by their conditions. Overlapping scores are summed."""

    def __init__(
        self,
        name: str,
        cells: Sequence[Cell],
        joined: Sequence[JoinedCells],
        text_features: set[str],
        model_axes: Mapping[str, Axis],
    ):
        self.name = name
        self.cells = cells
        self.joined = joined
        term_axes = build_axes(
            (condition for cell in cells for condition in cell.conditions),
            text_features,
        )
        self.features = tuple(
            dict.fromkeys(
                [
                    *term_axes,
                    *(feature for lookup in joined for feature in lookup.features),
                ]
            )
        )
        self._axes = list(term_axes.values())
        self._coding = SlotEncoding.of(self._axes, model_axes)
        if self._coding.size > MAX_RANGE_CELLS:
            raise ValueError(
                f"The ranges of {name} make {self._coding.size} places, over the limit of {MAX_RANGE_CELLS}"
            )
        self.scores = np.zeros(self._coding.size)
        for cell in cells:
            self.scores[self.places_of(cell)] += cell.score

    @property
    def slotted(self) -> list[str]:
        """Names of the features and joined-cell lookups whose slot columns are required for scoring."""
        joined_names = (
            name
            for lookup in self.joined
            for name in (lookup.name, lookup.other)
            if name
        )
        return [*self._coding.offsets, *joined_names]

    def places_of(self, cell: Cell) -> np.ndarray:
        """Return the flattened grid indices that ``cell`` covers."""
        indices = np.zeros(1, dtype=int)
        for axis in self._axes:
            mask = np.ones(axis.size, dtype=bool)
            for condition in cell.conditions:
                if condition.feature == axis.feature:
                    mask &= axis.meeting(condition)
            indices = np.add.outer(indices * axis.size, np.flatnonzero(mask)).ravel()
        return indices

    def place_sql(self, slot_col: Callable[[str], str] = own_slot) -> str:
        """Return SQL for a row's flattened grid index. ``slot_col`` maps a feature to its slot column."""
        offset_exprs = (
            (
                slot_col(feature)
                if np.array_equal(offsets, range(len(offsets)))
                else _array_lookup_sql(offsets, "int", slot_col(feature))
            )
            for feature, offsets in self._coding.offsets.items()
        )
        return " + ".join(offset_exprs) or "0"

    def contribution_sql(self, slot_col: Callable[[str], str] = own_slot) -> str:
        """Return SQL for this term's contribution to a row's prediction."""
        inline_sql = _array_lookup_sql(self.scores, "double", self.place_sql(slot_col))
        return " + ".join(
            [inline_sql, *(lookup.contribution_sql(slot_col) for lookup in self.joined)]
        )


def _array_lookup_sql(values: np.ndarray, element_type: str, index: str) -> str:
    """Return SQL for ``values[index]``. The optimizer constant-folds the JSON into a single array literal."""
    return f"get(from_json('{json.dumps(values.tolist())}', 'array<{element_type}>'), {index})"


class TermSplit(NamedTuple):
    """Terms split by whether they use row-level features (``own``), group-level ones (``shared``) or both (``mixed``).

    Shared terms only need to be scored once per group.
    """

    own: list[Term]
    shared: list[Term]
    mixed: list[Term]

    def mixed_slots(self, shared_features: Collection[str]) -> list[str]:
        """Return the row-level slot columns required by the mixed terms."""
        return [
            slot_column_name(name)
            for term in self.mixed
            for name in term.slotted
            if name not in shared_features
        ]


def sum_contributions(
    terms: Iterable[Term],
    slot_col: Callable[[str], str] = own_slot,
    fused: bool = False,
) -> Column:
    """Sum the contributions of ``terms``. Only set ``fused`` (whole-stage codegen) for short sums."""
    first, *rest = [term.contribution_sql(slot_col) for term in terms] or ["0D"]
    return expr(
        " + ".join([first if fused else without_whole_stage_codegen(first), *rest])
    )


def contributions_array(
    terms: Iterable[Term], slot_col: Callable[[str], str] = own_slot, fused: bool = True
) -> Column:
    """Return the contributions of ``terms`` as an array. ``fused`` must stay on if the array is exploded directly."""
    exprs = [term.contribution_sql(slot_col) for term in terms]
    if exprs and not fused:
        exprs[0] = without_whole_stage_codegen(exprs[0])
    return expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


def term_name_at(terms: Iterable[Term], number: str | Column) -> Column:
    """Return a ``term`` column with the name of the term at the index given by the ``number`` column."""
    return get(constant_array((term.name for term in terms), "string"), number).alias(
        "term"
    )


class AdditiveModel(Model, MLReadable, MLWritable):
    """A transformer that adds a ``prediction``: the sum of the scores of all cells whose conditions a row satisfies.

    ``table`` must follow ``CELL_SCHEMA``. Features are numeric unless listed in ``text_features``.
    """

    def __init__(self, table: DataFrame, text_features: set[str]):
        super().__init__()
        self.table = table.select(*StructType.fromDDL(CELL_SCHEMA).names)
        self.text_features = text_features
        self._shared_source: SharedFeatureTable | None = None
        inline_rows, joinable_df = _split_inline_and_joined_cells(
            self.table, text_features
        )
        inline_rows.sort(
            key=lambda row: (row.cell_id is None, row.cell_id or 0, row.term)
        )
        cells = [
            Cell(*row[:2], Condition(*row[2:7]), Condition(*row[7:12]), row.score)
            for row in inline_rows
        ]
        kinds = [] if joinable_df is None else _collect_cell_kinds(joinable_df)
        conditions = [
            *(condition for cell in cells for condition in cell.conditions),
            *(kind.rest for kind in kinds),
        ]
        self.axes = build_axes(
            (condition for condition in conditions if condition.feature is not None),
            text_features,
        )

        kind_groups = _group_by_key(
            kinds, lambda kind: (kind.term, kind.keys, kind.rest.feature)
        ).values()
        self.joined = [
            JoinedCells.gather(f"cells_{i}", joinable_df, group, self.axes)
            for i, group in enumerate(kind_groups)
        ]
        inlined, joined = (
            _group_by_key(items, lambda item: item.term)
            for items in (cells, self.joined)
        )
        self.terms = [
            Term(name, inlined[name], joined[name], text_features, self.axes)
            for name in inlined | joined
        ]

    def require_features(self, available: Iterable[str]) -> None:
        """Raise ``ValueError`` if the model uses a feature that is not in ``available``."""
        if missing := sorted(
            {feature for term in self.terms for feature in term.features}
            - set(available)
        ):
            raise ValueError(
                f"The model tests features that the rows lack: {', '.join(missing)}"
            )

    def split(self, shared_features: Collection[str]) -> TermSplit:
        """Split the terms by whether none, all or some of their features are in ``shared_features``."""
        terms = TermSplit(own=[], shared=[], mixed=[])
        for term in self.terms:
            is_shared = [feature in shared_features for feature in term.features]
            if not any(is_shared):
                terms.own.append(term)
            elif all(is_shared):
                terms.shared.append(term)
            else:
                terms.mixed.append(term)
        return terms

    def expecting(self, history: DataFrame) -> AdditiveModel:
        """Return a copy for streaming whose joins split the skewed keys in ``history``, as streams can't be counted."""
        self.require_features(history.columns)
        model = self.copy()
        model.joined = [lookup.expecting(history) for lookup in self.joined]
        return model

    def sharing(self, source: SharedFeatureTable | None) -> AdditiveModel:
        """Return a copy for rows with features from ``source``. It scores shared terms there, once per group."""
        model = self.copy()
        model._shared_source = source
        return model

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add the slot columns used for score lookups, for the features present in ``rows``.

        Existing slot columns are kept, so they can be precomputed on a lookup table before joining it to a large one.
        """
        columns = set(rows.columns)
        for lookup in self.joined:
            if (
                columns.issuperset(lookup.keys)
                and slot_column_name(lookup.name) not in columns
            ):
                rows = lookup.attach_to(rows)
        pending_axes = (
            axis
            for name, axis in self.axes.items()
            if name in columns and slot_column_name(name) not in columns
        )
        return with_slots(rows, pending_axes)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.require_features(dataset.columns)
        if (source := self._shared_source) is None:
            rows = dataset
            prediction = sum_contributions(self.terms)
        else:
            terms = self.split(source.features)
            scored_groups = self.with_slots(source.groups).withColumn(
                "_shared_part", sum_contributions(terms.shared)
            )
            new_cols = (
                name for name in scored_groups.columns if name not in dataset.columns
            )
            rows = source.attach(dataset, scored_groups.select(*source.keys, *new_cols))
            prediction = col("_shared_part") + sum_contributions(
                terms.own + terms.mixed
            )
        return self.with_slots(rows).select(
            *dataset.columns, prediction.alias("prediction")
        )


class _ModelWriter(MLWriter):
    """Saves the standard pipeline stage metadata, plus the table as Parquet under ``cells`` so SQL can query it."""

    def __init__(self, model: AdditiveModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        extra_metadata = {"textFeatures": sorted(self._model.text_features)}
        DefaultParamsWriter.saveMetadata(
            self._model, path, self.sparkSession, extra_metadata
        )
        self._model.table.write.parquet(f"{path}/cells")


class _ModelReader(MLReader):
    def load(self, path: str) -> AdditiveModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.schema(CELL_SCHEMA).parquet(f"{path}/cells")
        return AdditiveModel(table, set(metadata["textFeatures"]))._resetUid(
            metadata["uid"]
        )


def _split_inline_and_joined_cells(
    table: DataFrame, text_features: set[str]
) -> tuple[list[Row], DataFrame | None]:
    """Return the cells to inline in the query plan and, if any, the cells to join, keyed by ``add_cell_join_keys``."""
    collected_rows = table.take(_SMALL_TABLE_MAX_ROWS + 1)
    feature_categories = {
        (row[f"feature_{side}"], row[f"category_{side}"])
        for row in collected_rows
        for side in "ab"
    }
    max_cardinality = max(
        Counter(feature for feature, _ in feature_categories).values(), default=0
    )
    if (
        len(collected_rows) <= _SMALL_TABLE_MAX_ROWS
        and max_cardinality <= PLANNED_CATEGORIES
    ):
        return collected_rows, None

    feature_categories = table.selectExpr(
        "stack(2, feature_a, category_a, feature_b, category_b) AS (feature, category)"
    ).dropna()
    counts = feature_categories.distinct().groupBy("feature").count().collect()
    high_cardinality_features = [
        feature
        for feature, count in counts
        if count > PLANNED_CATEGORIES and feature in text_features
    ]
    is_joinable_a, is_joinable_b = (
        expr(f"test_{side} = 'equal' AND category_{side} IS NOT NULL")
        & col(f"feature_{side}").isin(high_cardinality_features)
        for side in "ab"
    )
    is_joinable = (is_joinable_a | is_joinable_b).eqNullSafe(True)
    return _collect_range_cells(table.filter(~is_joinable)), add_cell_join_keys(
        table.filter(is_joinable), text_features
    )


def _collect_cell_kinds(joinable_df: DataFrame) -> list[CellKind]:
    kinds = sorted(
        _collect_range_cells(
            joinable_df.select("kind", "term", "keys", "rest").distinct()
        ),
        key=lambda row: row.kind,
    )
    return [
        CellKind(kind_id, term, tuple(keys), Condition(*residual or ()))
        for kind_id, term, keys, residual in kinds
    ]


def _collect_range_cells(ranges: DataFrame) -> list[Row]:
    rows = ranges.take(MAX_RANGE_CELLS + 1)
    if len(rows) > MAX_RANGE_CELLS:
        raise ValueError(
            f"The model has more ranges than the limit of {MAX_RANGE_CELLS}"
        )
    return rows


def _group_by_key(items: Iterable, key: Callable) -> defaultdict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
