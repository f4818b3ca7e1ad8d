"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document (``quality_signals``). Their accuracies are estimated from their agreement
across the corpus (``label_model``), and the resulting posteriors are soft labels for a linear scorer on hashed features.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from wardlens.llm.arrays import pack, unpack
from wardlens.llm.label_model import LabelModel, fit_label_model
from wardlens.llm.logistic import SparseRows, fit_logistic, logistic
from wardlens.llm.quality_signals import LABELLERS, TextSignals
from wardlens.llm.sampling import get_sample_hash_threshold
from wardlens.llm.texts import TextBlock, map_text_blocks, iter_text_blocks
from wardlens.staging import materialize, temporary_stages


@dataclass(frozen=True)
class QualityModel:
    """Scores each text independently and without truncation. Null texts and texts with no words score 0.

    Scoring needs no shuffle. Duplicate rows are preserved with equal scores, and empty input gives empty output.
    """

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @property
    def labeller_accuracies(self) -> dict[str, float]:
        return dict(zip(LABELLERS, self.label_model.accuracies.tolist()))

    def probability(self, text: Column) -> Column:
        """Return the probability that the text is of good quality."""
        return map_text_blocks(self._score_block, "double", text)

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``quality`` column with the predicted probability. Other columns pass through."""
        return documents.withColumn("quality", self.probability(col(text_col)))

    def keep_good(
        self, documents: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.filter(self.probability(col(text_col)) >= threshold)

    def _score_block(self, block: TextBlock) -> pa.Array:
        signals = TextSignals(block)
        text_idx, feature_idx, values = signals.hashed_features(len(self.weights))
        margins = self.intercept + np.bincount(
            text_idx, self.weights[feature_idx] * values
        )
        return pa.array((signals.words.counts > 0) * logistic(margins))


def fit_quality_model(
    documents: DataFrame,
    max_training_rows: int = 20_000,
    n_features: int = 1 << 15,
    penalty: float = 1e-5,
    tol: float = 1e-6,
    text_col: str = "text",
) -> QualityModel:
    """Fit the label model on the votes for all rows, and the scorer on up to ``max_training_rows`` distinct texts.

    Training texts are sampled by hash, so duplicates count once. Features are hashed on the executors, then a single
    logistic regression is fitted until no gradient component exceeds ``tol``. Other columns are ignored. A model fitted
    on empty input scores texts 0.5.
    """
    texts = documents.select(
        coalesce(col(text_col).cast("string"), lit("")).alias("text")
    )
    sample_hash = xxhash64("text").alias("ticket")
    with temporary_stages():
        votes = materialize(
            texts.select(
                sample_hash,
                map_text_blocks(_compute_votes, "binary", col("text")).alias("votes"),
            )
        )
        # Safe to collect: there are at most 3 ** len(LABELLERS) vote patterns, regardless of corpus size.
        pattern_counts = votes.groupBy("votes").count().toArrow().sort_by("votes")
        patterns = unpack(pattern_counts["votes"], np.int8)[0].reshape(
            -1, len(LABELLERS)
        )
        label_model = fit_label_model(patterns, pattern_counts["count"].to_numpy())
        if not len(pattern_counts):
            return QualityModel(label_model, np.zeros(n_features), 0.0)

        hash_threshold = get_sample_hash_threshold(
            votes, col("ticket"), max_training_rows
        )

    dtypes = dict(
        zip(
            SparseRows._fields,
            (np.int64, np.min_scalar_type(n_features), np.float32, np.float64),
        )
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        ):
            rows = _build_training_rows(block, label_model, n_features)._asdict()
            yield pa.record_batch(
                {
                    name: [values.astype(dtypes[name]).tobytes()]
                    for name, values in rows.items()
                }
            )

    sample = (
        texts.filter(sample_hash <= hash_threshold)
        .distinct()
        .mapInArrow(extract_features, ", ".join(f"{name} binary" for name in dtypes))
    )
    training_batches = [
        SparseRows(*map(np.frombuffer, row, dtypes.values()))
        for row in sample.collect()
    ]
    weights = fit_logistic(training_batches, n_features + 1, penalty, tol)
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def _compute_votes(block: TextBlock) -> pa.Array:
    return pack(
        TextSignals(block).votes().ravel(), np.arange(len(block) + 1) * len(LABELLERS)
    )


def _build_training_rows(
    block: TextBlock, label_model: LabelModel, n_features: int
) -> SparseRows:
    """Build sparse rows of hashed features plus a trailing intercept feature, labelled with each text's posterior."""
    signals = TextSignals(block)
    n_columns = n_features + 1
    text_idx, feature_idx, values = signals.hashed_features(n_features)
    flat_idx = np.concatenate(
        [
            text_idx * n_columns + feature_idx,
            np.arange(len(block)) * n_columns + n_features,
        ]
    )
    flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
    values = np.bincount(inverse, np.concatenate([values, np.ones(len(block))]))
    return SparseRows(
        np.bincount(flat_idx // n_columns),
        flat_idx % n_columns,
        values,
        label_model.posterior(signals.votes()),
    )
