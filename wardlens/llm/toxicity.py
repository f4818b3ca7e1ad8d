"""Toxicity scoring with isotonically calibrated, gradient-boosted trees over dense features (``toxicity_features``).

No fixed word list suits every corpus and language, so most of the lexicon is learned from the labels. Training features
use an out-of-fold lexicon to prevent target leakage; otherwise the trees would overfit to words unique to one text.
For the same reason, exact and verified near-duplicates are removed, and similar texts are assigned to the same fold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from wardlens.llm.arrays import sizes_to_offsets, pack, unpack
from wardlens.llm.boosted_trees import CalibratedTrees, fit_calibrated_trees
from wardlens.llm.joins import broadcast_if_small
from wardlens.llm.sampling import get_sample_hash_threshold
from wardlens.llm.shingles import compute_shingle_sets
from wardlens.llm.texts import TextBlock, map_text_blocks, iter_text_blocks
from wardlens.llm.toxicity_features import Lexicon, NormalizedWords
from wardlens.staging import materialize, temporary_stages

NUM_FOLDS = 5

# Minimum likelihood-ratio statistic (p about 0.0001) for a term overrepresented in toxic texts to enter the lexicon.
MIN_G_STATISTIC = 14.0

# A lexicon term must also multiply the odds of toxicity by at least this factor.
MIN_ODDS_RATIO = 4.0

_TERM_COUNT_BLOCK_BYTES = 4 << 20
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """Model that scores each text independently and without truncation. Null texts are scored as empty.

    Scoring needs no shuffle: duplicate rows are preserved with equal scores, and empty input gives empty output. A
    model fitted on no rows has no ``classifier`` and scores every text 0.
    """

    lexicon: Lexicon
    classifier: CalibratedTrees | None

    def probability(self, text: Column) -> Column:
        """Return the calibrated probability that the text is toxic."""
        return map_text_blocks(self._score_block, "double", text)

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``toxicity`` probability column. Other columns are unchanged."""
        return documents.withColumn("toxicity", self.probability(col(text_col)))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Drop rows scoring at or above ``threshold`` and return the rest unchanged."""
        return documents.filter(self.probability(col(text_col)) < threshold)

    def _score_block(self, block: TextBlock) -> pa.Array:
        if self.classifier is None:
            return pa.array(np.zeros(len(block)))
        return pa.array(
            self.classifier.predict(NormalizedWords(block).features(self.lexicon))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_training_rows`` of the ``labels`` (0 or 1 per id), sampled by id hash.

    Null ids, null labels and labels with no matching document are skipped. Each id is reduced to one row, which takes
    its minimum text and is toxic if any of its labels is. Duplicate texts with the same label count once, even across
    ids. All other sampled texts are used, and every significant term enters the lexicon. Other columns are ignored. If
    all labels have the same value, every text gets that value as its score.
    """
    with temporary_stages():
        sample = _build_training_sample(
            documents, labels, max_training_rows, id_col, text_col, label_col
        )
        lexicon, *oof_lexicons = _learn_lexicons(sample)
        features_df = sample.mapInArrow(
            lambda batches: _extract_features(batches, oof_lexicons),
            "ticket long, fold long, toxic long, features binary",
        )
        rows = features_df.toArrow().sort_by("ticket")
    if not len(rows):
        return ToxicityModel(lexicon, None)
    features = unpack(rows["features"], np.float64)[0].reshape(len(rows), -1)
    targets = rows["toxic"].to_numpy()
    folds = rows["fold"].to_numpy()
    return ToxicityModel(
        lexicon,
        fit_calibrated_trees(features, targets, folds, n_trees, depth, learning_rate),
    )


def _build_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    size: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    id_hash = xxhash64(col(id_col).cast("string")).alias("ticket")
    valid_labels = labels.filter(isnotnull(id_col) & isnotnull(label_col))
    sampled_labels = valid_labels.filter(
        id_hash <= get_sample_hash_threshold(valid_labels, id_hash, size)
    )
    any_toxic = F.max(col(label_col).cast("boolean")).cast("long").alias("toxic")
    labels_by_id = broadcast_if_small(
        materialize(sampled_labels.groupBy(id_hash).agg(any_toxic))
    )
    texts_df = documents.select(id_hash, col(text_col).cast("string").alias("text"))
    labelled_df = (
        texts_df.join(labels_by_id, "ticket")
        .groupBy("ticket", "toxic")
        .agg(F.min("text").alias("text"))
    )
    minhash_df = labelled_df.withColumn(
        "family", map_text_blocks(_compute_minhash, "long", col("text"))
    )
    sorted_df = minhash_df.repartition("family").sortWithinPartitions(
        "family", "toxic", xxhash64("text"), "ticket"
    )
    sample = sorted_df.mapInArrow(_drop_near_duplicates, sorted_df.schema)
    return materialize(
        sample.select(
            "ticket", "text", "toxic", pmod("family", lit(NUM_FOLDS)).alias("fold")
        )
    )


def _drop_near_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop near-duplicates of the first or most recently retained text in each (MinHash, label) group."""
    current_key, representatives = None, []
    for batch in batches:
        group_keys = zip(batch["family"].to_pylist(), batch["toxic"].to_pylist())
        keep_mask = []
        for block in iter_text_blocks(batch["text"]):
            shingles, sizes = compute_shingle_sets(block, _SHINGLE_WORDS)
            for shingle_set, group_key in zip(
                np.split(shingles, np.cumsum(sizes)[:-1]), group_keys
            ):
                if group_key != current_key:
                    current_key, representatives = group_key, []
                keep_mask.append(
                    not any(
                        _are_near_duplicates(shingle_set, other)
                        for other in representatives
                    )
                )
                if keep_mask[-1]:
                    representatives[1:] = [shingle_set]
        yield batch.filter(keep_mask)


def _are_near_duplicates(one: np.ndarray, other: np.ndarray) -> bool:
    overlap = len(np.intersect1d(one, other, assume_unique=True))
    return overlap >= _NEAR_DUPLICATE_THRESHOLD * (len(one) + len(other) - overlap)


def _compute_minhash(block: TextBlock) -> pa.Array:
    """Return each text's minimum shingle hash, or 0 if it has no shingles.

    Two texts share a MinHash with probability equal to their Jaccard similarity.
    """
    shingles, sizes = compute_shingle_sets(block, _SHINGLE_WORDS)
    minhashes = np.zeros(len(block), np.int64)
    minhashes[sizes > 0] = np.minimum.reduceat(
        shingles.view(np.int64), sizes_to_offsets(sizes)[:-1][sizes > 0]
    )
    return pa.array(minhashes)


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return the full-sample lexicon, followed by the out-of-fold lexicon for each fold."""
    doc_counts = np.zeros((NUM_FOLDS, 2))
    for fold, label, count in sample.groupBy("fold", "toxic").count().collect():
        doc_counts[fold, label] = count
    weights = array(
        *(_term_weight(doc_counts, held_out) for held_out in (None, *range(NUM_FOLDS)))
    ).alias("weights")
    counts_df = sample.mapInArrow(
        _count_terms, "term long, fold long, toxic long, texts long"
    )
    aggs = [
        F.sum(
            when(
                (col("fold") == fold) & (col("toxic") == label), col("texts")
            ).otherwise(0)
        ).alias(name)
        for fold in range(NUM_FOLDS)
        for label, name in enumerate((f"clean_{fold}", f"toxic_{fold}"))
    ]
    selected = (
        counts_df.groupBy("term")
        .agg(*aggs)
        .select("term", weights)
        .filter("array_max(weights) > 0")
        .toArrow()
    )
    terms = selected["term"].to_numpy().view(np.uint64)
    weight_matrix = (
        selected["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
        .T
    )
    return [Lexicon(terms[row > 0], row[row > 0]) for row in weight_matrix]


def _term_weight(doc_counts: np.ndarray, held_out: int | None) -> Column:
    """Return the smoothed toxic rate of texts containing a term, excluding the ``held_out`` fold.

    The weight is 0 unless the term meets both ``MIN_ODDS_RATIO`` and ``MIN_G_STATISTIC``.
    """
    folds = [fold for fold in range(NUM_FOLDS) if fold != held_out]
    total_clean, total_toxic = (doc_counts[folds].sum(axis=0) + 1).tolist()
    n_clean, n_toxic = (
        expr(" + ".join(f"{label}_{fold}" for fold in folds))
        for label in ("clean", "toxic")
    )
    term_rate = greatest(n_clean + n_toxic, lit(1)) / (total_clean + total_toxic)

    def compute_g_component(observed: Column, total: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (term_rate * total))
        ).otherwise(0)

    g_stat = 2 * (
        compute_g_component(n_toxic, total_toxic)
        + compute_g_component(n_clean, total_clean)
    )
    is_selected = (n_toxic / total_toxic >= MIN_ODDS_RATIO * n_clean / total_clean) & (
        g_stat >= MIN_G_STATISTIC
    )
    return when(is_selected, n_toxic / (n_toxic + n_clean + 1)).otherwise(0)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, label, rows in _split_by_fold_and_label(batches):
        for block in iter_text_blocks(rows["text"], _TERM_COUNT_BLOCK_BYTES):
            terms, doc_freqs = NormalizedWords(block).texts_per_term()
            columns = [
                terms.view(np.int64),
                np.full(len(terms), fold),
                np.full(len(terms), label),
                doc_freqs,
            ]
            yield pa.record_batch(columns, ["term", "fold", "toxic", "texts"])


def _extract_features(
    batches: Iterable[pa.RecordBatch], oof_lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for fold, _, rows in _split_by_fold_and_label(batches):
        features = np.vstack(
            [
                NormalizedWords(block).features(oof_lexicons[fold])
                for block in iter_text_blocks(rows["text"])
            ]
        )
        packed = pack(features.ravel(), np.arange(len(rows) + 1) * features.shape[1])
        yield rows.select(["ticket", "fold", "toxic"]).append_column("features", packed)


def _split_by_fold_and_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        group_keys = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for group_key in np.unique(group_keys).tolist():
            yield *divmod(group_key, 2), batch.filter(group_keys == group_key)
