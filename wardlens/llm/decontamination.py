"""Detect benchmark contamination in training documents using a persisted positional inverted index.

The index is partitioned by document into segments of a few megabytes. A frequent word therefore has a short posting
list per segment instead of one huge list, and each phrase is matched within a single task. An index can be reused
across benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.arrays import changes, release_memory
from wardlens.llm.joins import (
    enrich_documents,
    document_key,
    is_small,
    salted_join,
    join_lookup,
)
from wardlens.llm.postings import (
    TEXT_START,
    Segment,
    tokenize_for_index,
    build_posting_lists,
)
from wardlens.llm.texts import TextBlock, map_text_blocks, iter_text_blocks
from wardlens.staging import materialize, materialize_with_cleanup

SEGMENT_BYTES = 8 << 20

# Larger benchmarks are split into blocks of items, so that no task has to hold the whole benchmark in memory.
WINDOWS_PER_BLOCK = 200_000

# When the benchmark is too large to broadcast, each term's posting lists are salted across this many tasks.
SALT_BUCKETS_PER_TERM = 64

_LOCATION_KEY = ["segment", "ordinal"]
_SPAN_SCHEMA = pa.schema(
    {"ordinal": pa.int64(), "exact": pa.bool_(), "start": pa.int64(), "end": pa.int64()}
)

# Sentinel term that selects the first row of a segment. Words never contain spaces, so it cannot collide with one.
_SEGMENT_START = b" "


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index over the words of a corpus.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts are never truncated,
    and null text has no words. Each row is a separate document, including duplicates and rows with a null id. Columns
    other than the id and the text are ignored. An empty corpus or benchmark produces no matches.

    ``table`` holds two row types, so that both are written in one pass over the corpus: a segment's posting lists
    (``term``, ``frequency``, ``positions``) and its documents (``ordinal``, ``doc_id``, ``text_hash``, ``n_words``).
    ``as_written`` means that ``table`` is a direct scan of the files written by ``build``. In those files a segment's
    rows are contiguous, from its first document to the ``TEXT_START`` posting list, so it can be searched map-side.
    """

    table: DataFrame
    as_written: bool = False

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index the documents without a shuffle, writing to a new ``folder`` or, by default, to scratch space."""
        keyed = documents.select(
            *document_key(id_col, text_col), col(text_col).cast("string").alias("text")
        )
        schema = (
            f"doc_id {keyed.dtypes[0][1]}, text_hash long, segment long, ordinal long, n_words long, "
            "term binary, frequency long, positions binary"
        )
        index_rows = keyed.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), schema
        )
        if folder is None:
            return cls(materialize(index_rows), as_written=True)
        index_rows.write.parquet(folder)
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Load the index that ``build`` wrote to ``folder``. If its rows were reordered, use the constructor instead."""
        return cls(spark.read.parquet(folder), as_written=True)

    def matches(
        self, benchmark: DataFrame, window_words: int = 10, slop: int = 0
    ) -> DataFrame:
        """Find document passages that match windows of the benchmark items (``item_id``, ``text``).

        A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A match is either
        ``exact`` or a proximity match: the same words in order, with up to ``slop`` intervening words in total. Returns
        ``doc_id``, ``item_id``, ``exact``, ``start`` and ``end`` (word offsets, end exclusive). Adjoining matches of
        the same item and match type are merged.
        """
        passages = self._passages(benchmark, window_words, slop)
        return passages.join(self._documents, _LOCATION_KEY).select(
            "doc_id", "item_id", "exact", "start", "end"
        )

    def contamination(
        self, benchmark: DataFrame, window_words: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``item_ids`` for each document.

        ``n_hit`` counts the words covered by ``matches``, and ``item_ids`` is deduplicated. Items with a null id count
        towards ``n_hit`` but are omitted from ``item_ids``.
        """
        preceding = (
            Window.partitionBy(*_LOCATION_KEY)
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_hit = greatest(
            col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
        )
        hits = (
            self._passages(benchmark, window_words, slop)
            .withColumn("newly_hit", newly_hit)
            .groupBy(*_LOCATION_KEY)
            .agg(
                F.sum("newly_hit").alias("n_hit"),
                array_sort(collect_set("item_id")).alias("item_ids"),
            )
        )
        defaults = {
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": coalesce("item_ids", array()),
        }
        return (
            self._documents.join(hits, _LOCATION_KEY, "left")
            .drop(*_LOCATION_KEY)
            .withColumns(defaults)
        )

    @property
    def _documents(self) -> DataFrame:
        return self.table.where(isnotnull("ordinal")).select(
            *_LOCATION_KEY, "doc_id", "text_hash", "n_words"
        )

    def _passages(
        self, benchmark: DataFrame, window_words: int, slop: int
    ) -> DataFrame:
        if window_words < 1 or slop < 0:
            raise ValueError(
                "window_words must be positive and slop must not be negative"
            )
        windows = materialize(_benchmark_windows(benchmark, window_words))
        n_blocks = windows.count() // WINDOWS_PER_BLOCK + 1
        windows = self._anchored(windows, n_blocks)
        terms = explode(concat("words", lit([_SEGMENT_START, TEXT_START]))).alias(
            "term"
        )
        required_terms = materialize(windows.select("block", terms).distinct())
        queries = required_terms.unionByName(windows, allowMissingColumns=True)
        if self.as_written and n_blocks == 1 and is_small(queries):
            return self._search_in_place(queries, slop)
        return _search_shuffled(
            self._with_terms(required_terms), self._with_terms(windows), slop
        )

    def _search_in_place(self, queries: DataFrame, slop: int) -> DataFrame:
        """Search segments map-side, shuffling only those that span multiple file splits.

        ``queries`` must be small enough to broadcast. It holds the windows keyed by their rarest ``term``, plus a row
        with null ``words`` for each required term.
        """
        term = (
            when(col("ordinal") == 0, lit(_SEGMENT_START))
            .otherwise(col("term"))
            .alias("term")
        )
        split = xxhash64("file_path", "file_block_start").alias("split")
        positions = when(isnull("words"), col("positions")).alias("positions")
        joined = (
            self.table.select(
                "segment",
                term,
                "positions",
                "_metadata.file_path",
                "_metadata.file_block_start",
            )
            .join(broadcast(queries), "term")
            .select("segment", split, "block", "term", positions, "item_id", "words")
        )
        results = materialize(
            joined.mapInArrow(
                lambda batches: _search_complete_segments(batches, slop),
                _schema_with_span(joined),
            )
        )
        local_matches = results.where(isnotnull("ordinal"))
        shuffled_matches = _search_shuffled(
            results.where(isnotnull("positions")),
            results.where(isnotnull("words")),
            slop,
        )
        return local_matches.select(*shuffled_matches.columns).union(shuffled_matches)

    def _with_terms(self, stored: DataFrame, how: str = "inner") -> DataFrame:
        """Join posting lists to benchmark rows. The join is salted because common terms occur in every segment."""
        return salted_join(
            self.table, stored, "term", "segment", SALT_BUCKETS_PER_TERM, how
        )

    def _anchored(self, windows: DataFrame, n_blocks: int) -> DataFrame:
        """Key each window by its rarest ``term`` to prune segments, dropping windows with a word not in the index."""
        window_terms = windows.withColumn("term", explode(array_distinct("words")))
        terms = materialize(window_terms.select("term").distinct())
        postings = self._with_terms(terms, "left_semi")
        frequencies = postings.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        return materialize(
            join_lookup(window_terms, frequencies, "term", spread_by="words")
            .groupBy("item_id", "words")
            .agg(F.min(struct("frequency", "term")).alias("rarest"))
            .where(isnotnull("rarest.frequency"))
            .select(
                "item_id",
                "words",
                "rarest.term",
                pmod(xxhash64("item_id"), lit(n_blocks)).alias("block"),
            )
        )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``PositionalIndex.contamination`` on a temporary index that is deleted afterwards."""

    def measure() -> DataFrame:
        index = PositionalIndex.build(documents, id_col=id_col, text_col=text_col)
        return index.contamination(benchmark, window_words, slop)

    return materialize_with_cleanup(measure)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns and any duplicate rows."""
    report = measure_contamination(
        documents, benchmark, window_words, slop, id_col, text_col
    )
    contaminated = materialize(
        report.where("n_hit > 0").select("doc_id", "text_hash").distinct()
    )
    return enrich_documents(
        documents,
        contaminated,
        lambda rows, match: rows.where(match.isNull()),
        id_col,
        text_col,
    )


def _build_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        keys = pa.table(batch.drop_columns("text"))
        for block in iter_text_blocks(batch["text"], segment_bytes):
            yield from _segment(
                next(segment_ids), keys[: len(block)], block
            ).to_batches()
            keys = keys[len(block) :]
            release_memory()


def _segment(number: int, keys: pa.Table, block: TextBlock) -> pa.Table:
    words = tokenize_for_index(block)
    documents = keys.append_column("ordinal", [np.arange(len(block))]).append_column(
        "n_words", [words.counts]
    )
    rows = pa.concat_tables(
        [documents, pa.table(build_posting_lists(words))], promote_options="default"
    )
    return rows.add_column(len(keys.columns), "segment", [np.full(len(rows), number)])


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def tokenize(block: TextBlock) -> pa.Array:
        words = tokenize_for_index(block)
        return pa.ListArray.from_arrays(words.bounds, words.spellings())

    items = benchmark.select(
        "item_id",
        map_text_blocks(tokenize, "array<binary>", col("text")).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return items.select("item_id", windows.alias("words"))


def _schema_with_span(rows: DataFrame) -> StructType:
    return StructType([*rows.schema, *from_arrow_schema(_SPAN_SCHEMA)]).toNullable()


def _search_shuffled(postings: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Cogroup posting lists and windows by segment and block, then search each group. Requires a shuffle."""
    cogrouped = (
        postings.select("segment", "block", "term", "positions")
        .groupBy("segment", "block")
        .cogroup(
            probes.selectExpr(
                "segment AS target", "block AS part", "item_id", "words"
            ).groupBy("target", "part")
        )
    )
    schema = _schema_with_span(probes.select("segment", "item_id"))
    return cogrouped.applyInArrow(
        lambda group_postings, group_probes: _search(
            group_postings, group_probes, slop
        ),
        schema,
    )


def _search_complete_segments(
    batches: Iterable[pa.RecordBatch], slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield matching passages for segments contained in a single file split. Other rows pass through."""
    for rows in _segment_runs(batches):
        empty_output = pa.schema([*rows.schema, *_SPAN_SCHEMA]).empty_table()
        terms, splits = rows["term"], rows["split"]
        if (
            terms[0].as_py() == _SEGMENT_START
            and terms[-1].as_py() == TEXT_START
            and splits[0] == splits[-1]
        ):
            rows = _search(
                rows.filter(rows["positions"].is_valid()),
                rows.filter(rows["words"].is_valid()),
                slop,
            )
        yield from pa.concat_tables(
            [empty_output, rows], promote_options="default"
        ).to_batches()


def _segment_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same segment id."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(changes(batch["segment"].to_numpy())), len(batch)]
        )
    )
    for _, run in groupby(chunks, lambda chunk: chunk["segment"][0].as_py()):
        yield pa.Table.from_batches(run)


def _search(postings: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    segment = Segment(postings)
    items = probes["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_idx, exact, start, end = segment.passages(
        probes["words"].combine_chunks(), items.indices.to_numpy(), slop
    ).T
    ordinal = segment.text_at(start)
    return pa.table(
        {
            "segment": np.full(len(item_idx), postings["segment"][0].as_py()),
            "item_id": items.dictionary.take(item_idx),
            "ordinal": ordinal,
            "exact": exact == 1,
            "start": start - segment.text_starts[ordinal],
            "end": end - segment.text_starts[ordinal],
        }
    )
