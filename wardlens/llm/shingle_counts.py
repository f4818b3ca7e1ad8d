"""Count shingle frequencies across the corpus to select each text's rarest shingles for prefix filtering.

One row per shingle would be several times the corpus size. Instead, texts are hash-partitioned into packs and shingles
into the same number of buckets. Each pack sends one binary array of counts to each bucket and receives the totals back.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.arrays import (
    sizes_to_offsets,
    pack,
    release_memory,
    batch_slices,
    unpack,
)
from wardlens.llm.shingles import PrefixFilterScheme, compute_shingle_sets
from wardlens.llm.texts import BLOCK_BYTES, TextBlock

_NODE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "shingles": pa.binary(),
        "typicality": pa.float32(),
        "indexed": pa.list_(pa.int64()),
        "probing": pa.list_(pa.int64()),
    }
)

# Each task clears its deduplication cache once it exceeds this many digests.
_MAX_SEEN_TEXTS = 500_000


def build_signature_nodes(
    texts: DataFrame, shingle_words: int, scheme: PrefixFilterScheme, n_packs: int
) -> DataFrame:
    """Return a ``node`` ID and shingle set ``size`` per digest, given ``digest``, ``length`` and binary ``text`` rows.

    Nodes that could have a near-duplicate also get ``shingles``, ``indexed`` and ``probing`` signatures, and
    ``typicality``, the mean log frequency of their shingles. These columns are null for all other nodes.
    """
    packer = _ShinglePacker(shingle_words, scheme, n_packs)
    packs = (
        texts.mapInArrow(_deduplicate_and_compress, texts.schema)
        .withColumn("pack", pmod(xxhash64("digest"), lit(n_packs)))
        .groupBy("pack")
    )
    partial_counts = packs.applyInArrow(
        lambda pack_texts: packer.tally(pack_texts),
        "pack long, bucket long, keys binary, counts binary",
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shingle_counts, "pack long, bucket long, counts binary"
    )
    cogrouped = packs.cogroup(totals.groupBy("pack"))
    return cogrouped.applyInArrow(
        lambda pack_texts, pack_totals: packer.sign(pack_texts, pack_totals),
        from_arrow_schema(_NODE_SCHEMA),
    )


@dataclass(frozen=True)
class _ShinglePacker:
    shingle_words: int
    scheme: PrefixFilterScheme
    n_buckets: int

    def tally(self, texts: pa.Table) -> pa.Table:
        """Return the pack's shingle counts, split by bucket. Even a hot shingle produces only one entry per pack."""
        counter_keys, counts = np.unique(
            self._counters(self._open(texts)[1]), return_counts=True
        )
        buckets, starts = np.unique(counter_keys >> 32, return_index=True)
        offsets = np.append(starts, len(counter_keys))
        return pa.table(
            {
                "pack": np.full(len(buckets), texts["pack"][0].as_py()),
                "bucket": buckets,
                "keys": pack(counter_keys.astype(np.uint32), offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
        )

    def sign(self, texts: pa.Table, totals: pa.Table) -> pa.Table:
        digests, shingles, sizes = self._open(texts)
        global_counts = unpack(totals.sort_by("bucket")["counts"], np.uint16)[0]
        frequencies = global_counts[
            np.unique(self._counters(shingles), return_inverse=True)[1]
        ]
        offsets = sizes_to_offsets(sizes)
        n_singletons = np.diff(sizes_to_offsets(frequencies == 1)[offsets])
        nodes = [
            {"node": node, "digest": digest, "size": size}
            for node, (digest, size) in enumerate(
                zip(digests, sizes.tolist()), start=texts["pack"][0].as_py() << 32
            )
        ]
        for i in np.flatnonzero(
            (sizes > 0) & (n_singletons <= self.scheme.may_lack(sizes))
        ):
            span = slice(offsets[i], offsets[i + 1])
            indexed, probing = self.scheme.signatures(shingles[span], frequencies[span])
            nodes[i].update(
                shingles=shingles[span].tobytes(),
                typicality=np.log(frequencies[span]).mean(),
            )
            nodes[i].update(indexed=indexed, probing=probing)
        return pa.Table.from_pylist(nodes, _NODE_SCHEMA)

    def _open(self, texts: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Decompress the pack's distinct texts and return their digests, shingles and set sizes in deterministic order."""
        release_memory()
        texts_by_digest = dict(
            zip(
                texts["digest"].to_pylist(),
                zip(texts["text"].to_pylist(), texts["length"].to_pylist()),
            )
        )
        digests = sorted(texts_by_digest)
        codec = pa.Codec("zstd")
        blocks = (
            TextBlock.of(
                [
                    codec.decompress(*texts_by_digest[digest], asbytes=True)
                    for digest in digests[batch]
                ]
            )
            for batch in batch_slices(
                [texts_by_digest[digest][1] for digest in digests], BLOCK_BYTES
            )
        )
        shingles, sizes = zip(
            *(compute_shingle_sets(block, self.shingle_words) for block in blocks)
        )
        return digests, np.concatenate(shingles), np.concatenate(sizes)

    def _counters(self, shingles: np.ndarray) -> np.ndarray:
        """Map shingles to counter keys: the bucket in the high 32 bits and the key within it in the low 32 bits.

        Rare collisions overestimate a shingle's frequency. This affects all sets equally, so it can add a few
        candidate pairs but never causes a missed match.
        """
        shift = np.uint64(32)
        bucket = ((shingles >> shift) * np.uint64(self.n_buckets)) >> shift
        return (bucket << shift | shingles & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _deduplicate_and_compress(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress texts per task before the shuffle, so heavily duplicated texts do not skew a pack."""
    seen, codec = set(), pa.Codec("zstd")
    for batch in batches:
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        new_rows = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        texts = batch["text"]
        compressed = [
            codec.compress(texts[row].as_buffer(), asbytes=True)
            for row in new_rows.values()
        ]
        deduplicated = batch.drop_columns("text").take(
            pa.array(new_rows.values(), pa.int64())
        )
        yield deduplicated.append_column("text", pa.array(compressed, texts.type))


def _sum_shingle_counts(tallies: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each pack's keys. Counts are capped at 65,535, so shingles above that rank equally."""
    keys, offsets = unpack(tallies["keys"], np.uint32)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(inverse, unpack(tallies["counts"], np.uint32)[0]).clip(
        max=np.iinfo(np.uint16).max
    )
    return tallies.select(["pack", "bucket"]).append_column(
        "counts", pack(totals.astype(np.uint16)[inverse], offsets)
    )
