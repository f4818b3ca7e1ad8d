"""Parquet-backed state for data too large for a state store. Each batch processes only the affected partitions."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.filesystem import ClusterPath

_PARTITION_COLUMN = "part"


class PartitionedState:
    """A state table split into a few hundred partitions by an integer column, such as a quarter number.

    Each batch attempt compacts the affected partitions and rewrites them in full to a new directory. It starts from
    the latest partitions committed by earlier batches, so retries are idempotent. Partitions written by this instance
    are deleted once a completed batch supersedes them; those from earlier runs are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_by: str):
        self._folder = ClusterPath(spark, folder)
        self._partition_by = partition_by
        self._last_batch: int | None = None
        self._current: dict[int, ClusterPath] = {}
        self._still_needed: dict[ClusterPath, set[int]] = {}

    def update(
        self,
        batch_id: int,
        changes_df: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Union ``changes_df`` with the affected partitions, apply ``compact``, then write and return the result."""
        if self._last_batch != batch_id - 1:
            self._current = self._newest_before(batch_id)
        self._remove_superseded()

        reader = changes_df.sparkSession.read.schema(changes_df.schema)
        affected_keys = [
            key for (key,) in changes_df.select(self._partition_by).distinct().collect()
        ]
        existing_keys = self._current.keys() & affected_keys
        existing_df = reader.parquet(
            *(str(_partition_path(self._current[key], key)) for key in existing_keys)
        )
        attempt_dir = self._folder / f"{batch_id:012d}-{uuid.uuid4().hex}"
        compacted_df = compact(changes_df.union(existing_df)).withColumn(
            _PARTITION_COLUMN, col(self._partition_by)
        )
        writer = compacted_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(str(attempt_dir))

        self._last_batch, self._still_needed[attempt_dir] = batch_id, set(affected_keys)
        self._current.update(dict.fromkeys(affected_keys, attempt_dir))
        return reader.parquet(
            *(str(_partition_path(attempt_dir, key)) for key in affected_keys)
        )

    def _newest_before(self, batch_id: int) -> dict[int, ClusterPath]:
        """Map each partition key to its latest committed attempt directory before ``batch_id``."""
        attempt_dirs = (
            self._folder / name
            for name in sorted(self._folder.child_names())
            if name < f"{batch_id:012d}"
        )
        return {
            int(name.partition("=")[2]): attempt_dir
            for attempt_dir in attempt_dirs
            if "_SUCCESS" in (names := attempt_dir.child_names())
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _remove_superseded(self) -> None:
        for attempt_dir, partition_keys in list(self._still_needed.items()):
            for key in [
                key for key in partition_keys if self._current.get(key) != attempt_dir
            ]:
                _partition_path(attempt_dir, key).discard()
                partition_keys.remove(key)
            if not partition_keys:
                attempt_dir.discard()
                del self._still_needed[attempt_dir]


def _partition_path(attempt_dir: ClusterPath, partition_key: int) -> ClusterPath:
    return attempt_dir / f"{_PARTITION_COLUMN}={partition_key}"
