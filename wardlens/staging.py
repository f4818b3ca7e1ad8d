"""Fault-tolerant staging of intermediate results: losing an executor causes a retry, never data loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlens.filesystem import ClusterPath

_scoped_staging_paths: ContextVar[list[ClusterPath] | None] = ContextVar(
    "stages_of_block", default=None
)


def get_staging_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging root without creating it."""
    return f"{get_staging_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the staging root that is deleted when the application exits."""
    scratch_dir = ClusterPath(spark, new_scratch_path(spark, prefix))
    scratch_dir.make_folder()
    scratch_dir.discard_at_exit()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back. The table is deleted when the application exits.

    Besides truncating the lineage, this gives the planner the actual size instead of an estimate that grows with
    the input, and enables column pruning on later reads.
    """
    spark = rows.sparkSession
    staging_path = ClusterPath(spark, new_scratch_path(spark, "stage"))
    rows.write.parquet(str(staging_path))
    staging_path.discard_at_exit()
    if (scoped_paths := _scoped_staging_paths.get()) is not None:
        scoped_paths.append(staging_path)
    return spark.read.schema(rows.schema).parquet(str(staging_path))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def kept_partitioned(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk until the context exits. Lost partitions are recomputed.

    Unlike ``materialize``, this preserves partitioning, so grouping by the same key needs no shuffle.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only knows the partitioning once the cache is populated.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows``: the source file size scaled by the selected columns' width."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data materialized in this context on exit, so it does not accumulate in long-running applications."""
    scoped_paths = []
    token = _scoped_staging_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for path in scoped_paths:
            path.discard()


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate staging tables it created."""
    outer_context = copy_context()
    with temporary_stages():
        return outer_context.run(materialize, compute())


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small stages do not leave the cluster idle, and return their results.

    The steps inherit the caller's job group and tags. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
