"""Path operations on the cluster's configured file system (HDFS, an object store or a local disk)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ClusterPath:
    """Hadoop path wrapper for file operations that DataFrame readers and writers do not provide."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def qualified(self) -> ClusterPath:
        """Return the fully qualified path, including its scheme, so that every process resolves it the same way."""
        return ClusterPath(
            self.spark, self._filesystem.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._filesystem.createNewFile(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def rename_over(self, target: ClusterPath) -> None:
        """Rename this file to ``target``, overwriting it in a single operation."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        source = self.qualified()._path
        context = hadoop.FileContext.getFileContext(
            source.toUri(), self.spark._jsc.hadoopConfiguration()
        )
        context.rename(source, target.qualified()._path, options)

    def discard(self) -> None:
        """Recursively delete this folder now. Use only for temporary folders created by this run."""
        self._filesystem.cancelDeleteOnExit(self._path)
        self._filesystem.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete this folder when the application exits. Use only for temporary folders created by this run."""
        self._filesystem.deleteOnExit(self._path)

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @property
    def _filesystem(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
