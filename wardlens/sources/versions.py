"""Versioned dataset replacement that never exposes partial writes to readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardlens.filesystem import ClusterPath

_VERSION_PREFIX = "version-"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class VersionedFolder:
    """A directory with one numbered subdirectory per write. The latest committed one is the current version.

    Failed or cancelled writes do not affect readers, and a job can read the current version while writing the next.
    Older versions are retained for rollback; expiring them is left to the storage retention policy.
    """

    spark: SparkSession
    folder: str

    def next_location(self) -> str:
        """Return the path for the next version, numbered after all existing versions, committed or not."""
        return self._location(max(self._numbers(), default=0) + 1).location

    def current_location(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        newest_first = map(self._location, sorted(self._numbers(), reverse=True))
        return next(
            (
                version.location
                for version in newest_first
                if (version / _SUCCESS_MARKER).exists()
            ),
            None,
        )

    def save(self, writer: DataFrameWriter) -> str:
        """Write a new version with ``writer`` and return its path."""
        location = self.next_location()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            location
        )
        return location

    def mark_complete(self, location: str) -> None:
        """Commit a version written to ``next_location`` without ``save`` by adding its success marker."""
        (ClusterPath(self.spark, location) / _SUCCESS_MARKER).make_empty_file()

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new Parquet version and return its path."""
        return self.save(df.write.format("parquet"))

    def read(self, source_format: str = "parquet", **options) -> DataFrame:
        """Read the current version with the given reader ``options``."""
        location = self.current_location()
        if location is None:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return self.spark.read.load(location, source_format, **options)

    def _numbers(self) -> list[int]:
        names = ClusterPath(self.spark, self.folder).child_names()
        suffixes = (
            name.removeprefix(_VERSION_PREFIX)
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )
        return [int(suffix) for suffix in suffixes if suffix.isdecimal()]

    def _location(self, version: int) -> ClusterPath:
        return ClusterPath(self.spark, self.folder) / f"{_VERSION_PREFIX}{version:06d}"
