"""Catalog tables that are replaced by writing a new version and then atomically swapping it in."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardlens.filesystem import ClusterPath
from wardlens.session import with_session_conf
from wardlens.sources.versions import VersionedFolder

# Subdirectory of a table version that holds the versions of its replaced partitions.
_REPLACED = "_replaced"

# Maximum concurrent partition writers per task, each buffering one row group. Beyond this, Spark falls back to sorting.
_MAX_OPEN_PARTITIONS = 48
_ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """A Parquet table in a zone (a database), optionally partitioned by one integer column.

    Each version is a separate external table, and the table name is a view over the current one. Swapping versions is
    therefore a single catalog operation, even if their schemas or partitioning differ.

    A missing zone is created in a directory of the same name under ``root``, or under the session's warehouse
    directory if ``root`` is unset. No operation deletes data files.
    """

    spark: SparkSession
    zone: str
    name: str
    root: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", str(self), re.ASCII):
            raise ValueError(
                f"Zone and table names consist of letters, digits and underscores, unlike {self}"
            )

    def __str__(self) -> str:
        return f"{self.zone}.{self.name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        return self.spark.table(str(self))

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the new table. Readers see the old data until the write ends."""
        previous_table = self._current_table()
        location = self._versions().save(_build_writer(df, partition_by))
        self._switch(previous_table, self._register(location, df.schema, partition_by))
        return self.read()

    def replace_partition(self, df: DataFrame, column: str, value: int) -> None:
        """Replace one partition with ``df`` in a single location update, leaving other partitions unchanged."""
        table = self._current_table()
        if table is None:
            raise LookupError(f"There is no table {self} to replace a part of")
        versions = VersionedFolder(
            self.spark,
            f"{self._details(table)['Location']}/{_REPLACED}/{column}={value:d}",
        )
        self._move_partition(table, column, value, versions.replace(df.drop(column)))

    def recover(self) -> None:
        """Register the table from its existing data files, if any, when it is missing from the catalog.

        Without a metastore, this is needed in every new session.
        """
        location = None if self.exists() else self._versions().current_location()
        entries = ClusterPath(self.spark, location).child_names() if location else []
        if all(name.startswith(("_", ".")) for name in entries):
            return
        partition_col = next(
            (name.partition("=")[0] for name in entries if "=" in name), None
        )
        stored_df = self.spark.read.parquet(location)
        schema = (
            stored_df.drop(partition_col).schema.add(partition_col, "long")
            if partition_col
            else stored_df.schema
        )
        table = self._register(location, schema, partition_col)
        replaced_dir = ClusterPath(self.spark, location) / _REPLACED
        for name in replaced_dir.child_names():
            if partition_location := VersionedFolder(
                self.spark, str(replaced_dir / name)
            ).current_location():
                self._move_partition(
                    table,
                    partition_col,
                    int(name.partition("=")[2]),
                    partition_location,
                )
        self._switch(None, table)

    def _register(
        self, location: str, schema: StructType, partition_by: str | None
    ) -> str:
        """Register a stored version as an external table and return its generated name."""
        table = f"{self}_{uuid.uuid4().hex}"
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet"
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {table} {table_ddl} {partition_clause} LOCATION {_quote_sql_string(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)
        return table

    def _switch(self, previous_table: str | None, new_table: str) -> None:
        self.spark.sql(
            f"{'ALTER' if previous_table else 'CREATE'} VIEW {self} AS SELECT * FROM {new_table}"
        )
        if previous_table:
            self.spark.sql(f"DROP TABLE IF EXISTS {previous_table}")

    def _current_table(self) -> str | None:
        """Return the view's backing table, if any. Raise for a table or view that this class did not create."""
        if not self.exists():
            return None
        match = re.fullmatch(
            rf"SELECT \* FROM ({self}_\w{{32}})",
            self._details(str(self)).get("View Text", ""),
            re.I,
        )
        if match is None:
            raise ValueError(
                f"{self} was made by something else; replacing it would destroy it"
            )
        return match[1]

    def _move_partition(
        self, table: str, column: str, value: int, location: str
    ) -> None:
        partition_spec = f"PARTITION (`{column}` = {value:d})"
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_sql_string(location)}"
        )
        self.spark.sql(
            f"ALTER TABLE {table} {partition_spec} SET LOCATION {_quote_sql_string(location)}"
        )
        self.spark.catalog.refreshTable(table)

    def _versions(self) -> VersionedFolder:
        """Return the table's versioned data directory, creating the zone if it does not exist."""
        location_clause = ""
        if self.root:
            location_clause = f"LOCATION {_quote_sql_string(str(ClusterPath(self.spark, self.root).qualified() / self.zone))}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.zone} {location_clause}")
        zone_dir = unquote(self.spark.catalog.getDatabase(self.zone).locationUri)
        return VersionedFolder(self.spark, f"{zone_dir}/{self.name}")

    def _details(self, name: str) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }


@dataclass(frozen=True)
class Warehouse:
    """The two warehouse zones: raw for source data as received, and silver for cleaned data."""

    spark: SparkSession
    root: str | None = None
    raw_zone: str = "raw"
    silver_zone: str = "silver"

    def raw(self, table_name: str) -> Table:
        return Table(self.spark, self.raw_zone, table_name, self.root)

    def silver(self, table_name: str) -> Table:
        return Table(self.spark, self.silver_zone, table_name, self.root)


def _build_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    """Build a Parquet writer that skips Spark's default sort by partition, which spills on large tables."""
    if not partition_by:
        return df.write.format("parquet")
    unsorted_df = with_session_conf(
        df, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_PARTITIONS}
    )
    return (
        unsorted_df.write.format("parquet")
        .option("parquet.block.size", _ROW_GROUP_BYTES)
        .partitionBy(partition_by)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
