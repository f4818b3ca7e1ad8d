"""CSV output for dashboards and spreadsheets: UTF-8 with a header row and RFC 4180 quoting."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

from wardlens.filesystem import ClusterPath

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}

# Round-trips ``csv_writer`` output exactly. Using a Unicode noncharacter as the null marker preserves empty strings.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT_OPTIONS,
    "multiLine": True,
    "nullValue": chr(0xFFFF),
    "mode": "FAILFAST",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves leading and trailing whitespace, which Spark trims by default."""
    return df.write.format("csv").options(
        **_CSV_DIALECT_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@dataclass(frozen=True)
class Report:
    """A single-file CSV report with a few rows per ward. ``titles`` maps column names to header labels."""

    file_name: str
    columns: Sequence[str]
    titles: Mapping[str, str]
    order: Sequence[str]

    def write(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the report in ``output_dir`` and read it back with the column names of ``df``.

        The file is written to a hidden staging directory and then renamed over the target, so a dashboard never reads
        a partial report.
        """
        spark = df.sparkSession
        sorted_df = df.repartition(1).sortWithinPartitions(*self.order)
        renamed_df = sorted_df.select(*self.columns).withColumnsRenamed(
            dict(self.titles)
        )
        target_path = ClusterPath(spark, output_dir) / self.file_name
        staging_dir = ClusterPath(spark, output_dir) / f"_draft-{uuid.uuid4().hex}"
        try:
            csv_writer(renamed_df).save(str(staging_dir))
            (part_file,) = (
                name for name in staging_dir.child_names() if name.startswith("part-")
            )
            (staging_dir / part_file).rename_over(target_path)
        finally:
            staging_dir.discard()
        written_df = (
            spark.read.schema(renamed_df.schema)
            .options(**CSV_READ_OPTIONS)
            .csv(str(target_path))
        )
        return written_df.toDF(*self.columns).select(*df.columns)
