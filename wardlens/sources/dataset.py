"""Read the study's input tables from ``<name>.parquet`` in a data directory, or from separate Parquet or CSV paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.columns import RESIDENT_COUNTS
from wardlens.model.additive import CELL_SCHEMA
from wardlens.sources.layouts import SALE_FILES

_FILE_ARCHIVE_SCHEMA = "file_name string, file_bytes binary"
_RESIDENT_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in RESIDENT_COUNTS)

RAW_SALE_SCHEMA = ", ".join(f"{name} string" for name in ("id", *SALE_FILES.names))

SCHEMAS = {
    "raw_transactions": f"{RAW_SALE_SCHEMA}, received_at timestamp_ntz",
    "raw_residents": f"municipality string, {_RESIDENT_COUNTS_SCHEMA}, survey_year bigint",
    "raw_guests": "survey_year bigint, facility_location string, actual_foreign_guests bigint",
    "raw_lodgings": (
        "industry string, facility_name string, facility_location string, latitude double, longitude double"
    ),
    "geocode_replies": "search_text string, reply_json string",
    "event_calendar": "calendar_name string, municipality string, event_type string, event_year bigint, detail string",
    "price_model_terms": CELL_SCHEMA,
    "transaction_files": _FILE_ARCHIVE_SCHEMA,
    "resident_files": _FILE_ARCHIVE_SCHEMA,
    "guest_workbooks": _FILE_ARCHIVE_SCHEMA,
    "lodging_files": _FILE_ARCHIVE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_input(spark, table_path(data_dir, table_name), table_name)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from any path: Parquet, or CSV with a header for hand-maintained tables like the calendar."""
    if path.endswith(".csv"):
        return read_strict_csv(spark, path, SCHEMAS[table_name])
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_event_history(spark: SparkSession, path: str, event: str) -> DataFrame:
    """Read a single event's milestones from CSV and convert them to the event calendar schema."""
    milestones_df = read_strict_csv(
        spark,
        path,
        "municipality string, event_type string, year bigint, detail string",
    )
    return milestones_df.select(
        lit(event).alias("calendar_name"), "*"
    ).withColumnRenamed("year", "event_year")


def read_strict_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV file, failing the job if its header or value types do not match ``schema``."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
