"""Queries that audit, ingest and clean source files, and update stored tables."""

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.jobs import revisions, warehouse
from wardlens.operators.merging import union_with_label
from wardlens.plans import cleaning
from wardlens.queries import inputs
from wardlens.sources import layouts, workbooks
from wardlens.sources.csv_records import summarize_csv_files
from wardlens.sources.dataset import read_table
from wardlens.study import BASE_YEAR


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source CSV file's header, record count and whether its schema has drifted."""
    table_layouts = {
        "transaction_files": layouts.SALE_FILES,
        "resident_files": layouts.RESIDENT_FILES,
        "lodging_files": layouts.LODGING_FILES,
    }
    summaries = {
        name: summarize_csv_files(read_table(spark, data_dir, name), layout)
        for name, layout in table_layouts.items()
    }
    return union_with_label(summaries, "source_table")


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the non-empty cells of all readable workbooks, for searching by sheet, label or value."""
    source_dir = inputs.delivered_folder(spark, data_dir, "guest_workbooks")
    return warehouse.index_workbooks(inputs.create_temp_warehouse(spark), source_dir)


def rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that the guest count load would skip, with the rejection reason."""
    sheet_rows = workbooks.parse_sheet_rows(
        read_table(spark, data_dir, "guest_workbooks"), layouts.GUEST_SHEET
    )
    return workbooks.get_rejected_files(sheet_rows)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sale files and return the raw sales table."""
    source_dir = inputs.delivered_folder(spark, data_dir, "transaction_files")
    return warehouse.load_sales(inputs.create_temp_warehouse(spark), source_dir)


def load_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly resident files, whose layouts vary, and return the raw residents table."""
    source_dir = inputs.delivered_folder(spark, data_dir, "resident_files")
    return warehouse.load_residents(inputs.create_temp_warehouse(spark), source_dir)


def load_guest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prefecture's row from each workbook and return the raw guests table."""
    source_dir = inputs.delivered_folder(spark, data_dir, "guest_workbooks")
    return warehouse.load_guests(inputs.create_temp_warehouse(spark), source_dir)


def load_lodgings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lodging register files and return the raw lodgings table."""
    source_dir = inputs.delivered_folder(spark, data_dir, "lodging_files")
    return warehouse.load_lodgings(inputs.create_temp_warehouse(spark), source_dir)


def transaction_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable raw values that would fail cleaning in strict mode."""
    return cleaning.find_unparseable_values(
        read_table(spark, data_dir, "raw_transactions")
    )


def silver_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the silver table of typed city sales."""
    raw_sales = read_table(spark, data_dir, "raw_transactions")
    return warehouse.clean_sales(inputs.create_temp_warehouse(spark), raw_sales, strict)


def silver_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of foreign resident counts by ward and year."""
    return warehouse.clean_residents(
        inputs.create_temp_warehouse(spark),
        read_table(spark, data_dir, "raw_residents"),
    )


def silver_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of foreign guest counts and return it in ascending year order."""
    guests = warehouse.clean_guests(
        inputs.create_temp_warehouse(spark), read_table(spark, data_dir, "raw_guests")
    )
    return guests.orderBy("survey_year")


def silver_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of lodging facility counts per ward."""
    return warehouse.count_facilities(
        inputs.create_temp_warehouse(spark), read_table(spark, data_dir, "raw_lodgings")
    )


def materialize_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver sales table from the SQL file bundled with the package."""
    read_table(spark, data_dir, "raw_transactions").createOrReplaceTempView(
        "raw_transactions"
    )
    with resources.as_file(
        resources.files("wardlens.jobs") / "clean_sales.sql"
    ) as sql_file:
        return warehouse.materialize_sql_file(
            sql_file, inputs.create_temp_warehouse(spark).silver("transactions")
        )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight tables from the source files and return their size and completeness statistics."""
    target = inputs.create_temp_warehouse(spark)
    warehouse.rebuild(target, inputs.get_source_folders(spark, data_dir))
    return warehouse.compute_table_stats(target)


def replace_reissued_year(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Overwrite one year of raw sales from its source files and return the table with new rows flagged ``reissued``."""
    target = inputs.create_temp_warehouse(spark)
    warehouse.store_raw_sales(target, read_table(spark, data_dir, "raw_transactions"))
    was_replaced = revisions.replace_reissued_year(
        target, read_table(spark, data_dir, "transaction_files"), year
    )
    is_reissued = col(warehouse.PERIOD_YEAR).eqNullSafe(year) & lit(was_replaced)
    return (
        target.raw("transactions")
        .read()
        .withColumn("reissued", is_reissued)
        .drop(warehouse.PERIOD_YEAR)
    )


def upsert_resident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resident files into the silver residents table and return it with each row's merge outcome."""
    target = inputs.create_temp_warehouse(spark)
    warehouse.clean_residents(target, read_table(spark, data_dir, "raw_residents"))
    return revisions.merge_resident_revisions(
        target, read_table(spark, data_dir, "resident_files")
    )


def refresh_ward_lags(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(BASE_YEAR, 1, 1)
) -> DataFrame:
    """Build the ward-year lag table from sales received before ``cutoff``, then refresh it with later arrivals."""
    sales = cleaning.clean_sales(
        read_table(spark, data_dir, "raw_transactions"), "received_at"
    )
    before_cutoff = col("received_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    table = inputs.create_temp_warehouse(spark).silver("ward_lags")
    revisions.build_ward_lags(table, sales.filter(before_cutoff))
    return revisions.refresh_ward_lags(
        table, sales, arrivals=sales.filter(~before_cutoff)
    )
