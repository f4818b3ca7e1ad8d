"""Jobs that ingest source files into the raw zone and clean them into the silver zone."""

import logging
from functools import partial
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from wardlens.columns import SALE_COLUMNS, YEAR
from wardlens.functions.text import leading_year
from wardlens.operators.merging import union_with_label
from wardlens.plans import cleaning, ingest
from wardlens.sources import workbooks
from wardlens.sources.files import read_folder
from wardlens.sources.layouts import GUEST_SHEET
from wardlens.sources.tables import Table, Warehouse
from wardlens.staging import run_concurrently, materialize

log = logging.getLogger(__name__)

# The raw sales table is partitioned by this derived column, so that each year can be overwritten independently.
PERIOD_YEAR = "period_year"

_MAX_LOGGED_FINDINGS = 20


class Deliveries(NamedTuple):
    """Source folders, with each field named after its target table."""

    transactions: str
    residents: str
    guests: str
    lodgings: str


SUBJECTS = Deliveries._fields


class NumericParseError(ValueError):
    """Raised when strict cleaning finds values that cannot be parsed as numbers."""


def store_raw_sales(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the raw sales table with ``raw`` and return its rows."""
    with_year = raw.select(
        *ingest.RAW_SALE_COLUMNS,
        leading_year(col("transaction_period")).alias(PERIOD_YEAR),
    )
    return (
        warehouse.raw("transactions")
        .replace(with_year, partition_by=PERIOD_YEAR)
        .drop(PERIOD_YEAR)
    )


def load_sales(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw sales table from ``folder``. Any invalid file fails the load and leaves the table unchanged."""
    return store_raw_sales(
        warehouse, ingest.parse_raw_sales(read_folder(warehouse.spark, folder))
    )


def load_residents(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw residents table from a folder of yearly files."""
    files = read_folder(warehouse.spark, folder)
    report_rejected_resident_files(warehouse, files)
    return warehouse.raw("residents").replace(ingest.raw_residents(files))


def report_rejected_resident_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Log the files that yield no wards because of header drift, and record them in ``rejected_resident_files``."""
    rejected = warehouse.raw("rejected_resident_files").replace(
        ingest.find_resident_files_without_wards(files)
    )
    log_findings(rejected, "rejected resident files")


def load_lodgings(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw lodgings table from a folder of register files."""
    return warehouse.raw("lodgings").replace(
        ingest.raw_lodgings(read_folder(warehouse.spark, folder))
    )


def load_guests(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw guests table from a folder of workbooks, recording invalid ones in ``rejected_workbooks``."""
    rows = workbooks.parse_sheet_rows(read_folder(warehouse.spark, folder), GUEST_SHEET)
    prefecture_rows = materialize(ingest.filter_prefecture_rows(rows))
    rejected = warehouse.raw("rejected_workbooks").replace(
        workbooks.get_rejected_files(prefecture_rows)
    )
    log_findings(rejected, "rejected workbooks")
    return warehouse.raw("guests").replace(ingest.raw_guests(prefecture_rows))


def index_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return every cell in a folder of workbooks, recording unreadable files in ``unreadable_workbooks``."""
    rows = materialize(workbooks.parse_sheet_rows(read_folder(warehouse.spark, folder)))
    unreadable = warehouse.raw("unreadable_workbooks").replace(
        workbooks.get_rejected_files(rows)
    )
    log_findings(unreadable, "unreadable workbooks")
    return workbooks.explode_cells(rows)


def clean_sales(
    warehouse: Warehouse, raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the silver sales table and log the numeric parse error counts observed during the write.

    If ``strict``, errors are counted up front, and any error fails the job before anything is written.
    """
    if strict and any(
        (
            error_counts := raw.agg(*cleaning.unparseable_count_columns())
            .first()
            .asDict()
        ).values()
    ):
        raise NumericParseError(_summarise_parse_errors(error_counts))
    metrics = Observation()
    cleaned = cleaning.clean_sales(
        raw.observe(metrics, *cleaning.unparseable_count_columns())
    )
    stored = warehouse.silver("transactions").replace(cleaned, partition_by=YEAR)
    log.log(
        logging.WARNING if any(metrics.get.values()) else logging.INFO,
        _summarise_parse_errors(metrics.get),
    )
    return stored.select(*SALE_COLUMNS)


def clean_residents(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean ``raw`` and overwrite the silver residents table."""
    return warehouse.silver("residents").replace(cleaning.clean_residents(raw))


def clean_guests(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean ``raw`` and overwrite the silver guests table."""
    return warehouse.silver("guests").replace(cleaning.clean_guests(raw))


def count_facilities(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the silver lodgings table with facility counts per ward."""
    return warehouse.silver("lodgings").replace(cleaning.count_facilities(raw))


def rebuild_subject(
    warehouse: Warehouse, subject: str, folder: str, strict: bool = False
) -> None:
    """Reload the raw table for one of the ``SUBJECTS`` from ``folder``, then rebuild its silver table from it."""
    load, clean = {
        "transactions": (load_sales, partial(clean_sales, strict=strict)),
        "residents": (load_residents, clean_residents),
        "guests": (load_guests, clean_guests),
        "lodgings": (load_lodgings, count_facilities),
    }[subject]
    clean(warehouse, load(warehouse, folder))


def rebuild(
    warehouse: Warehouse, source_paths: Deliveries, strict: bool = False
) -> None:
    """Run a full refresh of all four raw and all four silver tables.

    Each table is swapped in only once fully written and depends only on the source files, so the job is idempotent:
    rerun it to recover from a failure.
    """
    folders = source_paths._asdict().items()
    run_concurrently(
        warehouse.spark,
        *(partial(rebuild_subject, warehouse, *source, strict) for source in folders),
    )


def compute_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return ``row_count`` and ``null_cells`` for the eight stored tables, by ``zone_name`` and ``subject``."""

    def profile_table(table: Table) -> DataFrame:
        df = table.read().drop(PERIOD_YEAR)
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        )

    stats_by_zone = {
        zone: union_with_label(
            {subject: profile_table(get_table(subject)) for subject in SUBJECTS},
            "subject",
        )
        for zone, get_table in {
            "raw": warehouse.raw,
            "silver": warehouse.silver,
        }.items()
    }
    return union_with_label(stats_by_zone, "zone_name")


def recover_tables(warehouse: Warehouse) -> None:
    """Register raw and silver tables from earlier runs that are missing from this session's catalog."""
    for subject in SUBJECTS:
        warehouse.raw(subject).recover()
        warehouse.silver(subject).recover()


def register_raw_views(warehouse: Warehouse) -> None:
    """Register the raw tables as ``raw_<subject>`` temp views, so that SQL files do not depend on the zone's name."""
    for subject in SUBJECTS:
        if warehouse.raw(subject).exists():
            warehouse.raw(subject).read().createOrReplaceTempView(f"raw_{subject}")


def materialize_sql_file(sql_file: str | Path, target: Table) -> DataFrame:
    """Overwrite ``target`` with the result of the single Spark SQL query in a UTF-8 file, and return its rows."""
    query = Path(sql_file).read_text(encoding="utf-8-sig")
    # DESCRIBE QUERY rejects anything but a query. Without this check, Spark would execute commands such as DROP TABLE.
    target.spark.sql(f"DESCRIBE QUERY\n{query}")
    return target.replace(target.spark.sql(query))


def log_findings(findings: DataFrame, description: str) -> None:
    """Log a warning with the count and first few rows of the stored ``findings``, if there are any."""
    if examples := findings.take(_MAX_LOGGED_FINDINGS):
        count = (
            len(examples) if len(examples) < _MAX_LOGGED_FINDINGS else findings.count()
        )
        log.warning(
            "%d %s, including: %s",
            count,
            description,
            "; ".join(": ".join(row) for row in examples),
        )


def _summarise_parse_errors(error_counts: dict[str, int]) -> str:
    by_column = {name: count for name, count in sorted(error_counts.items()) if count}
    return f"{sum(by_column.values())} unreadable numbers in the raw sales: {by_column}"
