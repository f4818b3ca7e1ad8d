"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct

from wardlens.columns import MEDIAN_PRICE, RESIDENT_COUNTS, WARD, YEAR
from wardlens.jobs.warehouse import PERIOD_YEAR, report_rejected_resident_files
from wardlens.operators.lookups import require_unique_keys
from wardlens.operators.merging import filter_affected_groups, upsert
from wardlens.plans import cleaning, ingest, prices
from wardlens.sources.tables import Table, Warehouse
from wardlens.staging import materialize, temporary_stages


@temporary_stages()
def replace_reissued_year(warehouse: Warehouse, files: DataFrame, year: int) -> bool:
    """Overwrite one year's partition of the raw sales table from its reissued files. Return False if there are none.

    Records with other or unknown periods are quarantined in the raw table ``set_aside_<year>``. No other partition is
    read or rewritten, and the swap is an atomic catalog update, so a failure cannot lose or duplicate the year.
    """
    year_files = files.filter(col("file_name").startswith(str(year)))
    if year_files.isEmpty():
        return False
    records = materialize(ingest.parse_raw_sales(year_files))
    is_target_year = col("transaction_period").startswith(str(year)).eqNullSafe(True)
    warehouse.raw(f"set_aside_{year}").replace(records.filter(~is_target_year))
    warehouse.raw("transactions").replace_partition(
        records.filter(is_target_year), PERIOD_YEAR, year
    )
    return True


def merge_resident_revisions(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert revised resident files into the silver table and return its rows with their merge ``outcome``.

    Revisions are deduplicated by ward and year, keeping the last record of the file whose name sorts last.
    """
    report_rejected_resident_files(warehouse, files)
    keys = [WARD, "survey_year"]
    latest = max_by(struct(*RESIDENT_COUNTS), struct("file_name", "record_no")).alias(
        "counts"
    )
    revisions = (
        cleaning.clean_residents(ingest.parse_resident_records(files))
        .groupBy(*keys)
        .agg(latest)
    )
    table = warehouse.silver("residents")
    existing = require_unique_keys(table.read(), keys, str(table))
    return _write_merged(
        table, upsert(existing, revisions.select(*keys, "counts.*"), keys)
    )


@temporary_stages()
def build_ward_lags(table: Table, sales: DataFrame) -> None:
    """Overwrite ``table`` with the ward-year median prices of ``sales`` and their lags."""
    table.replace(prices.with_trading_lags(_yearly_medians(sales)))


def refresh_ward_lags(
    table: Table, sales: DataFrame, arrivals: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Incrementally update a ``build_ward_lags`` table for ``arrivals``, which ``sales`` must already include.

    Only the affected ward-years are recomputed, and if ``sales`` is partitioned by year the other partitions are
    pruned. All lags are then recomputed, since a late-arriving sale also changes those of later years. Returns the
    table's rows with their merge ``outcome``; differences within ``tolerance`` count as unchanged.
    """
    keys = [WARD, YEAR]
    existing = table.read()
    affected = filter_affected_groups(sales, arrivals, keys, YEAR)
    medians = upsert(
        existing.select(*keys, MEDIAN_PRICE), _yearly_medians(affected), keys
    ).drop("outcome")
    return _write_merged(
        table, upsert(existing, prices.with_trading_lags(medians), keys, tolerance)
    )


def _yearly_medians(sales: DataFrame) -> DataFrame:
    medians = prices.ward_year_medians(
        prices.with_unit_price(sales.filter(isnotnull(YEAR)))
    )
    return medians.select(WARD, YEAR, MEDIAN_PRICE)


def _write_merged(table: Table, merged: DataFrame) -> DataFrame:
    merged = materialize(merged)
    table.replace(merged.drop("outcome"))
    return merged
