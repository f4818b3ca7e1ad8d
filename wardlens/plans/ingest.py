"""Parse source files into the four raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    rint,
    try_add,
    when,
)

from wardlens.columns import GUESTS, RESIDENT_COUNTS, WARD
from wardlens.functions.hashing import stable_id
from wardlens.functions.text import decimal_number, leading_year, signed_number
from wardlens.sources import layouts
from wardlens.sources.csv_records import parse_csv_records
from wardlens.study import PREFECTURE

RAW_SALE_COLUMNS = ("id", *layouts.SALE_FILES.names)

# Label of the totals row at the end of a resident file.
TOTAL_ROW_MARKER = "合計"


def parse_raw_sales(files: DataFrame) -> DataFrame:
    """Parse the sale files into string columns with English names and add a deterministic ``id``.

    The id is derived from the file name and record number, so duplicate records get distinct ids that are stable across
    reloads. It includes the period because a reissued file may reuse the name of a file whose other years are retained.
    """
    record_id = stable_id(
        col("file_name"), col("record_no").cast("string"), col("transaction_period")
    )
    records = parse_csv_records(files, layouts.SALE_FILES)
    return records.select(
        record_id.alias("id"), *map(_empty_as_null, layouts.SALE_FILES.names)
    )


def parse_resident_records(files: DataFrame) -> DataFrame:
    """Parse the ward rows of the yearly resident files into a common schema, with ``file_name`` and ``record_no``.

    If a file has no total column, the total falls back to the sum of the male and female counts.
    """
    counts = {name: signed_number(col(name)) for name in RESIDENT_COUNTS}
    fallback_total = try_add(
        counts["foreign_male_counts"], counts["foreign_female_counts"]
    )
    counts["total_counts"] = when(isnull("total_counts"), fallback_total).otherwise(
        counts["total_counts"]
    )
    return (
        parse_csv_records(files, layouts.RESIDENT_FILES)
        .filter((col(WARD) != "") & ~col(WARD).contains(TOTAL_ROW_MARKER))
        .withColumns({**counts, "survey_year": leading_year(col("file_name"))})
    )


def raw_residents(files: DataFrame) -> DataFrame:
    """Parse foreign resident counts by ward and year."""
    return parse_resident_records(files).drop("file_name", "record_no")


def find_resident_files_without_wards(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``problem`` for resident files whose records are dropped for lacking a ward column."""
    dropped_counts = (
        parse_csv_records(files, layouts.RESIDENT_FILES)
        .filter(isnull(WARD))
        .groupBy("file_name")
        .count()
    )
    problem = format_string(
        f"no column {layouts.RESIDENT_FILES.header[0]} for its %d records", "count"
    )
    return dropped_counts.select("file_name", problem.alias("problem"))


def raw_lodgings(files: DataFrame) -> DataFrame:
    """Parse the lodging register. Non-numeric coordinates become null."""
    return parse_csv_records(files, layouts.LODGING_FILES).select(
        *map(_empty_as_null, ["industry", "facility_name", "facility_location"]),
        *(decimal_number(col(name)).alias(name) for name in ("latitude", "longitude")),
    )


def filter_prefecture_rows(
    sheet_rows: DataFrame, prefecture: str = PREFECTURE
) -> DataFrame:
    """Keep sheet rows that are labelled with ``prefecture`` or that report a file error."""
    return sheet_rows.filter(
        _cell(layouts.GUEST_REGION_COLUMN)["text"].contains(prefecture)
        | isnotnull("problem")
    )


def raw_guests(prefecture_rows: DataFrame) -> DataFrame:
    """Parse yearly foreign guest counts from ``filter_prefecture_rows``. Suppressed or fractional counts are null."""
    count = _cell(layouts.GUEST_COUNT_COLUMN)["number"]
    return prefecture_rows.filter("problem IS NULL").select(
        leading_year(col("file_name")).alias("survey_year"),
        _cell(layouts.GUEST_REGION_COLUMN)["text"].alias("facility_location"),
        when(count == rint(count), count.try_cast("bigint")).alias(GUESTS),
    )


def _cell(column_index: int) -> Column:
    return col("cells")[column_index]


def _empty_as_null(name: str) -> Column:
    return expr(f"nullif({name}, '') AS {name}")
