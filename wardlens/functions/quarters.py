"""Calendar quarters as dates and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_date


def quarter_start(year: Column, quarter: Column) -> Column:
    """Return the first day of the quarter."""
    return make_date(year.cast("int"), (quarter * 3 - 2).cast("int"), lit(1))


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2014Q2``."""
    return concat(year.cast("string"), lit("Q"), quarter.cast("string"))
