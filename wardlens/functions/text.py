"""Expressions for parsing numbers and place names from source text."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, substr, when

# ASCII digits only; 18 digits always fit in a bigint. Unlike $, \z rejects a trailing newline.
_WHOLE_NUMBER = r"\A *[0-9]{1,18} *\z"
_SIGNED_NUMBER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"

WARD_SUFFIX = "区"


def whole_number(text: Column) -> Column:
    """Parse an unsigned integer, optionally padded with spaces, as a bigint. Return null for anything else."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def signed_number(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint. Return null for anything else."""
    return when(text.rlike(_SIGNED_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal as a double. Return null for anything else, including castable strings like ``NaN``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def leading_year(text: Column) -> Column:
    """Parse the year from the first four characters, as in ``1998年`` or ``2017_counts.csv``."""
    return whole_number(text.substr(1, 4))


def drop_leading(text: Column, num_chars: int) -> Column:
    """Remove the first ``num_chars`` characters from ``text``."""
    return substr(text, lit(num_chars + 1))


def extract_ward(address: Column, prefix_length: int) -> Column:
    """Extract the ward name: the text after a fixed-length prefix, up to and including the first 区.

    Return null if the address has no 区, or has one before the prefix's last character.
    """
    suffix_pos = instr(address, WARD_SUFFIX)
    return when(
        suffix_pos >= prefix_length,
        substr(address, lit(prefix_length + 1), suffix_pos - prefix_length),
    )
