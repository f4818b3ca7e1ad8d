"""Flags, ratios and constant arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("bigint")


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change (0 if unchanged), or null if ``before`` is 0."""
    return try_divide(after - before, before) * 100


def rebase_to_100(value: Column, base: Column) -> Column:
    """Convert ``value`` to an index where ``base`` is exactly 100. Return null if ``base`` is 0."""
    return try_divide(value, base) * 100


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def constant_array(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def without_whole_stage_codegen(sql: str) -> str:
    """Wrap a SQL expression in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen fuses a wide projection and adjacent operators into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A projection containing a lambda is not fused and is split into methods below that limit.
    """
    return f"get(transform(array({sql}), same -> same), 0)"
