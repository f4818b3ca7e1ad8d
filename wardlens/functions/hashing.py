"""Hash-based IDs and pseudorandom values that are deterministic across runs and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, pmod, xxhash64


def stable_id(*key_cols: Column) -> Column:
    """Return a 128-bit hex ID by hashing the columns that uniquely identify a row."""
    return md5(concat_ws("\x1f", *key_cols))


def stable_randint(key: Column, salt: str, min_value: int, max_value: int) -> Column:
    """Return a uniform integer in ``[min_value, max_value]``. Different salts give independent values."""
    return pmod(xxhash64(key, lit(salt)), lit(max_value - min_value + 1)) + min_value
