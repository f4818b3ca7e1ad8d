"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "text_hash key line position positions digest node size length first component segment ordinal term words block "
    "ticket fold toxic id vector shard rank score record head address serial repeated row _salt _parts odd.name"
).split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def make_documents_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant or null column for every internal column name, and a constant one for each of ``extra_names``."""
    constant_cols = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES[::2], *extra_names], lit("mine")
    )
    return df.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit(None).cast("string")) | constant_cols
    )


def generate_prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random sentences from stop words and synthetic words."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in is that for it was on as with".split())
        word_id = rng.randrange(vocab_size)
        return "".join(
            "bdklmnprst"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
