"""Remove boilerplate lines shared by many documents, using only built-in Spark functions."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from wardlens.llm.joins import enrich_documents, document_key, join_lookup
from wardlens.staging import materialize, materialize_with_cleanup


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_key_length: int = 1,
    with_counts: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every occurrence of each line whose key appears in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased; lines with
    keys shorter than ``min_key_length`` are always kept. Keys are compared by 128-bit hash, so finding duplicates
    shuffles only hashes and positions, and each text is shuffled at most once, for reassembly.

    Returns every row with the remaining lines in ``text_col``. ``with_counts`` adds ``n_lines`` (before dropping) and
    ``n_dropped``, overwriting any columns with those names. A null or empty text counts as one empty line and is left
    unchanged; a text whose lines are all dropped becomes empty. Texts are never truncated. Documents are counted by
    distinct id, so rows with the same id count once, as do all rows with a null id; each row is still rewritten from
    its own text. Empty input returns an empty result.
    """
    keyed_docs = documents.select(
        *document_key(id_col, text_col), col(text_col).cast("string").alias("text")
    )
    positions = materialize_with_cleanup(
        lambda: _positions_to_drop(keyed_docs, min_documents, min_key_length)
    )
    reassemble = partial(_reassemble_text, text_col=text_col, with_counts=with_counts)
    return enrich_documents(documents, positions, reassemble, id_col, text_col)


def _positions_to_drop(
    keyed_docs: DataFrame, min_documents: int, min_key_length: int
) -> DataFrame:
    lines = materialize(
        keyed_docs.select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .select(
            "doc_id",
            "text_hash",
            "position",
            _key_hash(col("line"), min_key_length).alias("key"),
        )
    ).filter(isnotnull("key"))
    repeated_keys = (
        lines.groupBy("key")
        .agg(count_distinct(struct("doc_id")).alias("n_documents"))
        .filter(col("n_documents") >= min_documents)
    )
    line_id = struct("doc_id", "text_hash", "position")
    lines_to_drop = join_lookup(lines, repeated_keys, "key", spread_by=line_id).filter(
        isnotnull("n_documents")
    )
    return lines_to_drop.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("positions")
    )


def _key_hash(trimmed_line: Column, min_key_length: int) -> Column:
    # ``lower`` is many times faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = length(trimmed_line) == octet_length(trimmed_line)
    ascii_lowercased = translate(
        trimmed_line, string.ascii_uppercase, string.ascii_lowercase
    )
    key = when(is_ascii, lower(trimmed_line)).otherwise(ascii_lowercased)
    return when(length(trimmed_line) >= min_key_length, unhex(md5(key)))


def _reassemble_text(
    rows: DataFrame, fact: Column, text_col: str, with_counts: bool
) -> DataFrame:
    drop_positions = fact["positions"]
    text = col(text_col).cast("string")
    all_lines = split(coalesce(text, lit("")), "\n")

    def rebuild_text(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument to split once. As a column, a pushed-down filter would re-split for each line.
    output_cols = {
        text_col: when(drop_positions.isNull(), text).otherwise(
            transform(array(all_lines), rebuild_text)[0]
        )
    }
    if with_counts:
        output_cols["n_lines"] = size(all_lines).cast("long")
        output_cols["n_dropped"] = coalesce(array_size(drop_positions), lit(0)).cast(
            "long"
        )
    return rows.withColumns(output_cols)
