"""Turn raw documents into training tokens, removing toxic text, boilerplate, near-duplicates and contamination.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last preserve the
input columns, including extra ones. No stage drops a document for having a null id, a null in another column or a
very long text, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wardlens.llm import bpe
from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jaccard_join import JaccardJoin
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.tables import read_corpus_table, read_training_labels
from wardlens.llm.toxicity import fit_toxicity_model
from wardlens.staging import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model fitted on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return model.drop_toxic(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null, and duplicate rows count as one document.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Documents with no words never match, so they are all kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the original text).

    Existing columns with these names are overwritten. All rows are kept; null or empty text yields no tokens.
    """
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(), decoded_col="round_trips")
    matches_text = col("round_trips") == coalesce("text", lit(""))
    return encoded_df.withColumns(
        {"round_trips": matches_text, "n_tokens": size("token_ids").cast("long")}
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage has
    consumed it. Losing an executor therefore requires recomputing at most part of one stage.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
