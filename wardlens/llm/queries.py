"""Queries that run each corpus operator on a full table from a data directory, reducing long results to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardlens.llm import bpe
from wardlens.llm.decontamination import measure_contamination
from wardlens.llm.jaccard_join import JaccardJoin
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.neighbours import nearest_neighbours
from wardlens.llm.packing import tokenize_and_chunk, pack_chunks
from wardlens.llm.quality import fit_quality_model
from wardlens.llm.secret_scan import GENERIC_RULES, find_secrets
from wardlens.llm.tables import is_held_out, read_corpus_table, read_training_labels
from wardlens.llm.toxicity import fit_toxicity_model
from wardlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_PATTERNS,
    SiteRule,
    classify_urls,
)
from wardlens.llm.warc import WarcArchive, pages_to_records
from wardlens.staging import create_scratch_dir

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = fit_toxicity_model(documents, read_training_labels(spark, data_dir)).score(
        documents
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *_score_and_prediction_columns("toxicity"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the generic rules' findings, plus the spans found by all rules."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read back each page's payload size, digest and revisit target."""
    records = pages_to_records(read_corpus_table(spark, data_dir, "pages"))
    archived = WarcArchive.create(
        records, create_scratch_dir(spark, "archive")
    ).deduplicated()
    output_cols = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    return archived.select(col("record_id").alias("page_id"), *output_cols)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return each document's line counts and cleaned-text digest."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), with_counts=True
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item IDs."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(array_sort(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, from a model trained on the unlabelled corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_quality_model(documents)
        .score(documents)
        .select("doc_id", *_score_and_prediction_columns("quality"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(documents, bpe.Vocabulary.load(), decoded_col="decoded").select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using the site rules and falling back to the blocklist patterns."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES + BLOCKLIST_PATTERNS
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component (four-word shingle Jaccard >= 0.85)."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def build_packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token ID checksum and position in a packed sequence of at most 4,096 tokens."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), end_id=1
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _score_and_prediction_columns(score_col: str) -> list[Column]:
    return [
        col(score_col).alias("score"),
        (col(score_col) >= 0.5).cast("int").alias("predicted"),
    ]
