"""Queries that run the LLM data operators on the input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    transform,
)

from tripmart.llm import (
    decontamination,
    exact_dedup,
    extraction,
    language_model,
    mixing,
    near_dedup,
    pii,
    substring_dedup,
    toxicity,
)
from tripmart.llm.pii_examples import label_by_patterns
from tripmart.llm.pii_patterns import PII_KINDS
from tripmart.sources.inputs import table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPETITION = 2


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def hmm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on about 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(
        _read_document_texts(spark, data_dir), held_out
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the closest benchmark item."""
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(
        _read_document_texts(spark, data_dir), benchmark
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_dedup.mark_exact_duplicates(_read_document_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    copy_counts = mixing.assign_copy_counts(
        doc_sizes, mix_rates(doc_sizes, col("size"))
    )
    n_sampled = (col("copies") * col("doc.size")).alias("taken")
    return copy_counts.select(
        "doc.doc_id", "doc.size", "source_size", "target", n_sampled, "source"
    )


def mix_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute each source's target size and repetition rate using the production mix settings."""
    sources = mixing.assign_round_robin_weights(
        mixing.source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.repetition_rates(sources, MIX_SHARE, MAX_REPETITION)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID among its near duplicates."""
    groups = near_dedup.find_near_duplicates(
        _read_document_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and toxicity flag."""
    model = train_severity_model(spark, data_dir)
    return toxicity.grade_toxicity(_read_document_texts(spark, data_dir), model).drop(
        "text"
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a model that grades documents as non-toxic or mildly, moderately or severely toxic."""
    labels = table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.train(_read_document_texts(spark, data_dir), labels, toxic_levels=3)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its pattern matches."""
    docs = _read_document_texts(spark, data_dir)
    detections = pii.detect_pii(docs, pii.train_tagger(label_by_patterns(docs)))

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(col_name: str) -> Column:
        formatted = transform(
            col_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication stats and a hash of the remaining text for each document."""
    return substring_dedup.remove_duplicate_substrings(
        _read_document_texts(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
