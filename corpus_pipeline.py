"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, resample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Filter stages return a subset of their input
rows with all columns unchanged; the mixing stage repeats rows and adds a ``copy`` column. Null text
is treated as empty, null ids and duplicate rows are handled as documented by each operator, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import (
    decontamination,
    exact_dedup,
    mixing,
    near_dedup,
    queries,
    toxicity,
)
from tripmart.scratch import materialize
from tripmart.sources.inputs import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity.drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates."""
    return near_dedup.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source's remaining documents to its target size."""
    return mixing.mix(docs, queries.mix_rates(docs, mixing.word_count()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
