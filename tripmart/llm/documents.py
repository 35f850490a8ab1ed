"""Document helpers shared by the operators: text handling, tokenization and document keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    split,
    struct,
    to_json,
    xxhash64,
)

from tripmart.operators.joins import join_lookup
from tripmart.scratch import materialize

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def text_hash(text: Column | str = "text") -> Column:
    return xxhash64(text_or_empty(text))


def document_key_columns() -> list[Column]:
    return [col("doc_id"), text_hash().alias("text_hash")]


def tie_breaker(doc: Column) -> Column:
    """Return a sort key for row structs that have the same text. Supports any column type."""
    return to_json(doc.withField("text", doc["text"].isNull()))


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to ``keys`` on ``DOCUMENT_KEY``."""
    same_text = text_hash(docs["text"]) == keys["text_hash"]
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``keys``, preserving all columns."""
    return _join_on_document_key(docs, keys, "left_anti")


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is in ``keys``, preserving all columns."""
    return _join_on_document_key(docs, keys, "left_semi")


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = materialize(keys.select(*DOCUMENT_KEY).distinct(), "identities")
    keyed_docs = docs.select(*document_key_columns(), struct("*").alias("doc"))
    return join_lookup(keyed_docs, distinct_keys, DOCUMENT_KEY, how).select("doc.*")


def normalized_words(text: Column | str = "text") -> Column:
    """Split text into lowercase alphanumeric tokens, so that case and punctuation are ignored."""
    return array_remove(
        split(lower(text_or_empty(text)), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )
