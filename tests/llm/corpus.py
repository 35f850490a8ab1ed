"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmart.operators.frames import create_df_from_rows
from tripmart.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é É\x00 \U0001f600",
    "Two Words",
    "a " * 20_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_stored_df(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Materialize the rows as a DataFrame backed by a few files."""
    return materialize(
        create_df_from_rows(spark, rows, StructType.fromDDL(schema)).coalesce(3), "test"
    )


def row_multiset(rows) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
