"""Grade document toxicity using cumulative-link ordinal regression.

The features are a text's distinct words and their stems, all with non-negative weights. Longer
texts are more likely to contain a flagged word by chance, so a logarithmic length correction is
subtracted from the score. Scoring is one native Spark expression, with the weights in a hash table.
"""

import json
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    desc,
    exp,
    explode,
    flatten,
    from_json,
    lit,
    log,
    log1p,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripmart.llm import ordinal
from tripmart.llm.documents import normalized_words, text_hash, text_or_empty
from tripmart.scratch import materialize

_STEM_LENGTH = 5
_SHORT_TEXT_FEATURES = 100

# Feature selection thresholds. They exclude common words, which keeps the feature matrix sparse.
_MIN_SUPPORT = 2
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model where a score above ``thresholds[k]`` means P(grade >= grades[k + 1]) > 0.5."""

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]
    allowance: float = 0.0


def train(
    docs: DataFrame,
    labels: DataFrame,
    toxic_levels: int = 1,
    max_examples: int = 40_000,
    max_features: int | None = None,
    penalty: float = 25.0,
) -> SeverityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and an integer ``grade`` (0 is non-toxic).

    With binary labels, an initial fit scores the toxic examples, which are then split by quantile
    into ``toxic_levels`` grades for the final fit.

    At most ``max_examples`` labelled texts, sampled by hash, are collected for training. Every
    feature associated with toxicity gets a weight, unless ``max_features`` limits the model to the
    strongest ones. Label rows with nulls are dropped, conflicting labels resolve to the highest
    grade, and most near duplicates are counted once. With fewer than two distinct grades, the model
    classifies everything as non-toxic.
    """
    examples = materialize(
        _build_training_examples(docs, labels, max_examples), "examples"
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel({}, [], [0])

    selected = _select_features(examples, grade_counts, max_features)
    feature_names = selected["feature"].to_pylist()
    features = col("features")
    feature_ids = _lookup_feature_values(
        features, {name: idx for idx, name in enumerate(feature_names)}, "int"
    )
    encoded = examples.withColumns(
        {"features": feature_ids, "bulk": _length_feature(features)}
    )
    _, grades, feature_lists, log_lengths = (
        encoded.orderBy("example").limit(max_examples).toArrow().columns
    )
    grades = grades.to_numpy()
    flat_feature_ids = pc.list_flatten(feature_lists)
    feature_matrix = ordinal.SparseMatrix(
        np.append(pc.list_parent_indices(feature_lists), np.arange(len(grades))),
        np.append(flat_feature_ids, np.full(len(grades), len(feature_names))),
        np.append(np.ones(len(flat_feature_ids)), -log_lengths.to_numpy()),
    )
    # Apply stronger regularization to features with weaker evidence.
    penalties = np.append(penalty / selected["evidence"].to_numpy() ** 2, 0.1)

    if set(grades) == {0, 1} and toxic_levels > 1:
        scores = feature_matrix.scores(
            ordinal.fit(feature_matrix, grades, penalties)[0], len(grades)
        )
        quantiles = np.quantile(
            scores[grades > 0], np.arange(1, toxic_levels) / toxic_levels
        )
        grades = grades * (1 + np.searchsorted(quantiles, scores))
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = (
        params.tolist() for params in ordinal.fit(feature_matrix, ranks, penalties)
    )
    return SeverityModel(
        dict(zip(feature_names, weights)), thresholds, levels.tolist(), weights[-1]
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade`` and a ``toxic`` flag (``grade > 0``).

    Existing columns with these names are overwritten. Each row is scored independently on its full
    text, and null text is treated as empty.
    """
    # Explode a single-element array so Spark does not recompute the score at every reference.
    scores = transform(
        array(_extract_features()), lambda features: _score(features, model)
    )
    scored = docs.withColumn("grade", explode(scores))
    score = col("grade")
    expected = lit(float(model.grades[0]))
    grade = lit(model.grades[0])
    for threshold, step in zip(model.thresholds, np.diff(model.grades).tolist()):
        expected += step / (1 + exp(threshold - score))
        grade += when(score > threshold, step).otherwise(0)
    return scored.withColumns(
        {"expected_severity": expected, "toxic": grade > 0, "grade": grade}
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows flagged by ``grade_toxicity``, preserving the input columns."""
    graded = grade_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return graded.filter(~col("toxic")).select("row.*")


def _extract_features() -> Column:
    def with_stem(word: Column) -> Column:
        return array(word, concat(substring(word, 1, _STEM_LENGTH), lit("-")))

    return flatten(transform(array_distinct(normalized_words()), with_stem))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    labels = labels.select("doc_id", "grade").dropna()
    labels = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(limit)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(_min_hash(), "grade")
        .agg(F.min("text").alias("text"))
        .select(
            text_hash().alias("example"), "grade", _extract_features().alias("features")
        )
    )


def _min_hash() -> Column:
    """Compute a MinHash key that near duplicates usually share.

    Counting near duplicates separately would make all of their words appear toxic.
    """

    def min_shingle_hash(words: Column) -> Column:
        return array_min(
            transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 5)))
        )

    return transform(array(normalized_words()), min_shingle_hash)[0]


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], limit: int | None
) -> pa.Table:
    """Select features associated with toxicity, ranked by log-likelihood ratio (``evidence``)."""
    is_toxic = col("grade") > min(grade_counts)
    base_rate = 1 - grade_counts[min(grade_counts)] / sum(grade_counts.values())
    n_toxic = col("toxic")
    n_harmless = col("harmless")
    rate = (n_toxic + base_rate) / (n_toxic + n_harmless + 1)
    odds_ratio = rate / (1 - rate) * (1 - base_rate) / base_rate
    llr = n_toxic * log(rate / base_rate) + n_harmless * log(
        (1 - rate) / (1 - base_rate)
    )
    selected = (
        examples.select(explode(array_distinct("features")).alias("feature"), "grade")
        .groupBy("feature")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("harmless"))
        .withColumn("evidence", llr)
        .filter((n_toxic >= _MIN_SUPPORT) & (odds_ratio > _MIN_ODDS_RATIO) & (llr > 0))
        .orderBy(desc("evidence"), "feature")
    )
    return (selected if limit is None else selected.limit(limit)).toArrow()


def _score(features: Column, model: SeverityModel) -> Column:
    nonzero_weights = {name: weight for name, weight in model.weights.items() if weight}
    length_correction = -model.allowance * _length_feature(features)
    weights = _lookup_feature_values(features, nonzero_weights, "double")
    return aggregate(weights, length_correction, lambda total, weight: total + weight)


def _length_feature(features: Column) -> Column:
    return log1p(size(features) / _SHORT_TEXT_FEATURES)


def _lookup_feature_values(
    features: Column, values: dict[str, float], value_type: str
) -> Column:
    """Look up each feature in ``values``, dropping features with no entry.

    Spark map lookups are linear scans, so the entries are hashed into about one bucket per entry.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for name, value in values.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    maps = from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")
    feature_values = transform(
        features, lambda f: maps[(crc32(f) % len(buckets)).cast("int")][f]
    )
    return F.filter(feature_values, lambda value: value.isNotNull())
