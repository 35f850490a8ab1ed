import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    generate_text,
    create_stored_df,
)
from tripmart.llm import ordinal, queries
from tripmart.llm.toxicity import SeverityModel, drop_toxic, grade_toxicity, train
from tripmart.sources.inputs import table

LABELS_SCHEMA = "doc_id long, grade int"

# Synthetic insults keyed by severity grade, from harmless to severe.
INSULTS = {
    0: [""],
    1: ["snerk", "blatt"],
    2: ["grawlix", "quimp"],
    4: ["jarns", "nittles"],
}


def test_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -0.5, 1.0, 1.5])

    def loss(values):
        exceedance_probs = 1 / (
            1 + np.exp(np.r_[-np.inf, values[5:], np.inf] - values[:5, None])
        )
        return -np.log(-np.diff(exceedance_probs)[range(5), grades]).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    actual = np.concatenate(ordinal.loss_gradients(params[:5], grades, params[5:]))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 1, 2, 4]) for _ in range(400)]
    insults = [rng.choice(INSULTS[grade]).title() for grade in grades]
    rows = [
        (n, f"{generate_text(n, 30)}, {insult}!") for n, insult in enumerate(insults)
    ]
    labels = [
        *enumerate(grades[:300]),
        (None, 4),
        (301, None),
        (0, grades[0]),
        (999, 1),
    ]
    docs = create_stored_df(spark, [*rows, rows[0]])
    model = train(docs, create_stored_df(spark, labels, LABELS_SCHEMA))
    assert model.grades == [0, 1, 2, 4] and model.thresholds == sorted(model.thresholds)
    for row in grade_toxicity(docs.filter("doc_id >= 300"), model).collect():
        assert (row.grade, row.toxic) == (grades[row.doc_id], grades[row.doc_id] > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)


def test_toxic_near_duplicates_do_not_dominate_feature_selection(spark):
    texts = [generate_text(n, 40) for n in range(200)] + [
        f"{generate_text(-n, 40)} snerk" for n in range(1, 21)
    ]
    texts += [f"{generate_text('spam', 300)} grawlix {n}" for n in range(100)]
    labels = create_stored_df(
        spark, [(n, int(n >= 200)) for n in range(len(texts))], LABELS_SCHEMA
    )
    assert (
        train(
            create_stored_df(spark, enumerate(texts)), labels, max_features=20
        ).weights["snerk"]
        > 1
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic insults, each with a unique stem.
    insults = [f"é{n:04}x" for n in range(700)]
    texts = [f"{insult} {n}" for n, insult in enumerate(insults * 8)]
    labels = [(n, int(n < len(texts))) for n in range(5 * len(texts))]
    texts += [f"hello {n}" for n in range(len(texts), len(labels))]
    model = train(
        create_stored_df(spark, enumerate(texts)),
        create_stored_df(spark, labels, LABELS_SCHEMA),
    )
    filtered_df = drop_toxic(
        create_stored_df(spark, enumerate(["hello", *insults])), model
    )
    assert row_multiset(filtered_df) == row_multiset([(0, "hello")])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    model = SeverityModel({"snerk": 3.0}, [1.0, 5.0], [0, 1, 2])
    clean_rows = [(None, text, "kept", 1) for text in EDGE_CASE_TEXTS * 2]
    schema = "doc_id long, text string, toxic string, doc int"
    docs = create_stored_df(
        spark, [*clean_rows, (1, EDGE_CASE_TEXTS[-1] + "SNERK.", None, 1)], schema
    )
    assert row_multiset(drop_toxic(docs, model)) == row_multiset(clean_rows)
    graded_df = grade_toxicity(docs, model)
    [toxic_row] = graded_df.filter("toxic").collect()
    assert toxic_row.expected_severity == pytest.approx(
        1 / (1 + np.exp(-2)) + 1 / (1 + np.exp(2))
    )
    assert "Exchange" not in get_physical_plan(graded_df)


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a")], []), ([(1, "a")], [(1, 1)])]
)
def test_drops_no_rows_with_fewer_than_two_grades(spark, rows, labels):
    docs = create_stored_df(spark, rows)
    assert row_multiset(
        drop_toxic(docs, train(docs, create_stored_df(spark, labels, LABELS_SCHEMA)))
    ) == row_multiset(rows)


def test_drops_no_rows_without_predictive_features(spark):
    docs = create_stored_df(spark, [(1, "a"), (2, "b"), (3, None)])
    model = train(
        docs, create_stored_df(spark, [(1, 1), (2, 0), (3, 0)], LABELS_SCHEMA)
    )
    assert drop_toxic(docs, model).count() == 3


def test_accuracy_on_held_out_sample_labels(spark, large_sample_dir, tmp_path):
    labels = table(spark, large_sample_dir, "labels")
    is_held_out = col("doc_id") % 4 == 0
    labels.filter(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    ground_truth_df = labels.filter(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    graded_df = queries.toxicity_grades(spark, str(tmp_path))
    confusion_matrix = row_multiset(
        graded_df.join(ground_truth_df, "doc_id").select("truth", "toxic")
    )
    assert confusion_matrix[True, True] > 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] < 0.005 * confusion_matrix[False, False]
