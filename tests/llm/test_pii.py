"""All addresses and numbers in these tests are synthetic."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    generate_text,
    create_stored_df,
)
from tripmart.llm import bilstm_crf, queries
from tripmart.llm.pii import SPANS_TYPE, Tagger, detect_pii, train_tagger
from tripmart.llm.pii_examples import label_by_patterns
from tripmart.llm.pii_patterns import (
    PII_KINDS,
    Span,
    find_pattern_matches,
    pattern_spans,
)
from tripmart.sources.inputs import table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (é1",
    "b.c",
    "255",
    "256",
    "1.2.3",
    "0000",
    "4111",
    "1111 1111 1111",
    "+1555",
]


def reference_matches(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield Span(kind, *match.span())


def path_scores(scores, transitions):
    paths = itertools.product(range(len(transitions)), repeat=len(scores))
    return {
        p: scores[range(len(p)), p].sum() + transitions[p[:-1], p[1:]].sum()
        for p in paths
    }


@pytest.fixture(scope="module")
def tagger(spark, large_sample_dir):
    docs = table(spark, large_sample_dir, "documents").filter("doc_id < 9000")
    return train_tagger(label_by_patterns(docs))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_matcher_agrees_with_reference_regexes(text):
    assert pattern_spans(text) == list(reference_matches(text))


@pytest.mark.parametrize("unit", ["9", "a", "a@", "@a", "+1", "1-"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert pattern_spans(unit * 200_000 + " 1.1.1." + "9" * 5000) == []


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 8))
    transitions = rng.normal(size=(3, 3))
    for window, tags in enumerate(bilstm_crf.viterbi(scores, transitions).T):
        paths = path_scores(scores[:, :, window], transitions)
        assert tuple(tags) == max(paths, key=paths.get)


@pytest.mark.parametrize("part", bilstm_crf.Weights._fields)
def test_gradients_match_finite_differences(part):
    rng = np.random.default_rng(0)
    initial_weights = bilstm_crf.init_weights(3, rng)
    weights = bilstm_crf.Weights(
        *[array + rng.normal(0, 0.2, array.shape) for array in initial_weights]
    )
    codes = rng.integers(128, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))
    direction = rng.normal(size=getattr(weights, part).shape)

    def loss(step):
        perturbed = weights._replace(
            **{part: getattr(weights, part) + step * direction}
        )
        scores = bilstm_crf.tag_scores(perturbed, codes)
        paths = [
            path_scores(scores[:, :, window], perturbed.transitions)
            for window in range(2)
        ]
        log_normalizers = [np.logaddexp.reduce([*p.values()]) for p in paths]
        return np.mean(log_normalizers) - np.mean(
            [p[tuple(gold)] for p, gold in zip(paths, tags.T)]
        )

    derivative = (
        getattr(bilstm_crf.compute_gradients(weights, codes, tags), part) * direction
    ).sum()
    assert derivative == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5)


def test_tagger_precision_and_recall_on_held_out_documents(
    spark, tagger, large_sample_dir
):
    docs = table(spark, large_sample_dir, "documents").filter("doc_id >= 9000")
    texts = [row.text for row in docs.collect()]
    predicted = {
        (n, span) for n, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    expected = {
        (n, span)
        for n, text in enumerate(texts)
        for span, _ in find_pattern_matches(text)
    }
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        ("kale.42 [at] mail3.example.com", "email"),
        ("(202) 555-0147", "phone"),
        ("3782 822463 10005", "card"),
        ("1999-12-31", None),
        ("1,250,000", None),
    ],
)
def test_classifies_formats_without_regex_across_window_boundaries(tagger, value, kind):
    offsets = range(200, 300, 3)
    texts = [
        f"{generate_text(n, 99)[: n - 2]}a {value} {generate_text(n, 30)}"
        for n in offsets
    ]
    assert not any(map(pattern_spans, texts))
    assert tagger.spans(texts) == [
        [Span(kind, n, n + len(value))] if kind else [] for n in offsets
    ]


def test_conflicting_windows_are_decoded_as_one_sequence(monkeypatch):
    def fake_tag_scores(_, codes):
        emissions = np.select(
            [codes == ord("!"), codes == ord("?")], [100.0, -0.01], -50.0
        )
        return np.stack([np.zeros_like(emissions), emissions], axis=1)

    # A window of only "?" would yield no tags, but the best path over the full text is one span.
    monkeypatch.setattr(bilstm_crf, "tag_scores", fake_tag_scores)
    stub_tagger = Tagger(
        bilstm_crf.Weights(None, None, None, 20 * np.eye(2) - 20), ["name"]
    )
    assert stub_tagger.spans(["  !" + "?" * 900 + "!  ", "?" * 300]) == [
        [Span("name", 2, 904)],
        [],
    ]


def test_learns_custom_entity_types_from_labelled_spans(spark):
    def make_example(seed):
        prefix = generate_text(seed, 1 + seed % 25) + " "
        badge = f"#{random.Random(seed).randrange(10**5, 10**6)}"
        return prefix + badge + " " + generate_text(-seed, 4), [
            Span("badge", len(prefix), len(prefix) + 7)
        ]

    rows = [
        (text, [span._asdict() for span in spans])
        for text, spans in map(make_example, range(200))
    ]
    labelled_df = create_stored_df(
        spark, [*rows, (None, []), ("a", None)], f"text string, spans {SPANS_TYPE}"
    )
    texts, spans = zip(*map(make_example, range(200, 220)))
    assert train_tagger(labelled_df, ["badge"], steps=80).spans(texts) == list(spans)


def test_combines_pattern_and_tagger_spans_on_edge_case_rows(spark, tagger):
    pii_text = (
        EDGE_CASE_TEXTS[-1] + "\U0001f600 to (202) 555-0147 or ann@example.com now"
    )
    rows = [
        *[(None, text, 1) for text in EDGE_CASE_TEXTS],
        (1, pii_text, 1),
        (1, pii_text, 1),
    ]
    result_df = detect_pii(
        create_stored_df(spark, rows, "doc_id long, text string, spans int"), tagger
    )
    email = ("email", 40_023, 40_038)
    phone = ("phone", 40_005, 40_019)
    assert row_multiset(
        (r.doc_id, tuple(r.pattern_spans), tuple(r.spans)) for r in result_df.collect()
    ) == {
        (None, (), ()): len(EDGE_CASE_TEXTS),
        (1, (email,), (email, phone)): 2,
    }
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("rows", [[], [(1, "nothing private"), (2, None)]])
def test_corpus_without_pii_trains_no_tagger(spark, rows):
    docs = create_stored_df(spark, rows)
    assert train_tagger(label_by_patterns(docs)) is None
    assert [row.spans for row in detect_pii(docs, None).collect()] == [[]] * len(rows)


def test_query_matches_reference_regexes(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in table(spark, sample_dir, "documents").collect():
        spans = list(reference_matches(doc.text))
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span.kind == kind for span in spans) for kind in PII_KINDS]
        assert results_by_id[doc.doc_id][1:6] == (
            *counts,
            sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert set(serialized) <= set(results_by_id[doc.doc_id].spans.split(","))
