import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    generate_text,
    create_stored_df,
)
from tripmart.llm import queries
from tripmart.llm.decontamination import (
    MatchRules,
    find_contaminated_windows,
    drop_contaminated,
    mark_contaminated,
)
from tripmart.sources.inputs import table

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def count_shingles(words):
    return Counter(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_simhash(shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles.elements()]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_matches(docs, items):
    distinct_items = {tokenize(text) for _, text in items} - {()}
    item_frequency = Counter(
        shingle for words in distinct_items for shingle in count_shingles(words)
    )

    def sum_idf_weights(shingles):
        weights = (
            math.log1p(len(distinct_items) / item_frequency[shingle])
            for shingle in shingles.elements()
        )
        return sum(weights) / math.log1p(len(distinct_items))

    for doc_id, text in set(docs):
        words = tokenize(text)
        for item_id, item_words in {
            (n, tokenize(text)) for n, text in items if tokenize(text)
        }:
            item_shingles = count_shingles(item_words)
            for start in range(max(len(words) - len(item_words) + 1, 1)):
                window = count_shingles(words[start : start + len(item_words)])
                similarity = sum_idf_weights(window & item_shingles) / (
                    sum_idf_weights(item_shingles) + (window - item_shingles).total()
                )
                if round(similarity, 9) >= 0.8:
                    yield doc_id, item_id, start + 1, round(similarity, 6)


@pytest.mark.parametrize("radius", [4, 14])
def test_contaminated_windows_match_brute_force(spark, radius):
    rng = random.Random(3)
    instruction = generate_text("instruction", 12)
    texts = [generate_text(n, size) for n, size in enumerate([14, 14, 33, 70])]
    texts += [f"{instruction} {generate_text(n, 20)}" for n in range(10, 13)]
    texts += ["la di da " * 8, "Quux quuz?", texts[0].upper(), "...", None]
    items = list(enumerate(texts))
    docs = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:-1], 1)]
    for n in range(50):
        quoted_words = texts[n % 9].split()
        for _ in range(n % 4 if len(quoted_words) > 2 else 0):
            quoted_words[rng.choice([0, 1, -1, rng.randrange(len(quoted_words))])] = (
                "changed"
            )
        reformatted = ", ".join(quoted_words).title()
        docs.append(
            (
                n,
                f"{generate_text(-n - 1, n % 7)} {reformatted}\n{generate_text(99 + n, n % 5)}",
            )
        )
    docs += [
        docs[-2],
        (None, texts[2] + " " + texts[2]),
        (60, instruction + " " + generate_text(60, 30)),
    ]

    rules = MatchRules(radius=radius)
    matches_df = find_contaminated_windows(
        create_stored_df(spark, docs),
        create_stored_df(spark, items, BENCHMARK_SCHEMA),
        rules,
    )
    expected = row_multiset(brute_force_matches(docs, items))
    matches = [
        (r.doc_id, r.item_id, r.start, round(r.similarity, 6))
        for r in matches_df.collect()
    ]
    assert row_multiset(matches) == expected
    assert len(expected) > 20
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_detects_edited_items_beyond_simhash_radius(spark):
    # Each document is a synthetic benchmark item with one word deliberately replaced.
    items = [(n, generate_text(n, 52)) for n in range(200)]
    docs = [
        (n, " ".join([*text.split()[:20], "changed", *text.split()[21:]]))
        for n, text in items
    ]
    fingerprints = [
        [reference_simhash(count_shingles(tokenize(t))) for _, t in rows]
        for rows in (items, docs)
    ]
    assert max((a ^ b).bit_count() for a, b in zip(*fingerprints)) > MatchRules().radius
    marked = mark_contaminated(
        create_stored_df(spark, docs), create_stored_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert marked.filter("contaminated AND item_id = doc_id").count() == len(docs)


def test_document_shorter_than_item_is_compared_as_single_window(spark):
    words = generate_text("item", 40).split()
    instruction = generate_text("instruction", 14)
    items = [
        (0, " ".join(words)),
        *[(n, f"{instruction} {generate_text(n, 30)}") for n in range(1, 40)],
    ]
    docs = [(n, " ".join(words[:n])) for n in range(41)] + [
        (-1, generate_text(1, 30)),
        (-2, instruction),
    ]
    matches_df = find_contaminated_windows(
        create_stored_df(spark, docs), create_stored_df(spark, items, BENCHMARK_SCHEMA)
    )
    matches = [
        (r.doc_id, r.item_id, r.start, round(r.similarity, 6))
        for r in matches_df.collect()
    ]
    assert sorted(match[0] for match in matches) == [-1, *range(33, 41)]
    assert row_multiset(matches) == row_multiset(brute_force_matches(docs, items))


def test_edge_case_rows_are_marked_and_dropped_independently(spark):
    item = generate_text(1, 20)
    clean_rows = [
        (None, None, 1, "x"),
        (1, generate_text(2, 30), 1, "x"),
        (2, EDGE_CASE_TEXTS[-1], None, None),
    ]
    contaminated_rows = [
        (None, item, 1, "x"),
        (1, EDGE_CASE_TEXTS[-1] + item, 1, "x"),
        *[(3, item, 1, "x")] * 2,
    ]
    docs = create_stored_df(
        spark,
        clean_rows + contaminated_rows,
        "doc_id long, text string, text_hash int, words string",
    )
    benchmark = create_stored_df(
        spark, [(7, item), (5, item), (None, None)], BENCHMARK_SCHEMA
    )
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(clean_rows)
    expected = [(row[0], False, None, 0) for row in clean_rows] + [
        (row[0], True, 5, 1) for row in contaminated_rows
    ]
    assert row_multiset(mark_contaminated(docs, benchmark)) == row_multiset(expected)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    assert row_multiset(
        drop_contaminated(
            create_stored_df(spark, docs),
            create_stored_df(spark, items, BENCHMARK_SCHEMA),
        )
    ) == row_multiset(docs)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    benchmark = table(spark, sample_dir, "benchmark").collect()
    items = [" ".join(tokenize(row.text)) for row in benchmark]
    docs = table(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: " ".join(tokenize(row.text)) for row in docs}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert {row.doc_id for row in flagged} == expected_ids != set()
