import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    create_stored_df,
)
from tripmart.llm import queries
from tripmart.llm.batches import flatten_bytes
from tripmart.llm.minimizers import split_segments
from tripmart.llm.substring_dedup import remove_duplicate_substrings, find_repeat_groups
from tripmart.llm.suffix_array import LEFT_DIVERSE, find_left_diverse_intervals
from tripmart.sources.inputs import table


def brute_force_dedup(rows, length):
    """Yield each document's ID, byte length, removed ranges and remaining bytes."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data) + 2, bool)
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                duplicate_mask[pos + 1 : pos + 1 + length] = True
            seen.add(data[pos : pos + length])
        removed_ranges = tuple(
            map(tuple, np.flatnonzero(np.diff(duplicate_mask)).reshape(-1, 2).tolist())
        )
        yield doc_id, len(data), removed_ranges, np.frombuffer(data, np.uint8)[
            ~duplicate_mask[1:-1]
        ].tobytes()


def collect_results(df):
    return row_multiset(
        (r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in df.collect()
    )


def generate_overlapping_corpus():
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    line = generate_text("line", 30)[:97]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "ab" * 300,
        "\x00" * 150,
        "é" * 70,
        passage[:99],
        passage[:100],
    ]
    texts += [
        f"{generate_text(n, n % 9)}{line}{generate_text(-n % 7, 9)}" for n in range(30)
    ]
    texts += [passage] * 12 + [
        "ba" * 200,
        "x" + "abc" * 90 + "y" + "abc" * 70,
        "\x00" * 99,
    ]
    for n in range(20):
        split_pos = rng.randrange(len(passage))
        texts.append(
            generate_text(n + 50, n)
            + passage[:split_pos]
            + "ü"
            + passage[split_pos + n % 3 :]
        )
    return list(zip(rng.sample(range(-99, 99), len(texts)), texts))


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=24), st.integers(1, 3))
def test_stack_scan_finds_all_occurrences_of_all_maximal_repeats(text, min_length):
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        max(
            n
            for n in range(len(text) - max(a, b) + 1)
            if text[a : a + n] == text[b : b + n]
        )
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    left_chars = [ord(text[pos - 1]) if pos else LEFT_DIVERSE for pos in suffix_array]
    intervals = find_left_diverse_intervals([*lcp, 0], left_chars, min_length)

    occurrences = defaultdict(list)
    for pos in range(len(text)):
        for end in range(pos + min_length, len(text) + 1):
            occurrences[text[pos:end]].append(pos)
    padded_text = f"^{text}$"
    assert sorted(
        (n, sorted(suffix_array[low:high])) for n, low, high in intervals
    ) == sorted(
        (len(repeat), starts)
        for repeat, starts in occurrences.items()
        if len({padded_text[pos] for pos in starts}) > 1
        and len({padded_text[pos + len(repeat) + 1] for pos in starts}) > 1
    )


@pytest.mark.parametrize("window", [1, 7, 100])
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(window):
    texts = [
        "",
        generate_text(0, 30_000),
        "",
        "x" * 300,
        "ab",
        generate_text(0, 30_000)[777:],
        "",
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    starts, anchors = [], defaultdict(set)
    for _, start, end, anchor_offset, anchor in np.hstack(
        [*split_segments(data, offsets, window)]
    ).T.tolist():
        for pos in range(start, end - window + 1):
            starts.append(pos)
            anchors[data[pos : pos + window].tobytes()].add(
                (anchor, start + anchor_offset - pos)
            )
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - window + 1)
    ]
    assert {len(window_anchors) for window_anchors in anchors.values()} == {1}


@pytest.mark.parametrize(("length", "max_shard"), [(100, 4096), (100, 3), (12, 20)])
def test_dedup_matches_brute_force_across_shard_sizes(spark, length, max_shard):
    rows = generate_overlapping_corpus()
    result_df = remove_duplicate_substrings(
        create_stored_df(spark, rows), length, max_shard
    )
    assert collect_results(result_df) == row_multiset(brute_force_dedup(rows, length))


@pytest.mark.parametrize("max_shard", [4096, 2])
def test_repeated_passage_forms_one_maximal_group_with_all_occurrences(
    spark, max_shard
):
    passage = generate_text("passage", 200)
    rows = [
        (n, f"{generate_text(n, 9 * n)}{n}{passage}{n}{generate_text(n + 9, 30)}")
        for n in range(1, 5)
    ]
    offsets = {doc_id: text.index(passage) for doc_id, text in rows}
    groups = find_repeat_groups(
        create_stored_df(spark, [*rows, (0, generate_text(0, 99))]), max_shard=max_shard
    )
    assert row_multiset(groups) == row_multiset(
        (n, pos, len(passage), 1, offsets[1]) for n, pos in offsets.items()
    )


def test_nested_repeat_does_not_split_enclosing_group(spark):
    head = generate_text("head", 60)
    middle = generate_text("middle", 90)
    tail = generate_text("tail", 60)
    passage = f"{head}<{middle}>{tail}"
    rows = [(1, passage), (2, f"é{passage}."), (3, f"[{middle}]")]
    middle_start = len(head) + 1
    assert row_multiset(
        find_repeat_groups(create_stored_df(spark, rows))
    ) == row_multiset(
        [(doc_id, pos, len(passage), 1, 0) for doc_id, pos in [(1, 0), (2, 2)]]
        + [
            (n, pos, len(middle), 1, middle_start)
            for n, pos in [(1, middle_start), (2, middle_start + 2), (3, 1)]
        ]
    )


def test_substring_of_heavily_duplicated_passage_is_reported_in_every_copy(spark):
    passage = generate_text("passage", 60)
    copy_ids = range(1, 5001)
    rows = [*[(n, passage) for n in copy_ids], (0, f"[{passage[70:180]}]")]
    assert row_multiset(
        find_repeat_groups(create_stored_df(spark, rows))
    ) == row_multiset(
        [(n, 0, len(passage), 1, 0) for n in copy_ids]
        + [(n, 70, 110, 0, 1) for n in copy_ids]
        + [(0, 1, 110, 0, 1)]
    )


def test_every_group_is_a_single_maximal_repeat(spark):
    rows = generate_overlapping_corpus()
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for doc_id, start, length, *first_occurrence in find_repeat_groups(
        create_stored_df(spark, rows)
    ).collect():
        text, end = texts[doc_id], start + length
        groups[(length, *first_occurrence)].append(
            (text[:start][-1:], text[start:end], text[end : end + 1])
        )
    assert groups
    for occurrences in groups.values():
        left_bytes, substrings, right_bytes = map(set, zip(*occurrences))
        assert len(occurrences) > 1 and len(substrings) == 1
        assert all(
            len(context) > 1 or context == {b""}
            for context in (left_bytes, right_bytes)
        )


def test_long_periodic_text_is_reduced_to_one_period(spark):
    result_df = remove_duplicate_substrings(
        create_stored_df(spark, [(1, "-" * 3_000_000), (2, "ha " * 500_000)])
    )
    assert collect_results(result_df) == row_multiset(
        [
            (1, 3_000_000, ((1, 3_000_000),), b"-"),
            (2, 1_500_000, ((3, 1_500_000),), b"ha "),
        ]
    )


def test_handles_null_ids_duplicate_rows_long_texts_and_column_name_collisions(spark):
    short_text = generate_text(1, 40)
    long_text = generate_text(2, 250_000)
    rows = [
        *[(1, short_text, 0)] * 2,
        (None, short_text, 0),
        (None, None, 0),
        (1, f"{long_text}|{long_text}", 0),
    ]
    result_df = remove_duplicate_substrings(
        create_stored_df(spark, rows, "doc_id long, text string, doc int")
    )
    size = 2 * len(long_text) + 1
    assert collect_results(result_df) == {
        (1, len(short_text), (), short_text.encode()): 2,
        (None, len(short_text), ((0, len(short_text)),), b""): 1,
        (None, 0, (), b""): 1,
        (1, size, ((len(long_text) + 1, size),), f"{long_text}|".encode()): 1,
    }


def test_duplicate_rows_count_as_one_document_in_oversized_shard(spark):
    text = generate_text(1, 40)
    result_df = remove_duplicate_substrings(
        create_stored_df(spark, [(1, text)] * 5 + [(2, text)]), max_shard=2
    )
    full_range = ((0, len(text)),)
    assert collect_results(result_df) == {
        (1, len(text), (), text.encode()): 5,
        (2, len(text), full_range, b""): 1,
    }


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_stored_df(spark, [])).collect() == []
    assert find_repeat_groups(create_stored_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(removed_ranges),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, removed_ranges, remaining_bytes in brute_force_dedup(
            rows, 100
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == row_multiset(
        expected
    )
