import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    create_stored_df,
)
from tripmart.llm import queries
from tripmart.llm.covering import find_near_duplicate_edges
from tripmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def brute_force_components(nodes, max_distance):
    return groups(
        nodes,
        [
            (a, b)
            for a in nodes
            for b in nodes
            if hamming_distance(a, b) <= max_distance
        ],
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edges_form_same_connected_components_as_brute_force(spark, limit):
    rng, fingerprints = random.Random(limit), {0, 1, 2**63, 2**63 + 1, 2**64 - 1}
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {fingerprint ^ rng.getrandbits(9) for _ in range(40)}
    signed_fingerprints = [
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    ]
    edges = find_near_duplicate_edges(
        create_stored_df(spark, zip(signed_fingerprints), "fingerprint long"), limit
    ).collect()
    assert all(hamming_distance(a, b) <= limit for a, b in edges)
    assert groups(signed_fingerprints, edges) == brute_force_components(
        signed_fingerprints, limit
    )


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two\twords", *["hot copy of a text"] * 30]
    for seed in range(4):
        words = generate_text(seed, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "Edited"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    create_stored_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = brute_force_components(set(fingerprints.values()), 2)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id, other in fingerprints.items()
                if other in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert row_multiset(queries.simhash_groups(spark, str(tmp_path))) == row_multiset(
        expected
    )
    assert max(map(len, components.values())) > 2


def test_keeps_exactly_one_row_per_component(spark):
    a, b, c, d = (generate_text(n, 50) for n in range(4))
    expected_rows = [
        (1, a, "x"),
        (3, b, "x"),
        (None, c, "x"),
        (1, d, None),
        (5, None, "x"),
    ]
    duplicate_rows = [(2, a.upper(), "x"), (None, a, "x"), (3, b, "x"), (3, b, "y")]
    duplicate_rows += [(None, c, "y"), (6, " ", "x")]
    docs = create_stored_df(
        spark,
        duplicate_rows + expected_rows,
        "doc_id long, text string, text_hash string",
    )
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(expected_rows)
    components = find_near_duplicates(docs).select("component_id")
    assert row_multiset(components) == {(1,): 4, (3,): 3, (None,): 2, (5,): 2}


def test_empty_table(spark):
    docs = create_stored_df(spark, [])
    assert (
        find_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
