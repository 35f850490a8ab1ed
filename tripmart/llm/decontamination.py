"""Detect benchmark contamination in documents using only built-in Spark functions.

A window is a span of a document with the same word count as a benchmark item. Its SimHash is looked
up in a multi-index of the item fingerprints (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012), which finds every item within the Hamming radius. Similar texts can
fall outside any radius by chance, so those items are looked up by their rarest shingles, at least
one of which must occur in a match. Candidates are then verified by exact weighted similarity, so
the radius does not affect the results.

Fingerprinting every window of every size would cost dozens of fingerprints per word. A window can
only match if most of its shingles occur in the benchmark, which takes one hash per word to check.
All other windows are pruned without affecting the results.

A document with fewer words than an item is compared with it as a single window.

Matching ignores case, punctuation and whitespace. Texts and items that are null or have no words
never match. An item shorter than a shingle must match in full. Duplicate rows count once.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tripmart.llm.documents import (
    DOCUMENT_KEY,
    keep_documents,
    document_key_columns,
    document_join_condition,
    normalized_words,
    exclude_documents,
)
from tripmart.operators.joins import Lookup, join_lookup, union_all
from tripmart.scratch import materialize

# Ensures that a similarity equal to the threshold passes despite rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchRules:
    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14  # at similarity 0.8, fingerprints differ in about 10 bits
    blocks: int = 5


def find_contaminated_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each match's document key, ``item_id``, ``start`` word (1-based) and ``similarity``.

    The similarity is the weighted Jaccard index of the two shingle multisets. Shingles that occur
    in many items are down-weighted, so shared instructions contribute little. A shingle that is not
    in the item has the maximum weight of 1.
    """
    tokenized = benchmark.select("item_id", normalized_words().alias("words")).filter(
        F.size("words") > 0
    )
    tokenized = tokenized.withColumn("item", sha2(array_join("words", " "), 256))
    items = _add_fingerprints(tokenized.select("item", "words").distinct(), rules)
    items = materialize(items.withColumn("size", F.size("words")), "items")
    weights = _compute_shingle_weights(items)

    windows = _add_fingerprints(_extract_candidate_windows(docs, items, rules), rules)
    windows = materialize(windows.drop("words"), "windows")
    within_radius = _candidates_within_radius(windows, items, rules)
    beyond_radius = _candidates_beyond_radius(windows, weights, rules)
    matches = _verify_candidates(
        within_radius.select(beyond_radius.columns).union(beyond_radius), weights, rules
    )
    item_id_lookup = Lookup(
        materialize(tokenized.select("item", "item_id").distinct(), "names"), ["item"]
    )
    return item_id_lookup.join(matches, "left", costly=True).select(
        *DOCUMENT_KEY, "item_id", "start", "similarity"
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, and the best match's ``item_id`` and ``similarity`` for
    every row. Ties are broken by the smallest item id."""
    sort_key = struct(-col("similarity"), "item_id")
    best_matches = find_contaminated_windows(docs, benchmark, rules).groupBy(
        *DOCUMENT_KEY
    )
    best_matches = best_matches.agg(
        min_by("item_id", sort_key).alias("item_id"), F.max("similarity").alias("best")
    )
    best_matches = materialize(best_matches, "matches")
    return join_lookup(
        docs.select(*document_key_columns()), best_matches, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        "item_id",
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_contaminated_windows(docs, benchmark, rules))


def _extract_candidate_windows(
    docs: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the ``start`` and ``words`` of every window that could match an item of ``size``."""
    positions = materialize(_find_candidate_positions(docs, items, rules), "places")
    window_bounds = struct("start", "size")
    positions_by_doc = positions.groupBy(*DOCUMENT_KEY).agg(
        collect_list(window_bounds).alias("places")
    )
    texts = keep_documents(docs.select("doc_id", "text"), positions).distinct()
    joined = texts.join(
        positions_by_doc, document_join_condition(texts, positions_by_doc)
    )
    joined = joined.select(
        positions_by_doc["doc_id"],
        "text_hash",
        "places",
        normalized_words().alias("words"),
    )
    return joined.select(*DOCUMENT_KEY, "words", inline("places")).select(
        *DOCUMENT_KEY, "start", "size", F.slice("words", "start", "size").alias("words")
    )


def _find_candidate_positions(
    docs: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return ``start`` and ``size`` of windows that share enough shingles with items of that size.

    Shingles that are not in the item have the maximum weight, so the fraction of a window's
    shingles found in the item is an upper bound on its similarity.
    """
    position, size = col("position"), col("size")
    width = least(size, lit(rules.shingle_words))
    window_words = least(size, col("length"))
    shingle_count = window_words - width + 1
    min_hits = shingle_count * rules.min_similarity - _TOLERANCE
    widths = {
        rules.shingle_words,
        *[row[0] for row in items.select(width).distinct().collect()],
    }

    item_shingles = union_all(
        _shingle_hashes(items.filter(width == n), [n]) for n in widths
    )
    item_shingles = Lookup(
        materialize(item_shingles.select("shingle", "size").distinct(), "known"),
        ["shingle"],
    )
    texts = docs.select(*document_key_columns(), normalized_words().alias("words"))
    hits = _shingle_hashes(texts.withColumn("length", F.size("words")), sorted(widths))
    hits = item_shingles.join(hits.drop("words"), costly=True)

    # A tile is a bucket of `size` start positions. Its windows extend at most into the next tile.
    tile_index = ((position - 1) / size).cast("int")
    tiles = (
        hits.withColumn("tile", explode(array(tile_index, tile_index - 1)))
        .groupBy(*DOCUMENT_KEY, "length", "size", "tile")
        .agg(collect_set("position").alias("hits"))
        .filter((col("tile") >= 0) & (shingle_count > 0) & (F.size("hits") >= min_hits))
    )
    tile_start = col("tile") * size + 1
    start = col("start")
    hit_count = F.size(
        F.filter("hits", lambda hit: (hit >= start) & (hit < start + shingle_count))
    )
    return (
        tiles.withColumn("start", explode(sequence(tile_start, tile_start + size - 1)))
        .filter((start + window_words - 1 <= col("length")) & (hit_count >= min_hits))
        .select(*DOCUMENT_KEY, "start", "size")
    )


def _shingle_hashes(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and width, with its ``shingle`` hash."""
    positions = df.withColumn("position", explode(sequence(lit(0), F.size("words"))))
    shingle_words = [
        get("words", col("position") + (k - 1)) for k in range(max(widths))
    ]
    hashes = [xxhash64(lit(width), *shingle_words[:width]) for width in widths]
    shingle = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    return positions.filter(col("position") > 0).withColumn("shingle", shingle)


def _add_fingerprints(df: DataFrame, rules: MatchRules) -> DataFrame:
    """Add the sorted ``shingles`` and the SimHash ``fingerprint`` of non-empty ``words``."""
    starts = sequence(
        lit(1), greatest(F.size("words") - rules.shingle_words + 1, lit(1))
    )
    shingles = transform(
        starts,
        lambda start: array_join(F.slice("words", start, rules.shingle_words), " "),
    )
    df = df.withColumn("shingles", sort_array(shingles))
    # Explode a single-element array so that predicate pushdown does not recompute the fingerprint.
    return df.withColumn("fingerprint", explode(array(_simhash(col("shingles")))))


def _simhash(shingles: Column) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the shingle hashes."""
    bit_masks = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(64)])

    def update_bit_counts(counts: Column, shingle_hash: Column) -> Column:
        return zip_with(
            counts,
            bit_masks,
            lambda n, mask: n + bit_count(shingle_hash.bitwiseAND(mask)),
        )

    def pack_majority_bits(counts: Column) -> Column:
        majority_masks = F.filter(
            bit_masks, lambda _, index: 2 * counts[index] > F.size(shingles)
        )
        return aggregate(
            majority_masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    hashes = transform(shingles, lambda shingle: xxhash64(shingle))
    return aggregate(
        hashes, array_repeat(lit(0), 64), update_bit_counts, pack_majority_bits
    )


def _candidates_within_radius(
    windows: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return distinct pairs of a window and a same-size ``item`` within the Hamming radius.

    Two such fingerprints differ by at most ``radius // blocks`` bits in at least one block. Each
    item block is indexed under all values within that distance, so a window needs one probe per
    block.
    """
    block_radius = rules.radius // rules.blocks
    block_bounds = list(
        pairwise(64 * n // rules.blocks for n in range(rules.blocks + 1))
    )
    flip_masks = [
        [
            sum(1 << bit for bit in bits)
            for bits in _subsets(range(end - start), block_radius)
        ]
        for start, end in block_bounds
    ]

    def split_into_blocks(bits: Column) -> list[Column]:
        return [
            shiftrightunsigned(shiftleft(bits, 64 - end), 64 - end + start)
            for start, end in block_bounds
        ]

    exploded_blocks = posexplode(array(*split_into_blocks(col("fingerprint")))).alias(
        "block", "value"
    )
    flip_masks_col = from_json(lit(str(flip_masks)), "array<array<long>>")
    index = (
        items.select(
            "item",
            "size",
            col("fingerprint").alias("item_fingerprint"),
            exploded_blocks,
        )
        .withColumn("flip", explode(flip_masks_col[col("block")]))
        .withColumn("value", col("value").bitwiseXOR(col("flip")))
        .drop("flip")
    )
    probes = windows.select("*", exploded_blocks)
    candidates = Lookup(index, ["size", "block", "value"]).join(probes, costly=True)

    differing_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = array(
        *[
            bit_count(value) <= block_radius
            for value in split_into_blocks(differing_bits)
        ]
    )
    is_first_matching_block = array_position(block_matches, True) == col("block") + 1
    return candidates.filter(
        (bit_count(differing_bits) <= rules.radius) & is_first_matching_block
    )


def _subsets(elements: range, max_size: int) -> list[tuple[int, ...]]:
    return [
        subset
        for size in range(max_size + 1)
        for subset in combinations(elements, size)
    ]


def _candidates_beyond_radius(
    windows: DataFrame, weights: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return distinct candidate pairs of a window and a same-size ``item`` outside the radius.

    Uses prefix filtering. A match must cover at least ``min_similarity`` of the item's weight, so
    an item is indexed under its highest-weight shingles until the rest cannot reach that threshold
    on their own.
    """
    by_ascending_weight = Window.partitionBy("item").orderBy(
        "weight", "shingle", "copy"
    )
    cumulative_share = F.sum("weight").over(by_ascending_weight) / col("item_weight")
    index = (
        weights.withColumn("share", F.round(cumulative_share, 9))
        .filter(col("share") >= rules.min_similarity - _TOLERANCE)
        .select("item", "size", "shingle", col("fingerprint").alias("item_fingerprint"))
    )
    probes = windows.withColumn("shingle", explode(array_distinct("shingles")))
    candidates = Lookup(
        materialize(index.distinct(), "rarest"), ["size", "shingle"]
    ).join(probes)
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    beyond_radius = candidates.filter(hamming_distance > rules.radius)
    return beyond_radius.select(*DOCUMENT_KEY, "start", "item", "shingles").distinct()


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` of each shingle occurrence and the total weight of each item."""
    n_items = items.count()
    occurrences = items.select(
        "item",
        "size",
        "fingerprint",
        inline(_number_shingle_occurrences(col("shingles"))),
    )
    item_frequencies = occurrences.filter(col("copy") == 0).groupBy("shingle").count()
    weight = log1p(n_items / col("count")) / log1p(lit(n_items))
    weights = (
        occurrences.join(item_frequencies, "shingle")
        .withColumn("weight", weight)
        .drop("count")
    )
    totals = weights.groupBy("item").agg(F.sum("weight").alias("item_weight"))
    return materialize(weights.join(totals, "item"), "weights")


def _verify_candidates(
    candidates: DataFrame, weights: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the candidates whose exact ``similarity`` meets the threshold."""
    pair_key = [*DOCUMENT_KEY, "start", "item"]
    unmatched_count = count_if(col("weight").isNull())
    similarity = F.sum("weight") / (F.max("item_weight") + unmatched_count)
    candidate_shingles = candidates.select(
        *pair_key, inline(_number_shingle_occurrences(col("shingles")))
    )
    return (
        Lookup(weights, ["item", "shingle", "copy"])
        .join(candidate_shingles, "left", costly=True)
        .groupBy(*pair_key)
        .agg(F.round(similarity, 9).alias("similarity"))
        .filter(col("similarity") >= rules.min_similarity - _TOLERANCE)
    )


def _number_shingle_occurrences(shingles: Column) -> Column:
    """Make sorted shingles unique by pairing each with its 0-based occurrence index, ``copy``."""

    def number_occurrence(shingle: Column, index: Column) -> Column:
        occurrence = index + 1 - array_position(shingles, shingle)
        return struct(shingle.alias("shingle"), occurrence.alias("copy"))

    return transform(shingles, number_occurrence)
