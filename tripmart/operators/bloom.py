"""Filter out rows with no matching join key before the shuffle.

Implements a blocked Bloom filter (Putze, Sanders and Singler, 2007) with built-in functions. The
filter is a table of 64-bit words, and each key sets a few bits in a single word.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# A word and its index take 16 bytes, which caps the broadcast data at 64 MB.
MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4  # false positive rate of about 0.5%
_MAX_KEYS_PER_WORD = 24  # false positive rate above one third


def bloom_filter_rows(
    df: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep rows whose ``on`` key is among the ``n_keys`` rows of ``keys``, plus false positives.

    The key columns must have the same types on both sides. Matching is null-safe. Returns ``df``
    unfiltered if there are too many keys for a size-capped filter to be effective.
    """
    if n_keys > MAX_WORDS * _MAX_KEYS_PER_WORD:
        return df
    key_hash = xxhash64(*on)
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bit_positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    words = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(bitwise_not("_bits")) == 0)
    return df.join(broadcast(words), is_set, "left_semi")
