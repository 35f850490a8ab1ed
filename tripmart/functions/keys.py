"""Surrogate and foreign keys, computed from row values to avoid lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    dayofyear,
    isnull,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tripmart.schemas import NATURAL_KEY


def trip_key(columns: Sequence[str] = NATURAL_KEY) -> Column:
    """Return the SHA-256 hash of a trip's natural key, which is stable across loads.

    Nulls get a placeholder because ``concat_ws`` skips them, which could cause key collisions.
    """
    parts = [coalesce(col(name).cast("string"), lit("NULL")) for name in columns]
    return sha2(concat_ws("||", *parts), 256)


def packed_key(key: Column) -> Column:
    """Encode an ID as a collision-free binary comparison key, halving the size of hex hashes."""
    as_hash = concat(lit(b"\x00"), unhex(key))
    as_text = concat(lit(b"\x01"), key.cast("binary"))
    return when(key.rlike(r"\A[0-9a-f]{64}\z"), as_hash).otherwise(as_text)


def date_key(time: Column) -> Column:
    """Return the day of the year as a date key. It is only unique within a year."""
    return dayofyear(time)


def time_key(hour: Column, day_of_week: Column) -> Column:
    """Return an hour-of-week key, e.g. 870 for 08:00 on weekday 7."""
    return hour * 100 + day_of_week * 10


def null_safe_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash that includes null positions, which ``xxhash64`` alone ignores."""
    null_bitmask = sum(
        isnull(name).cast("int") * 2**bit for bit, name in enumerate(columns)
    )
    return xxhash64(null_bitmask, *columns)
