"""Safe casts that return null for invalid values instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan, trim, unix_micros, when
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    NumericType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_BIT_WIDTHS = {ShortType(): 16, IntegerType(): 32}

# An ISO date with an optional time. Spark's built-in cast also accepts partial dates, time zone
# suffixes and control characters, which indicate a malformed field in this data.
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)? *\z"
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so ``NaN > 0`` is true."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def to_integer(number: Column, target: IntegralType = IntegerType()) -> Column:
    """Truncate to an integer. NaN and values that would overflow ``target`` become null."""
    limit = 2 ** (_INTEGER_BIT_WIDTHS[target] - 1)
    return when((number > -limit - 1) & (number < limit), number.cast(target))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss[.SSSSSS]``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), trim(text).try_cast("timestamp_ntz"))


def to_timestamp_ntz(value: Column, source: DataType) -> Column:
    """Convert any source type to ``timestamp_ntz``, reading timezone-aware timestamps as UTC."""
    if isinstance(source, TimestampNTZType):
        return value
    if isinstance(source, TimestampType):
        since_epoch = unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
        return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return parse_time(value.cast("string"))


def cast_column(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a column of type ``source`` to a ``timestamp_ntz``, integer or double ``target``."""
    if isinstance(target, TimestampNTZType):
        return to_timestamp_ntz(value, source)
    number = (
        value
        if isinstance(source, NumericType)
        else value.cast("string").try_cast("double")
    )
    if isinstance(target, IntegralType):
        return number if source == target else to_integer(number, target)
    return nan_to_null(number if source == target else number.cast(target))
