"""Map codes and flags to human-readable labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    nullif,
    try_element_at,
    when,
)

# Payment and rate code labels, as defined by the data publisher.
PAYMENT_LABELS = {
    0: "Flex Fare",
    1: "Credit",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
RATE_LABELS = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group ride",
    99: "Null/Unknown",
}

CARD_PAYMENT = 1
CASH_PAYMENT = 2
STANDARD_RATE = 1


def decode(
    code: Column, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Look up the label for ``code``, returning ``default`` for null or unknown codes."""
    lookup = create_map(*[lit(item) for entry in labels.items() for item in entry])
    return coalesce(try_element_at(lookup, code.cast("int")), lit(default))


def label_at_index(index: Column, labels: Sequence[str]) -> Column:
    """Return the element of ``labels`` at the zero-based ``index``."""
    return get(lit(list(labels)), index)


def concat_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, in order, or null if none are true."""
    flag_names = concat_ws(",", *[when(flag, name) for name, flag in flags.items()])
    return nullif(flag_names, lit(""))
