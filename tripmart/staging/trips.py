"""Build the staged table: one enriched row per valid trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, struct

from tripmart.functions.calendar import day_of_week, period_columns, weekend_flag
from tripmart.functions.keys import trip_key
from tripmart.functions.labels import PAYMENT_LABELS, RATE_LABELS, decode
from tripmart.functions.measures import metered_minutes, trip_ratios, revenue
from tripmart.operators.frames import project_to_schema
from tripmart.operators.ranges import balanced_partition_count
from tripmart.rules import TRIP_RULES, TripRules
from tripmart.schemas import NATURAL_KEY, PERIOD_COLUMNS, PICKUP, STAGED_SCHEMA
from tripmart.session import built_once
from tripmart.staging.conform import conform
from tripmart.staging.validity import trip_checks, get_valid_records

# Deduplication keeps the record that sorts highest on these columns; nulls sort lowest.
DEDUP_ORDER = (
    "total_amount",
    "fare_amount",
    "tip_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "trip_distance",
    "passenger_count",
)

# The natural key with its most selective column first. Spark sorts by a prefix of the first key and
# compares whole rows only on ties, so this order makes grouping by trip markedly faster.
DEDUP_KEY = (PICKUP, *[name for name in NATURAL_KEY if name != PICKUP])


def stage(
    raw: DataFrame, rules: TripRules = TRIP_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Conform, validate, deduplicate and enrich raw records with a single shuffle.

    Columns in ``per`` are added to the deduplication key and kept in the output.
    """
    return enrich(
        deduplicate_trips(get_valid_records(raw, rules, keep=per), per), keep=per
    )


def stage_for_writing(
    raw: DataFrame, rules: TripRules = TRIP_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`stage`, clustered by month. Eagerly counts pickups in ``raw``.

    Range partitioning by pickup time co-locates duplicates and clusters by month in one shuffle.
    It cannot split a single hot pickup time, so skewed input falls back to :func:`stage_by_month`.
    """
    # With only the period check, the count scans three columns and still covers every valid record.
    num_partitions = balanced_partition_count(
        conform(raw).filter(trip_checks(rules)["period"]), PICKUP
    )
    if num_partitions is None:
        return stage_by_month(raw, rules, per)
    records = get_valid_records(raw, rules, keep=per).repartitionByRange(
        num_partitions, PICKUP
    )
    return enrich(deduplicate_trips(records, per), keep=per)


def stage_by_month(
    raw: DataFrame, rules: TripRules = TRIP_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`stage`, rebalanced by month for writing.

    The rebalance is a second shuffle, run before enrichment while rows are a third of their final
    size. It coalesces small months and splits large ones, so each task writes few files.
    """
    trips = deduplicate_trips(get_valid_records(raw, rules, keep=per), per)
    return enrich(
        trips.withColumns(period_columns(PICKUP)).hint("rebalance", *PERIOD_COLUMNS),
        keep=per,
    )


def deduplicate_trips(
    records: DataFrame, per: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Keep one conformed record per trip, computing the ``also`` aggregates over all its records.

    Groups by the natural key rather than its hash, which keeps the 64-character ID out of the
    shuffle and hashes only deduplicated rows. Partial aggregation also removes duplicates before
    the shuffle, so a trip duplicated millions of times is shuffled once per input task.
    """
    best_record = F.max(struct(*DEDUP_ORDER)).alias("_survivor")
    trips = records.groupBy(*DEDUP_KEY, *per).agg(best_record, *also)
    return trips.select("*", "_survivor.*").drop("_survivor")


def enrich(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the trip key, date parts, labels and ratios. Computes in doubles and downcasts last."""
    return trips.select(*_build_staged_columns(), *keep)


@built_once
def _build_staged_columns() -> list[Column]:
    pickup = col(PICKUP)
    derived = {
        "trip_id": trip_key(),
        "pickup_hour": hour(pickup),
        "pickup_dayofweek": day_of_week(pickup),
        "pickup_weekend": weekend_flag(pickup),
        "rate_code_name": decode(col("ratecodeid"), RATE_LABELS, "Unknown"),
        "payment_type_name": decode(col("payment_type"), PAYMENT_LABELS, "Unknown"),
        "revenue": revenue(),
        "trip_duration_minutes": metered_minutes(),
        **trip_ratios(metered_minutes()),
        **period_columns(pickup),
    }
    return project_to_schema(STAGED_SCHEMA, derived)
