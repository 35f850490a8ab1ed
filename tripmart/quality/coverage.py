"""Coverage checks on the raw files: low-volume days, late-arriving records and unmapped codes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, median, when

from tripmart.functions.calendar import (
    days_of_month,
    month_ordinal,
    month_ordinal_at,
    period_label,
)
from tripmart.functions.casts import nan_to_null, to_integer
from tripmart.functions.labels import PAYMENT_LABELS, RATE_LABELS
from tripmart.functions.predicates import any_of, fails
from tripmart.operators.gaps import fill_gaps
from tripmart.operators.histograms import value_counts
from tripmart.operators.joins import union_all
from tripmart.schemas import PICKUP, SOURCE_PERIOD_COLUMNS
from tripmart.staging.conform import conform
from tripmart.staging.trips import DEDUP_KEY


def find_low_volume_days(raw: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return days with no rows, or below ``min_share`` of their monthly file's median daily count.

    A file that is truncated or missing a day can still pass the minimum monthly row count check.
    """
    in_source_month = month_ordinal(SOURCE_PERIOD_COLUMNS) == month_ordinal_at(PICKUP)
    pickup_date = when(in_source_month, col(PICKUP).cast("date")).alias("full_date")
    daily_counts = (
        conform(raw)
        .groupBy(*SOURCE_PERIOD_COLUMNS, pickup_date)
        .agg(count("*").alias("raw_rows"))
    )
    median_count = median("raw_rows").over(Window.partitionBy(*SOURCE_PERIOD_COLUMNS))
    return (
        fill_gaps(
            daily_counts,
            SOURCE_PERIOD_COLUMNS,
            "full_date",
            days_of_month(SOURCE_PERIOD_COLUMNS),
        )
        .withColumn("typical_rows", median_count)
        .filter(
            isnull("raw_rows") | (col("raw_rows") < min_share * col("typical_rows"))
        )
        .fillna({"raw_rows": 0})
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Count records by vendor and by the delay in months between pickup and source file.

    ``first_arrivals`` counts trips not seen in an earlier file, and ``arrived_share`` is their
    cumulative share of the vendor's trips. Redelivered records do not make a month look incomplete.
    """
    delay = month_ordinal(SOURCE_PERIOD_COLUMNS) - month_ordinal_at(PICKUP)
    is_first = col("months_late") == F.min("months_late").over(
        Window.partitionBy(*DEDUP_KEY)
    )
    vendor_window = Window.partitionBy("vendorid")
    cumulative_arrivals = F.sum("first_arrivals").over(
        vendor_window.orderBy("months_late")
    )
    return (
        conform(raw)
        .filter(col(PICKUP).isNotNull())
        .groupBy(*DEDUP_KEY, delay.alias("months_late"))
        .count()
        .withColumn("is_first", is_first)
        .groupBy("vendorid", "months_late")
        .agg(
            F.sum("count").alias("raw_rows"),
            count_if("is_first").alias("first_arrivals"),
        )
        .withColumn(
            "arrived_share",
            cumulative_arrivals / F.sum("first_arrivals").over(vendor_window),
        )
    )


def find_unmapped_codes(layouts: Iterable[DataFrame]) -> DataFrame:
    """Return payment and rate codes that staging would label ``Unknown``, and when they occur.

    Codes are counted as stored, before staging downcasts them. Missing codes get a separate row.
    """
    labels_by_column = {"payment_type": PAYMENT_LABELS, "ratecodeid": RATE_LABELS}
    code_columns = [
        nan_to_null(col(name).try_cast("double")).alias(name)
        for name in labels_by_column
    ]
    raw_codes = union_all(
        layout.select(*SOURCE_PERIOD_COLUMNS, *code_columns) for layout in layouts
    )
    is_unmapped = any_of(
        (col("column_name") == name)
        & fails(to_integer(col("value")).isin(list(labels)))
        for name, labels in labels_by_column.items()
    )
    return (
        value_counts(raw_codes, SOURCE_PERIOD_COLUMNS, list(labels_by_column))
        .filter(is_unmapped)
        .groupBy("column_name", col("value").alias("code"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            count("*").alias("months"),
            F.min(period_label(SOURCE_PERIOD_COLUMNS)).alias("first_period"),
            F.max(period_label(SOURCE_PERIOD_COLUMNS)).alias("last_period"),
        )
    )
