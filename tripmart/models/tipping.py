"""Predict whether a card payment includes a tip."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, lit, log

from tripmart.marts.fares import filter_card_payments
from tripmart.models.linear import (
    CONTEXT_FEATURES,
    to_category,
    fit_grouped_model,
    log_miles,
    split_by_cutoff,
    with_context_features,
)
from tripmart.operators.joins import join_lookup
from tripmart.scratch import materialize

# Total and revenue depend on the tip, so they are excluded to avoid target leakage.
_FEATURES = (*CONTEXT_FEATURES, "length")

# Pseudo-count of trips used to smooth each vendor's tip rate towards the global rate.
_PRIOR_TRIPS = 20


def predict_tipping(trips: DataFrame, zones: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on card trips before ``cutoff`` and predict the tip probability of the remaining ones.

    The model is a logistic regression. Staging accepts any vendor id, so vendor is target-encoded
    rather than categorical. The probability is null if there is no training data.
    """
    examples = with_context_features(filter_card_payments(trips), zones).withColumns(
        {
            "length": to_category(floor(log_miles())),
            "label": (col("tip_amount") > 0).cast("int"),
        }
    )
    train_df, test_df = split_by_cutoff(examples, cutoff)
    train_counts = train_df.groupBy(*_FEATURES, "vendorid", "label").agg(
        count("*").alias("trips")
    )
    train_counts = materialize(train_counts, "vendor-cells")
    vendor_offsets = materialize(_compute_vendor_offsets(train_counts), "vendors")

    def with_vendor_offset(df: DataFrame) -> DataFrame:
        return join_lookup(df, vendor_offsets, ["vendorid"], "left").fillna(
            {"vendor_lead": 0.0}
        )

    estimator = LogisticRegression(family="binomial", tol=1e-4)
    model = fit_grouped_model(
        with_vendor_offset(train_counts),
        _FEATURES,
        ["vendor_lead"],
        estimator,
        penalty=5.0,
    )
    probability = (
        lit(None).cast("double") if model is None else 1 / (1 + exp(-model.score()))
    )
    scored = with_vendor_offset(test_df).select("trip_id", "label", probability)
    return scored.toDF("trip_id", "tipped", "tip_probability")


def _compute_vendor_offsets(train_counts: DataFrame) -> DataFrame:
    """Compute each vendor's smoothed log-odds of a tip minus the global log-odds."""
    tipped_count = F.sum(col("label") * col("trips"))
    trip_count = F.sum("trips")
    global_rate = lit(
        train_counts.agg((tipped_count + 1) / (trip_count + 2)).first()[0]
    ).cast("double")
    vendor_rate = (tipped_count + _PRIOR_TRIPS * global_rate) / (
        trip_count + _PRIOR_TRIPS
    )
    offset = log(vendor_rate / (1 - vendor_rate)) - log(global_rate / (1 - global_rate))
    return train_counts.groupBy("vendorid").agg(offset.alias("vendor_lead"))
