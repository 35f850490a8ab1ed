"""Feature engineering and grouped training utilities shared by the two linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    try_element_at,
    when,
)

from tripmart.functions.clock import timestamp_ntz_literal
from tripmart.schemas import PICKUP
from tripmart.scratch import materialize
from tripmart.star.zones import with_zone

# Categorical features available at pickup time. Null is treated as its own category.
CONTEXT_FEATURES = (
    "pickup_zone",
    "pickup_area",
    "dropoff_area",
    "hour",
    "weekend_hour",
    "rate",
)


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients: an intercept, an effect per category and a slope per numeric feature."""

    intercept: float
    effects: dict[str, dict[str, float]]
    slopes: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression. Unseen categories contribute 0."""
        total = lit(self.intercept)
        for name, effects in self.effects.items():
            lookup = map_from_arrays(lit(list(effects)), lit(list(effects.values())))
            total += coalesce(try_element_at(lookup, name), lit(0.0))
        return total + sum(slope * col(name) for name, slope in self.slopes.items())


def split_by_cutoff(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff`` and those picked up at or after it."""
    is_before_cutoff = col(PICKUP) < timestamp_ntz_literal(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def with_context_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``CONTEXT_FEATURES`` columns. An area combines a borough and a service zone."""
    areas = zones.withColumn("area", concat_ws("/", "borough", "service_zone"))
    enriched_trips = with_zone(trips, areas, "pulocationid", pickup_area="area")
    return with_zone(
        enriched_trips, areas, "dolocationid", dropoff_area="area"
    ).withColumns(
        {
            "pickup_zone": to_category("pulocationid"),
            "pickup_area": to_category("pickup_area"),
            "dropoff_area": to_category("dropoff_area"),
            "hour": to_category("pickup_hour"),
            "weekend_hour": to_category(
                when(col("pickup_weekend") == 1, col("pickup_hour"))
            ),
            "rate": to_category("rate_code_name"),
        }
    )


def to_category(column: str | Column) -> Column:
    """Convert a column to a label that is never null or empty, since the encoders reject both."""
    return concat_ws("=", lit("is"), column)


def log_miles() -> Column:
    """Return the log of the trip distance, clipped to a plausible range."""
    return log(least(greatest("trip_distance", lit(0.1)), lit(60.0)))


def fit_grouped_model(
    grouped_df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    estimator: Estimator,
    penalty: float,
) -> LinearModel | None:
    """Fit ``estimator`` on pre-aggregated rows, each with a ``label`` and weighted by ``trips``.

    Pre-aggregating lets each training iteration scan groups instead of individual trips. The ridge
    ``penalty`` does not scale with data size, so it shrinks the coefficients of rare categories and
    has little effect on common ones. Returns ``None`` if there is no training data.
    """
    grouped_df = materialize(grouped_df, "training-cells")
    trip_count = grouped_df.agg(F.sum("trips")).first()[0]
    if not trip_count:
        return None
    index_columns = [f"{name}_index" for name in categorical_columns]
    one_hot_columns = [f"{name}_indicator" for name in categorical_columns]
    stages = [
        # Reserve an index for unseen values so that the encoder accepts features with only one
        # distinct value. The encoder then drops the extra index.
        StringIndexer(
            inputCols=list(categorical_columns),
            outputCols=index_columns,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
        ),
        VectorAssembler(
            inputCols=[*one_hot_columns, *numeric_columns], outputCol="features"
        ),
        estimator.setParams(
            weightCol="trips", regParam=penalty / trip_count, standardization=False
        ),
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(grouped_df).stages

    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: {value: next(coefficients) for value in values}
        for name, values in zip(categorical_columns, indexer.labelsArray)
    }
    return LinearModel(
        model.intercept, effects, dict(zip(numeric_columns, coefficients, strict=True))
    )
