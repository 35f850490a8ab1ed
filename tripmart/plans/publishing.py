"""Jobs that write the dashboard marts from the stored fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.marts.fares import fare_summary
from tripmart.marts.volume import trip_volume
from tripmart.marts.zones import busiest_routes
from tripmart.months import Month
from tripmart.sources.lake import Lake


def publish_marts(lake: Lake, zones: DataFrame) -> None:
    """Overwrite the volume, fares and flows marts."""
    fact = lake.fact.read()
    lake.volume_mart.overwrite(trip_volume(fact))
    lake.fares_mart.overwrite(fare_summary(fact, zones))
    lake.flows_mart.overwrite(busiest_routes(fact, zones))


def refresh_volume(lake: Lake, months: Sequence[Month]) -> None:
    """Recompute ``months`` of the volume mart, reading only those fact partitions."""
    lake.volume_mart.replace_months(
        trip_volume(lake.fact.read(months)), including=months
    )
