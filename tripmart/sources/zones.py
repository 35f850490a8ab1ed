"""Read and write the publisher's zone lookup, a CSV file with a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tripmart.errors import SchemaError, TripmartError
from tripmart.sources.storage import Folder

# Maps CSV header names to column names.
_HEADER_TO_COLUMN = {
    "LocationID": "locationid",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}
_OPTIONAL_COLUMNS = {"service_zone"}

# Use RFC 4180 quoting and disable trimming so that names are preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup, matching columns by name. Empty fields and malformed ids become null.

    Duplicate ids raise an error, because they would fan out trips in a join.
    """
    if not Folder(spark, path).has():
        raise TripmartError(f"there is no zone list at {path}")
    raw_df = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)
    headers = {name.lower(): name for name in raw_df.columns}
    missing = [
        name
        for name in _HEADER_TO_COLUMN
        if name.lower() not in headers and name not in _OPTIONAL_COLUMNS
    ]
    if missing:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")

    def resolve_column(name: str) -> Column:
        if name.lower() not in headers:
            return lit(None).cast("string")
        return nullif(col(headers[name.lower()]), lit(""))

    zones_df = raw_df.select(
        *[
            resolve_column(name).alias(column)
            for name, column in _HEADER_TO_COLUMN.items()
        ]
    )
    zones_df = zones_df.withColumn("locationid", col("locationid").try_cast("long"))
    duplicate = (
        zones_df.groupBy("locationid").count().dropna().filter(col("count") > 1).first()
    )
    if duplicate:
        raise TripmartError(f"{path} lists zone {duplicate.locationid} more than once")
    return zones_df


def write_zone_csv(zones_df: DataFrame, path: str) -> None:
    """Export a zone lookup in the publisher's format."""
    fields = [col(column).alias(name) for name, column in _HEADER_TO_COLUMN.items()]
    zones_df.select(*fields).write.csv(path, quoteAll=True, **_CSV_OPTIONS)
