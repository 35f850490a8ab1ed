"""Register the stored star schema in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.errors import TripmartError
from tripmart.functions.calendar import period_label
from tripmart.operators.joins import union_all
from tripmart.schemas import PERIOD_COLUMNS
from tripmart.sources.lake import DIMENSION_SCHEMAS, Lake
from tripmart.sources.storage import Folder
from tripmart.sources.tables import MonthlyTable, Table

FACT_TABLE_NAME = "fact_trips"


def register_star(lake: Lake, database: str) -> None:
    """Register the fact table and the four dimensions as external tables; no data is copied.

    Existing external tables are re-registered to point at this lake's paths.
    """
    location = _location_literal(
        Folder(lake.spark, f"{lake.curated_dir}/{database}.db")
    )
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )
    tables = {FACT_TABLE_NAME: lake.fact} | {
        name: lake.dimension(name) for name in DIMENSION_SCHEMAS
    }
    for name, table in tables.items():
        _register_table(table, f"{_quote_identifier(database)}.{name}")
    if lake.fact.months():
        discover_partitions(lake.spark, database)


def discover_partitions(spark: SparkSession, database: str) -> None:
    """Sync the fact table's catalog partitions with the directories in storage."""
    spark.sql(
        f"MSCK REPAIR TABLE {_quote_identifier(database)}.{FACT_TABLE_NAME} SYNC PARTITIONS"
    )


def get_table_sizes(spark: SparkSession, database: str) -> DataFrame:
    """Return row and column counts for each fact partition and each dimension in the catalog."""

    def get_table_size(name: str) -> DataFrame:
        df = spark.table(f"{_quote_identifier(database)}.{name}")
        is_partitioned = name == FACT_TABLE_NAME
        counts_df = df.groupBy(*(PERIOD_COLUMNS if is_partitioned else ())).count()
        return counts_df.select(
            lit(name).alias("table_name"),
            (period_label() if is_partitioned else lit("all")).alias("period"),
            col("count").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_all(map(get_table_size, [FACT_TABLE_NAME, *DIMENSION_SCHEMAS]))


def _register_table(table: Table, name: str) -> None:
    spark = table.spark
    if spark.catalog.tableExists(name):
        # Dropping an external table only removes metadata; dropping a managed one deletes its data.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TripmartError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(PERIOD_COLUMNS)})"
        if isinstance(table, MonthlyTable)
        else ""
    )
    location = _location_literal(table.folder)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _location_literal(folder: Folder) -> str:
    """Return the full path as a SQL literal. A relative one would resolve against the warehouse."""
    return "'" + folder.full_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
