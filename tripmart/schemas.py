"""Column names and schema definitions for every layer."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BYTE = ByteType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DELIVERED_AT = "delivered_at"

ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# A trip's pickup month and the month of its source file, respectively.
PERIOD_COLUMNS = ("year", "month")
SOURCE_PERIOD_COLUMNS = ("source_year", "source_month")

# Columns that identify a trip, in hash order. Measures are excluded, so two records that differ
# only in their amounts are the same trip.
NATURAL_KEY = (
    "vendorid",
    PICKUP,
    DROPOFF,
    *ROUTE_COLUMNS,
    "ratecodeid",
    "payment_type",
)

# Numeric measures reported for each trip.
MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The current upstream schema, used by streaming reads. Batch jobs use each file's own schema.
RAW_SCHEMA = build_schema(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=LONG,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    source_year=INT,
    source_month=INT,
)
REISSUED_SCHEMA = build_schema(RAW_SCHEMA, delivered_at=TIMESTAMP_NTZ)

# The raw columns that staging needs, after each file's schema has been conformed.
CONFORMED_SCHEMA = build_schema(
    source_year=INT,
    source_month=INT,
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

STAGED_SCHEMA = build_schema(
    trip_id=STRING,
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    pickup_hour=INT,
    pickup_dayofweek=INT,
    pickup_weekend=INT,
    passenger_count=INT,
    trip_distance=FLOAT,
    pulocationid=INT,
    dolocationid=INT,
    ratecodeid=INT,
    rate_code_name=STRING,
    payment_type=INT,
    payment_type_name=STRING,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    total_amount=FLOAT,
    tip_rate=FLOAT,
    fare_per_mile=FLOAT,
    fare_per_minute=FLOAT,
    trip_duration_minutes=FLOAT,
    avg_speed_mph=FLOAT,
    revenue=FLOAT,
    year=INT,
    month=INT,
)

COMPACT_SCHEMA = build_schema(
    vendorid=SHORT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    pickup_hour=SHORT,
    pickup_dayofweek=SHORT,
    pickup_weekend=SHORT,
    passenger_count=SHORT,
    trip_distance=FLOAT,
    pulocationid=SHORT,
    dolocationid=SHORT,
    ratecodeid=SHORT,
    rate_code_name=STRING,
    payment_type=SHORT,
    payment_type_name=STRING,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    total_amount=FLOAT,
    tip_rate=FLOAT,
    fare_per_mile=FLOAT,
    fare_per_minute=FLOAT,
    trip_duration=FLOAT,
    avg_speed_mph=FLOAT,
    year=SHORT,
    month=SHORT,
)

FACT_SCHEMA = build_schema(
    trip_id=STRING,
    pickup_date_id=INT,
    pickup_time_id=INT,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    payment_type_id=INT,
    vendor_id=INT,
    passenger_count=INT,
    trip_distance=FLOAT,
    ratecodeid=INT,
    revenue=FLOAT,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    total_amount=FLOAT,
    tip_rate=FLOAT,
    fare_per_mile=FLOAT,
    fare_per_minute=FLOAT,
    trip_duration_minutes=FLOAT,
    avg_speed_mph=FLOAT,
    year=INT,
    month=INT,
)

SEQUENCED_FACT_SCHEMA = build_schema(
    trip_id=LONG,
    pickup_date_id=INT,
    pickup_time_id=INT,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    payment_type_id=INT,
    vendor_id=INT,
    passenger_count=SHORT,
    trip_distance=FLOAT,
    ratecodeid=SHORT,
    revenue=FLOAT,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    total_amount=FLOAT,
    tip_rate=FLOAT,
    fare_per_mile=FLOAT,
    fare_per_minute=FLOAT,
    trip_duration=FLOAT,
    avg_speed_mph=FLOAT,
    year=SHORT,
    month=SHORT,
)

DIM_DATE_SCHEMA = build_schema(
    full_date=DATE,
    date_key=INT,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    day=INT,
    day_name=STRING,
    day_of_week=INT,
    weekend=INT,
)
DIM_TIME_SCHEMA = build_schema(
    time_key=LONG, hour=LONG, day_of_week=LONG, part_of_day=STRING
)
DIM_TIME_FROM_MONDAY_SCHEMA = build_schema(
    time_key=INT, hour=BYTE, day_of_week=BYTE, part_of_day=STRING
)
DIM_LOCATION_SCHEMA = build_schema(location_key=INT, borough=STRING, zone=STRING)
DIM_PAYMENT_SCHEMA = build_schema(
    payment_key=LONG, payment_type_id=LONG, payment_type=STRING, is_cash=LONG
)
ZONE_SNAPSHOTS_SCHEMA = build_schema(
    entry_id=LONG, locationid=LONG, borough=STRING, zone_name=STRING, valid_from=DATE
)

# Failure reasons for months rejected by the monthly load.
LOAD_FAILURES_SCHEMA = build_schema(
    status=STRING, missing_column=STRING, year=INT, month=INT
)

VOLUME_MART_SCHEMA = build_schema(
    year=INT, month=INT, part_of_day=STRING, trips=LONG, revenue=DOUBLE
)

# Tables maintained by streaming jobs.
HOURLY_DEMAND_SCHEMA = build_schema(
    pulocationid=INT,
    window_start=TIMESTAMP_NTZ,
    trips=LONG,
    passengers=LONG,
    revenue=DOUBLE,
    year=INT,
    month=INT,
)
SLIDING_REVENUE_SCHEMA = build_schema(
    pickup_borough=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    reports=LONG,
    takings=DOUBLE,
    year=INT,
    month=INT,
)
BUSY_SESSIONS_SCHEMA = build_schema(
    pulocationid=INT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trips=LONG,
    year=INT,
    month=INT,
)
