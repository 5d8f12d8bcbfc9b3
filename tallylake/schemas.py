"""Lakehouse table schemas and expected values for categorical transaction fields."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# The transaction types and spending categories that producers are expected to use.
TRANSACTION_TYPES = ("debit", "credit", "transfer")
CATEGORIES = (
    "food",
    "transport",
    "entertainment",
    "utilities",
    "shopping",
    "health",
    "education",
    "bills",
    "investment",
)


def build_schema(*base_fields: StructField, **extra_fields: DataType) -> StructType:
    """Build a schema from `base_fields` followed by nullable `extra_fields`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in extra_fields.items()),
        ]
    )


# The JSON payload of each message.
RECORD = build_schema(
    transaction_id=STRING,
    account_id=STRING,
    transaction_type=STRING,
    amount=DOUBLE,
    merchant=STRING,
    category=STRING,
    timestamp=STRING,
    location=MapType(STRING, DOUBLE),
    device_id=STRING,
    is_fraud=BOOLEAN,
)

MESSAGE = build_schema(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestamp_type=INT,
)

BRONZE = build_schema(
    *RECORD,
    kafka_timestamp=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    source=STRING,
    ingestion_year=INT,
    ingestion_month=INT,
    ingestion_day=INT,
)

SILVER = build_schema(
    transaction_id=STRING,
    account_id=STRING,
    transaction_type=STRING,
    amount=MONEY,
    merchant=STRING,
    category=STRING,
    event_ts=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    device_id=STRING,
    is_fraud=BOOLEAN,
    kafka_timestamp=TIMESTAMP,
)

# Storage schema shared by all Silver writers: transaction columns, features and change metadata.
STORED_SILVER = build_schema(
    *SILVER,
    hour_of_day=INT,
    day_of_week=INT,
    merchant_category=STRING,
    seconds_since_last=DOUBLE,
    km_from_last=DOUBLE,
    tx_count_24h=LONG,
    account_avg_amount=DOUBLE,
    account_median_amount=DOUBLE,
    is_amount_outlier=BOOLEAN,
    is_distant_location=BOOLEAN,
    is_suspicious=BOOLEAN,
    merge_action=STRING,
    merge_id=STRING,
    last_change_id=LONG,
    is_streamed=BOOLEAN,
    event_date=DATE,
)

SILVER_CHANGE = build_schema(
    *build_schema(
        change_id=LONG, commit_version=LONG, committed_at=TIMESTAMP, op=STRING
    ),
    *SILVER,
)

CONSUMER_OFFSET = build_schema(
    commit_id=LONG,
    group_id=STRING,
    partition=INT,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

DELETE_REQUEST = build_schema(
    request_id=LONG, account_id=STRING, transaction_id=STRING, requested_at=TIMESTAMP
)

MERCHANT = build_schema(merchant=STRING, merchant_category=STRING)

PROFILE_VERSION = build_schema(
    version_id=LONG,
    account_id=STRING,
    avg_amount=MONEY,
    median_amount=MONEY,
    top_category=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)

PROFILE_SNAPSHOT = build_schema(
    account_id=STRING,
    snapshot_ts=TIMESTAMP,
    avg_amount=MONEY,
    median_amount=MONEY,
    top_category=STRING,
)

JOB_RUN = build_schema(
    run_id=LONG,
    layer=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    input_rows=LONG,
    error_text=STRING,
)

STORAGE_OBJECT = build_schema(
    object_path=STRING, bucket=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)
