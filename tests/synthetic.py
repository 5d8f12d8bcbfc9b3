"""Generate synthetic labelled transactions with the Silver schema for demos and load tests.

Values are derived by hashing the seed and row identifiers, so the output is deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import to_money
from tallylake.functions.times import SECOND, utc_timestamp_literal, add_microseconds
from tallylake.schemas import CATEGORIES, SILVER, TRANSACTION_TYPES

# Fraction of rows labelled as fraud, and the normal and fraudulent amount ranges in BRL.
FRAUD_RATE = 0.04
NORMAL_AMOUNT_RANGE = (10, 500)
FRAUD_AMOUNT_RANGE = (1_000, 10_000)


def generate_steady_traffic(
    spark: SparkSession,
    num_rows: int,
    start: str,
    rows_per_second: float = 2,
    num_accounts: int = 1_000,
    num_merchants: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Generate fixed-rate transactions from `start` (UTC) over pools of accounts and merchants."""
    row_id = F.col("id")
    event_ts = add_microseconds(
        utc_timestamp_literal(start), (row_id * (SECOND / rows_per_second)).cast("long")
    )
    template_df = spark.range(num_rows).select(
        F.concat(F.lit(f"{start}/"), row_id.cast("string")).alias("transaction_id"),
        F.pmod(F.xxhash64(F.lit(f"account{seed}"), row_id), F.lit(num_accounts)).alias(
            "account_id"
        ),
        F.pmod(
            F.xxhash64(F.lit(f"merchant{seed}"), row_id), F.lit(num_merchants)
        ).alias("merchant"),
        event_ts.alias("event_ts"),
        event_ts.alias("kafka_timestamp"),
    )
    return generate_traffic_like(template_df, seed)


def generate_traffic_like(
    template_df: DataFrame, seed: int = 0, fraud_rate: float = FRAUD_RATE
) -> DataFrame:
    """Generate one transaction per template row, preserving timing and account and merchant skew.

    Normal rows use a fixed location and device per account; fraudulent rows use random ones.
    Identifiers are hashed with a non-secret seed, so this does not anonymise the input.
    """
    transaction_id = F.col("transaction_id")
    account_id = F.col("account_id").cast("string")

    def uniform(salt: str, key: Column, low: float = 0, high: float = 1) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), key), 11)
        return low + bits / 2.0**53 * (high - low)

    def choice(salt: str, options: Sequence[str]) -> Column:
        return F.lit(list(options))[
            uniform(salt, transaction_id, 0, len(options)).cast("int")
        ]

    def hash_key(salt: str, key: Column) -> Column:
        return F.md5(F.concat(F.lit(f"{salt}/{seed}/"), key.cast("string")))

    def make_uuid(salt: str, key: Column) -> Column:
        pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(hash_key(salt, key), pattern, "$1-$2-4$3-a$4-$5")

    is_fraud = uniform("fraud", transaction_id) < fraud_rate
    origin_key = F.when(is_fraud, transaction_id).otherwise(account_id)
    amount = F.when(
        is_fraud, uniform("amount", transaction_id, *FRAUD_AMOUNT_RANGE)
    ).otherwise(uniform("amount", transaction_id, *NORMAL_AMOUNT_RANGE))
    columns = {
        "transaction_id": make_uuid("id", transaction_id),
        "account_id": F.upper(hash_key("account", account_id).substr(1, 18)),
        "transaction_type": choice("type", TRANSACTION_TYPES),
        "amount": to_money(amount),
        "merchant": F.concat(
            F.lit("Shop "), hash_key("merchant", F.col("merchant")).substr(1, 16)
        ),
        "category": choice("category", CATEGORIES),
        "lat": F.round(uniform("lat", origin_key, -90, 90), 6),
        "lon": F.round(uniform("lon", origin_key, -180, 180), 6),
        "device_id": make_uuid("device", origin_key),
        "is_fraud": is_fraud,
    }
    return template_df.withColumns(columns).select(*SILVER.names)
