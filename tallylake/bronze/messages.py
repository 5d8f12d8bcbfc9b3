"""The wire format: a UTF-8 JSON record per message, keyed by account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_text import (
    CORRUPT_RECORD_OPTIONS,
    is_valid_parse,
    is_json_object,
    parse_with_sentinel,
    extract_scalar_text,
    get_parsed_fields,
)
from tallylake.functions.numbers import is_finite
from tallylake.functions.times import format_event_time
from tallylake.schemas import RECORD, STRING, build_schema


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(RECORD.names)
) -> DataFrame:
    """Add the record's `fields` and a `status` to each message; no message stops the job.

    The broker's time becomes `kafka_timestamp`. A missing or wrongly typed field is null, except
    that a number in a text field becomes its text. `status` is `empty`, `malformed` (not one
    JSON object), `type_mismatch` (in a requested amount, label or location) or `ok`.
    """
    text = F.col("value").cast("string")
    record = F.col("_record")
    wanted = build_schema(*(RECORD[name] for name in fields))
    mistyped = F.from_json(
        text, build_schema(*wanted, **{"#fault": STRING}), CORRUPT_RECORD_OPTIONS
    )

    def checked(sealed: Column) -> Column:
        # A flawless message is parsed once. The others are looked at again, to tell what is wrong.
        flawless = F.when(is_valid_parse(sealed, text), get_parsed_fields(sealed))
        return flawless.when(is_json_object(text), mistyped)

    def value_of(name: str) -> Column:
        is_text = RECORD[name].dataType == STRING
        return (
            extract_scalar_text(record[name], text, name) if is_text else record[name]
        )

    status = (
        F.when(value_bytes() == 0, "empty")
        .when(record.isNull(), "malformed")
        .when(record["#fault"].isNotNull(), "type_mismatch")
        .otherwise("ok")
    )
    # Behind a generator the text is parsed once; a projection would be copied into each filter.
    return (
        messages.withColumnRenamed("timestamp", "kafka_timestamp")
        .withColumn(
            "_record",
            F.explode(F.transform(F.array(parse_with_sentinel(text, wanted)), checked)),
        )
        .withColumns({"status": status, **{name: value_of(name) for name in fields}})
        .drop("_record")
    )


def value_bytes() -> Column:
    """The length of a message's value, 0 for null."""
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Silver transactions as the `key` and `value` that `parse_messages` reads back."""
    point = [
        F.when(is_finite(F.col(name)), F.col(name)).alias(name)
        for name in ("lat", "lon")
    ]
    records = transactions.withColumns(
        {"timestamp": format_event_time("event_ts"), "location": F.struct(*point)}
    )
    value = F.to_json(F.struct(*RECORD.names), {"ignoreNullFields": "false"})
    return records.select(
        F.col("account_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
