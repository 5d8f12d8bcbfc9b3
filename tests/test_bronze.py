"""Test message parsing, publishing and ingestion."""

import json
from collections import Counter, defaultdict
from datetime import date
from operator import itemgetter

from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.bronze import ingest, queries
from tallylake.bronze.messages import encode_messages, parse_messages
from tallylake.monitoring.topic import detect_schema_drift
from tallylake.sources.dataset import load_silver
from tallylake.sources.tables import read_table
from tallylake.sources.topic import FolderTopic, KafkaTopic, open_topic
from tallylake.streaming.runner import Run
from tests.builders import (
    add_parquet_file,
    column_by,
    collect_dicts,
    remove_last_commit,
    make_df,
    message,
    record,
    read_stored_rows,
    transaction,
)
from tests.comparison import assert_same_rows
from tests.plain import parse_record
from tests.synthetic import generate_traffic_like, generate_steady_traffic

# Synthetic payloads, many deliberately corrupted, with their expected status and parsed fields.
PARSE_CASES = [
    (None, "empty", {}),
    (b"", "empty", {}),
    (b"{}", "ok", {}),
    (b' {"merchant": "a\\u00e7"}\n', "ok", {"merchant": "aç"}),
    (b'{"Amount": 1, "amount": 5}', "ok", {"amount": 5.0}),
    (
        b'{"account_id": 12, "merchant": 1.5}',
        "ok",
        {"account_id": "12", "merchant": "1.5"},
    ),
    (b'{"account_id": true, "merchant": {"a": 1}, "category": []}', "ok", {}),
    (
        b'{"account_id": "true", "merchant": "[x]"}',
        "ok",
        {"account_id": "true", "merchant": "[x]"},
    ),
    (
        b'{"account_id": 1.10, "merchant": 1e3}',
        "ok",
        {"account_id": "1.10", "merchant": "1e3"},
    ),
    (
        b'{"merchant": "\\" 1.50", "category": -0}',
        "ok",
        {"merchant": '" 1.50', "category": "-0"},
    ),
    (
        b'{"is_fraud": true, "merchant": 1e999}',
        "ok",
        {"merchant": "1e999", "is_fraud": True},
    ),
    (b'{"is_fraud": true, "#seal": 1, "#fault": "x"}', "ok", {"is_fraud": True}),
    (
        b'{"is_fraud": true, "#seal": [], "amount": {}}',
        "type_mismatch",
        {"is_fraud": True},
    ),
    (b'{"amount": "12.5", "merchant": "m"}', "type_mismatch", {"merchant": "m"}),
    (b'{"amount": "NaN"}', "type_mismatch", {}),
    (b'{"is_fraud": "true"}', "type_mismatch", {}),
    (b'{"is_fraud": 1}', "type_mismatch", {}),
    (
        b'{"location": {"lat": "x", "lon": 2}, "amount": 1}',
        "type_mismatch",
        {"amount": 1.0},
    ),
    (
        b'{"location": {"lat": {"amount": 2}}, "merchant": "m"}',
        "type_mismatch",
        {"merchant": "m"},
    ),
    (b'{"location": {"lat": null}}', "ok", {"location": [("lat", None)]}),
    (b'{"amount": NaN}', "malformed", {}),
    (b'{"amount": 1} tail', "malformed", {}),
    (b'{"amount": 1},{"amount": 2}', "malformed", {}),
    (b'{"amount": 1},{"#seal": 0}]', "malformed", {}),
    (b'{}], "values": [{"amount": 1}', "malformed", {}),
    (b'{"location": {"lat": 1,}, "amount": 1}', "malformed", {}),
    (b'{"merchant": "a\nb"}', "malformed", {}),
    (b'{"merchant": "\xff"}', "malformed", {}),
    (b'[{"amount": 1}]', "malformed", {}),
    (b"[]", "malformed", {}),
    (b'""', "malformed", {}),
    (b"null", "malformed", {}),
]


def test_parsing_is_strict_about_syntax_and_lenient_about_fields(spark):
    messages = [
        message(offset, value) for offset, (value, *_) in enumerate(PARSE_CASES)
    ]
    parsed = collect_dicts(
        parse_messages(make_df(spark, messages, schemas.MESSAGE)).orderBy("offset")
    )
    fields = [
        {n: row[n] for n in schemas.RECORD.names if row[n] is not None}
        for row in parsed
    ]
    assert [
        (row["value"], row["status"], row_fields)
        for row, row_fields in zip(parsed, fields)
    ] == PARSE_CASES


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    messages = [message(0, b'{"amount": 1, "\\u0061mount": "x"}'), message(1, b"{}")]
    drift_df = detect_schema_drift(make_df(spark, messages, schemas.MESSAGE))
    actual = drift_df.select(
        "field_name", "json_type", "share_pct", "verdict"
    ).collect()
    assert actual == [("amount", "string", 50.0, "wrong_type")]


def test_ingestion_keeps_one_row_per_message(spark, medium_dataset):
    rows = collect_dicts(queries.bronze_ingest_stream(spark, medium_dataset))
    expected = [
        {
            **parse_record(row["value"]),
            "kafka_timestamp": row["timestamp"],
            "source": "kafka",
        }
        for row in read_stored_rows(medium_dataset, "topic_messages")
    ]
    get_values = itemgetter(*expected[0])
    assert_same_rows(map(get_values, rows), map(get_values, expected))
    for row in rows:
        partition_date = date(*(row[part] for part in ingest.INGESTION_DATE))
        assert partition_date == row["ingestion_timestamp"].date()


def test_batch_replay_after_crash_writes_no_duplicates(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    runner = Run(str(tmp_path / "checkpoint"), drain=True)

    def publish_and_ingest(offsets):
        messages = [message(offset, record(f"t{offset}")) for offset in offsets]
        topic = FolderTopic(
            add_parquet_file(tmp_path / "topic", messages, schemas.MESSAGE)
        )
        ingest.start_ingestion(
            spark, topic, bronze_path, runner, "earliest"
        ).awaitTermination()

    publish_and_ingest([0, 1])
    remove_last_commit(tmp_path / "checkpoint")
    publish_and_ingest([2])
    bronze_df = spark.read.parquet(bronze_path)
    assert bronze_df.columns == schemas.BRONZE.names
    assert sorted(row.transaction_id for row in bronze_df.collect()) == [
        "t0",
        "t1",
        "t2",
    ]


def test_backfill_is_idempotent_and_quarantine_preserves_raw_bytes(spark, tmp_path):
    messages = [
        message(offset, value) for offset, (value, *_) in enumerate(PARSE_CASES)
    ]
    topic = FolderTopic(add_parquet_file(tmp_path / "topic", messages, schemas.MESSAGE))
    bronze_path, quarantine_path, checkpoint_path = (
        str(tmp_path / name) for name in ("b", "q", "c")
    )
    for _ in range(2):
        ingest.backfill(spark, topic, bronze_path, quarantine_path, checkpoint_path)
    assert read_table(spark, bronze_path).count() == len(PARSE_CASES)
    invalid_payloads = {
        offset: value
        for offset, (value, status, _) in enumerate(PARSE_CASES)
        if status != "ok"
    }
    assert (
        column_by(read_table(spark, quarantine_path), "raw_value", "offset")
        == invalid_payloads
    )


def test_partitioning_by_category_preserves_all_values(spark, awkward_dataset):
    def get_partition_key(row):
        return row["category"], row["ingestion_year"], row["ingestion_month"]

    actual = collect_dicts(queries.bronze_partition_by_category(spark, awkward_dataset))
    expected = Counter(
        map(get_partition_key, read_stored_rows(awkward_dataset, "bronze_transactions"))
    )
    assert {get_partition_key(row): row["row_count"] for row in actual} == expected
    assert {row["file_count"] for row in actual} == {1}


def test_published_messages_decode_to_source_transactions(spark, awkward_dataset):
    silver_rows = read_stored_rows(awkward_dataset, "silver_transactions")
    unpublished = {row["transaction_id"]: row for row in silver_rows}
    partitions_by_key = defaultdict(set)
    for row in collect_dicts(queries.topic_publish_keyed(spark, awkward_dataset)):
        source = unpublished.pop(row["transaction_id"])
        location = {name: source[name] for name in ("lat", "lon")}
        location = {
            name: value if value == value else None for name, value in location.items()
        }
        source.update(amount=float(source["amount"]), location=location, **location)
        source.update(timestamp=source["event_ts"].replace(tzinfo=None).isoformat())
        assert json.loads(row["message_value"]) == {
            n: source[n] for n in schemas.RECORD.names
        }
        assert all(row[name] == source[name] for name in row.keys() & source.keys())
        assert row["message_key"] == source["account_id"]
        partitions_by_key[row["message_key"]].add(row["partition"])
    assert not unpublished
    assert all(
        partitions in ({0}, {1}, {2}) for partitions in partitions_by_key.values()
    )


def test_partition_offsets_stay_contiguous_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    df = make_df(
        spark, [transaction(n, account_id=f"a{n % 7}") for n in range(40)]
    ).repartition(5)
    for _ in range(2):
        topic.publish(encode_messages(df))
    partition_offsets = (
        topic.read(spark).groupBy("partition").agg(F.collect_list("offset")).collect()
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for _, offsets in partition_offsets
    )
    assert sum(len(offsets) for _, offsets in partition_offsets) == 80


def test_kafka_options():
    topic = open_topic("kafka://broker:9092/payments")
    assert topic == KafkaTopic("broker:9092", "payments")
    assert topic.reader_options("latest")["failOnDataLoss"] == "false"
    starting_offsets = json.loads(topic.reader_options({1: 7})["startingOffsets"])
    assert starting_offsets == {"payments": {"0": -1, "1": 7, "2": -1}}
    assert topic.writer_options()["kafka.acks"] == "all"


def test_synthetic_traffic_matches_template_distribution(spark, medium_dataset):
    synthetic_rows = collect_dicts(
        generate_traffic_like(load_silver(spark, medium_dataset))
    )
    template_rows = read_stored_rows(medium_dataset, "silver_transactions")
    for name in ("transaction_id", "account_id", "merchant", "event_ts"):
        frequencies = [
            sorted(Counter(row[name] for row in rows).values())
            for rows in (synthetic_rows, template_rows)
        ]
        assert frequencies[0] == frequencies[1]
    assert (
        0.03
        < sum(row["is_fraud"] for row in synthetic_rows) / len(synthetic_rows)
        < 0.05
    )
    for row in synthetic_rows:
        low, high = (1000, 10000) if row["is_fraud"] else (10, 500)
        assert (
            low <= row["amount"] <= high
            and abs(row["lat"]) <= 90
            and abs(row["lon"]) <= 180
        )
    assert {row["category"] for row in synthetic_rows} == set(schemas.CATEGORIES)


def test_steady_traffic_is_deterministic_per_seed(spark):
    def take_first_ten(num_rows, seed):
        return generate_steady_traffic(
            spark, num_rows, "2025-01-01T00:00:00", seed=seed
        ).take(10)

    assert (
        take_first_ten(10, seed=1)
        == take_first_ten(500, seed=1)
        != take_first_ten(10, seed=2)
    )
