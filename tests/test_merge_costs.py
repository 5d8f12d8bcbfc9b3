"""Tests for the shuffle and storage costs of large merges into Silver."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallylake import schemas
from tallylake.operators import joins
from tallylake.operators.joins import MAX_BROADCAST_BYTES, split_by_keys, anti_join
from tallylake.operators.skew import MIN_SPLIT_ROWS_CONF
from tallylake.session import overriding
from tallylake.silver.history import with_timeline_measures, count_24h
from tallylake.silver.store import MIN_BULK_ROWS_CONF, Silver, with_features
from tallylake.sources.scratch import Scratch
from tests.builders import DAY, column_by, make_bronze_row, make_df, record, transaction
from tests.test_costs import counting

NO_BROADCAST_OPTIONS = {
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NUM_ACCOUNTS = 20
HISTORY = [
    transaction(n, n * 60, 1 + n, account_id=f"a{n % NUM_ACCOUNTS}")
    for n in range(2000)
]


def test_small_files_have_small_bloom_filters(spark, tmp_path):
    Silver(spark, str(tmp_path)).build(make_df(spark, HISTORY[:10]))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20_000


@pytest.mark.parametrize("count", [0, 5, 500])
def test_split_by_keys_and_anti_join_preserve_unmatched_rows(
    spark, at_either_size, count
):
    df = spark.range(1000).selectExpr("nullif(id, 999) AS key", "id")
    keys_df = spark.range(count).selectExpr("nullif(id, 0) AS key")
    candidates, unmatched = (
        set(column_by(part, "key", "id")) for part in split_by_keys(df, keys_df, "key")
    )
    assert (
        candidates >= set(range(1, count))
        and unmatched == set(range(1000)) - candidates
    )
    assert set(column_by(anti_join(df, keys_df, "key"), "key", "id")) == {
        0,
        *range(count, 1000),
    }


def test_intermediate_results_are_compressed(spark):
    ids_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id)) AS transaction_id"
    )
    with Scratch(spark) as scratch:
        (file_size,) = scratch.store(ids_df).select("_metadata.file_size").first()
    assert file_size < 24 * 20_000


def test_silver_uses_compact_encodings_regardless_of_session_config(spark, tmp_path):
    conf_key = "spark.sql.parquet.outputTimestampType"
    with overriding(spark, {conf_key: "INT96"}):
        Silver(spark, str(tmp_path)).build(make_df(spark, HISTORY[:100]))
        assert spark.conf.get(conf_key) == "INT96"
    (file,) = tmp_path.rglob("*.parquet")
    chunks = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    columns = {chunk["path_in_schema"]: chunk for chunk in chunks}
    assert columns["event_ts"]["physical_type"] == "INT64"
    assert not columns["account_avg_amount"]["has_dictionary_page"]
    assert columns["category"]["has_dictionary_page"]


def test_repeated_account_values_are_compressed_in_shuffle(spark, tmp_path):
    def make_row(n):
        device_id = sha256(str(n % 2000).encode()).hexdigest()
        return transaction(n, n, account_id=f"a{n % 2000}", device_id=device_id)

    df = make_df(spark, map(make_row, range(20_000))).coalesce(1)
    with counting(spark, tmp_path / "plain") as baseline_metrics:
        df.repartition("account_id").write.format("noop").save(mode="overwrite")
    with counting(spark, tmp_path / "features") as feature_metrics:
        with_features(df).write.format("noop").save(mode="overwrite")
    assert feature_metrics["shuffled_bytes"] < 0.7 * baseline_metrics["shuffled_bytes"]


def test_upsert_without_broadcast_shuffles_only_ids_of_replaced_rows(spark, tmp_path):
    # Use long synthetic device IDs so the stored rows dominate the data size.
    def make_row(n):
        device_id = "".join(
            sha256(f"{n} {part}".encode()).hexdigest() for part in range(16)
        )
        return HISTORY[n] | {"device_id": device_id}

    silver = Silver(spark, str(tmp_path / "silver")).build(
        make_df(spark, map(make_row, range(2000)))
    )
    bronze_df = make_df(
        spark, [make_bronze_row(record(str(n))) for n in range(1990)], schemas.BRONZE
    )
    settings = {**NO_BROADCAST_OPTIONS, MIN_BULK_ROWS_CONF: "1000"}
    with overriding(spark, settings), counting(spark, tmp_path / "log") as metrics:
        silver.upsert(bronze_df)
    assert metrics["shuffled_bytes"] < 500 * 2000
    expected = {
        str(n): "phone" if n < 1990 else make_row(n)["device_id"] for n in range(2000)
    }
    assert column_by(silver.read(), "device_id") == expected


@pytest.mark.parametrize("words", [1, 16, 2**21])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 999) AS key", "id")
    keys_df = spark.range(600).selectExpr("nullif(id % 500, 0) AS key")
    with overriding(spark, NO_BROADCAST_OPTIONS), Scratch(spark) as scratch:
        unmatched = column_by(anti_join(df, keys_df, "key", scratch), "key", "id")
    assert set(unmatched) == {n for n in range(2000) if not 0 < n % 1000 < 500}


def test_hot_account_marker_rows_omit_transaction_ids(spark, tmp_path):
    # Use long synthetic transaction IDs so they dominate the shuffle size.
    def make_row(n):
        transaction_id = "".join(
            sha256(f"{n} {part}".encode()).hexdigest() for part in range(16)
        )
        return transaction(transaction_id, n // 2000 * DAY)

    df = make_df(spark, map(make_row, range(4000)))
    with overriding(spark, {MIN_SPLIT_ROWS_CONF: "200"}):
        counts_df = with_timeline_measures(df, count_24h())
    with counting(spark, tmp_path / "log") as metrics:
        counts = column_by(counts_df, "tx_count_24h")
    assert list(counts.values()) == [2000] * 4000
    assert metrics["shuffled_bytes"] < 1500 * 4000


def test_small_delete_from_large_partitions_shuffles_only_affected_accounts(
    spark, tmp_path
):
    silver, rebuilt = (
        Silver(spark, str(tmp_path / name)) for name in ("silver", "rebuilt")
    )
    silver.build(make_df(spark, HISTORY))
    requests_df = make_df(spark, [{"transaction_id": "0"}], schemas.DELETE_REQUEST)
    with overriding(spark, {MIN_BULK_ROWS_CONF: "1000"}), counting(
        spark, tmp_path / "log"
    ) as metrics:
        assert silver.delete_requested(requests_df) == 1
    assert metrics["shuffled"] < len(HISTORY) / 4
    rebuilt.build(make_df(spark, HISTORY[1:]))
    assert set(silver.read().collect()) == set(rebuilt.read().collect())
