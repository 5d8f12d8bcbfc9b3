"""Test how many records jobs read and write, using metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest

from tallylake import schemas
from tallylake.gold.queries import gold_refresh
from tallylake.operators.skew import MIN_SPLIT_ROWS_CONF
from tallylake.session import overriding
from tallylake.silver.queries import velocity_24h
from tallylake.sources.dataset import load_silver
from tallylake.sources.tables import read_table_stream
from tallylake.streaming import accounts, windows
from tallylake.streaming.runner import Run
from tests.builders import DAY, add_parquet_file, record, transaction

# 30 dates with 100 accounts each; every account appears on only one date.
HISTORY = [transaction(n, n // 100 * DAY, account_id=f"a{n}") for n in range(3000)]
NEW_TRANSACTION_ARGS = {"name": "new", "seconds": 15 * DAY + 60, "account_id": "a1500"}


@contextmanager
def counting(spark, folder):
    """Yield I/O and shuffle totals for tasks run in the `with` block, populated on exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "costs").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def assert_second_batch_is_cheap(
    spark, folder, start_job, initial_rows, new_row, schema=schemas.SILVER
):
    def run_batch(rows):
        stream_df = read_table_stream(
            spark, add_parquet_file(folder / "inbox", rows, schema), schema
        )
        start_job(
            stream_df, Run(str(folder / "checkpoint"), drain=True)
        ).awaitTermination()

    run_batch(initial_rows)
    with counting(spark, folder / "events") as metrics:
        run_batch([new_row])
    assert 0 < metrics["written"] < len(HISTORY) / 20
    assert metrics["read"] < len(HISTORY) / 4


@pytest.fixture
def small_row_groups(spark):
    """Reduce the Parquet block size to simulate a large table with many row groups."""
    with overriding(spark, {"parquet.block.size": "1024"}):
        yield


@pytest.mark.parametrize("name", ["profiles", "alerts", "velocity"])
def test_incremental_io_is_limited_to_affected_account(
    spark, tmp_path, small_row_groups, name
):
    output_path = str(tmp_path / "output")
    profiles = accounts.open_live_profiles(spark, output_path)
    jobs = {
        "profiles": lambda *args: accounts.start_live_profiles(*args, profiles),
        "alerts": accounts.RuleAlerts(spark, output_path).start,
        "velocity": windows.VelocityMonitor(spark, output_path, min_count=2).start,
    }
    assert_second_batch_is_cheap(
        spark, tmp_path, jobs[name], HISTORY, transaction(**NEW_TRANSACTION_ARGS)
    )


@pytest.mark.parametrize(("query", "scans"), [(velocity_24h, 3.1), (gold_refresh, 8)])
def test_hot_key_splitting_stays_within_scan_budget(
    spark, tmp_path, medium_dataset, query, scans
):
    with overriding(spark, {MIN_SPLIT_ROWS_CONF: "200"}), counting(
        spark, tmp_path / "log"
    ) as metrics:
        query(spark, medium_dataset).write.format("noop").save(mode="overwrite")
    assert metrics["read"] <= scans * load_silver(spark, medium_dataset).count()
