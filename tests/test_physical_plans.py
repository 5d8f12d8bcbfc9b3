"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest

from tallylake.bronze.ingest import INGESTION_DATE, to_bronze
from tallylake.bronze.messages import parse_messages
from tallylake.bronze.storage import filter_large_amounts, read_layout, rewrite_layout
from tallylake.catalog import all_queries
from tallylake.fraud.rules import DEFAULT_RULES
from tallylake.gold.fraud_reports import fraud_cases
from tallylake.schemas import BRONZE
from tallylake.session import overriding
from tallylake.silver.history import count_24h
from tallylake.sources.dataset import load_bronze, load_messages, load_silver, published
from tallylake.streaming.topic_watch import fraud_alerts

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}$", plan, re.MULTILINE))


def test_ingestion_has_no_shuffle(spark, small_dataset, explain):
    assert "Exchange" not in explain(to_bronze(load_messages(spark, small_dataset)))


def test_filtering_parsed_messages_does_not_reparse_json(spark, small_dataset, explain):
    messages_df = load_messages(spark, small_dataset)
    plans = [
        explain(transform(messages_df)) for transform in (parse_messages, fraud_alerts)
    ]
    assert plans[0].count("StructField(#fault") == plans[1].count("StructField(#fault")
    assert plans[1].count("explode(transform(array(from_json(") == 1


def test_all_timeline_features_share_one_shuffle_and_sort(
    spark, small_dataset, explain
):
    plan = explain(DEFAULT_RULES.flag(load_silver(spark, small_dataset), count_24h()))
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Sort")) == (1, 1)
    assert "Python" not in plan


def test_fraud_rule_codegen_stays_below_jit_method_size_limit(
    spark, small_dataset, as_if_huge, explain
):
    cases_df = fraud_cases(DEFAULT_RULES.flag(load_silver(spark, small_dataset)))
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain(cases_df, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_bronze_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, small_dataset, explain
):
    bronze_df = published(load_bronze(spark, small_dataset), "bronze", INGESTION_DATE)
    plan = explain(
        filter_large_amounts(bronze_df, 500, date(2024, 12, 30), date(2025, 1, 2))
    )
    assert re.search(r"PartitionFilters: \[.*ingestion_day", plan)
    assert "GreaterThan(amount,500.0)" in plan


def test_reading_by_category_prunes_partitions(
    spark, awkward_dataset, tmp_path, explain
):
    bronze_df = load_bronze(spark, awkward_dataset)
    table = rewrite_layout(bronze_df, str(tmp_path))
    for category in ("food", "", None):
        df = read_layout(table, category=category)
        assert re.search(r"PartitionFilters: \[.*category_folder#\d+ = ", explain(df))
        assert df.columns == BRONZE.names
        assert (
            df.count()
            == bronze_df.filter(bronze_df.category.eqNullSafe(category)).count()
        )


def test_split_windows_preserve_column_pruning(
    spark, small_dataset, as_if_huge, explain
):
    scans = re.findall(
        "ReadSchema: .*", explain(QUERIES["velocity_24h"](spark, small_dataset))
    )
    assert len(scans) == 2 and not any("merchant" in scan for scan in scans)


def test_merchants_are_broadcast_only_below_size_threshold(
    spark, small_dataset, explain, request
):
    def get_logical_plan():
        return explain(QUERIES["merchant_enrichment"](spark, small_dataset), "extended")

    assert "strategy=broadcast" in get_logical_plan()
    request.getfixturevalue("as_if_huge")
    assert "strategy=broadcast" not in get_logical_plan()


@pytest.mark.parametrize("name", ["top_merchants", "top_merchants_daily"])
def test_rankings_apply_partial_top_n_before_shuffle(
    spark, small_dataset, explain, name
):
    assert "row_number(), 10, Partial" in explain(QUERIES[name](spark, small_dataset))
