"""Tests that skew-safe operators match reference results and distribute hot keys."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.operators import running
from tallylake.operators.joins import dimension_join, lookup_join, prefilter_by_keys
from tallylake.operators.skew import Salts, Segments
from tallylake.session import overriding
from tests.builders import at, make_df
from tests.comparison import assert_same_rows

SERIES_SCHEMA = schemas.build_schema(
    key=schemas.STRING, ts=schemas.TIMESTAMP, n=schemas.LONG, v=schemas.LONG
)


@pytest.fixture
def series():
    rng = Random(1)
    return [
        {
            "key": rng.choice(["hot", "hot", None, "", f"k{rng.randrange(50)}"]),
            "ts": at(rng.choice([30, rng.randrange(60)])),
            "n": row_id,
            "v": rng.choice([None, rng.randrange(-9, 9)]),
        }
        for row_id in range(600)
    ]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and timestamp."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(300_000).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 5000).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 0).otherwise(F.col("id"))).alias("ts"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_reference_implementation(
    spark, series, at_either_size, keys
):
    groups = defaultdict(list)
    for row in sorted(series, key=lambda row: (row["ts"], row["n"])):
        groups[tuple(row[key] for key in keys)].append(row)
    expected = []
    for rows in groups.values():
        for index, row in enumerate(rows):
            preceding = [other["v"] for other in rows[:index] if other["v"] is not None]
            trailing = [
                r["v"] or 0
                for r in rows
                if 0 <= (row["ts"] - r["ts"]).total_seconds() < 10
            ]
            expected.append(
                (
                    row["n"],
                    index,
                    sum(preceding),
                    min(preceding, default=None),
                    preceding[-1] if preceding else None,
                    sum(other["v"] or 0 for other in rows),
                    sum(trailing),
                    rows[index + 1]["n"] if index + 1 < len(rows) else None,
                )
            )
    value = F.col("v")
    measures = {
        "place": running.count_before(),
        "sum": running.sum_before(value),
        "least": running.min_before(value),
        "last": running.last_before(value),
        "overall": running.sum_overall(value),
        "recent": running.TrailingSum(value, 10_000_000),
    }
    result_df = running.with_running_measures(
        make_df(spark, series, SERIES_SCHEMA),
        keys,
        ["ts", "n"],
        measures,
        {"next": running.next_row("n")},
    )
    assert_same_rows(result_df.select("n", *measures, "next.n").collect(), expected)


def test_rejects_next_row_and_trailing_sum_in_same_step(spark, series):
    measures = {
        "next": running.next_row("n"),
        "recent": running.TrailingSum(F.col("v"), 1),
    }
    with pytest.raises(ValueError, match="separate steps"):
        running.with_running_measures(
            make_df(spark, series, SERIES_SCHEMA), ["key"], ["ts", "n"], measures
        )


def test_splits_only_hot_key_even_with_identical_timestamps(lopsided):
    segments = Segments.plan(lopsided, ["key"], ["ts", "id"])
    sizes_df = (
        segments.assign(lopsided.filter(segments.is_hot))
        .groupBy("key", "_segment")
        .count()
    )
    rows = sizes_df.collect()
    assert {row.key for row in rows} == {-1}
    assert max(row["count"] for row in rows) < 30_000


def test_salting_distributes_duplicate_rows_across_partitions(spark, lopsided):
    duplicates_df = lopsided.select("key").repartition(16)
    lookup_df = spark.range(-1, 5000).select(F.col("id").alias("key")).hint("merge")
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Salts.plan(duplicates_df, ["key"]).join(duplicates_df, lookup_df)
        key_partitions = (
            joined_df.select("key", F.spark_partition_id()).distinct().collect()
        )
    assert sum(key == -1 for key, _ in key_partitions) >= 3


@pytest.mark.parametrize("join", [lookup_join, dimension_join])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_joins_match_builtin_join(spark, series, at_either_size, join, how):
    df = make_df(spark, series, SERIES_SCHEMA)
    lookup_df = df.filter(F.col("key") != "").groupBy("key").count()
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(join(df, lookup_df, ["key"], how).collect(), expected)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(1_000_000)
    filtered_df = prefilter_by_keys(df, df.filter(F.col("id") < 300_000), "id")
    matches, total = filtered_df.agg(
        F.count_if(F.col("id") < 300_000), F.count("*")
    ).first()
    assert matches == 300_000 and total < 301_000
