"""Test shard assignment against locally computed prefix sums."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.llm.queries import balanced_shards
from tallylake.llm.sharding import assign_shards, write_shards
from tallylake.session import overriding
from tests.llm.corpus import collect_by_id, documents, collect_ordered_values


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_shard_boundaries_match_local_prefix_sum(spark, tmp_path):
    sizes = Random(8).choices(range(1, 90), k=500)
    sharded_df = assign_shards(
        documents(spark, ["x" * (size - 1) for size in sizes]), 7
    )
    doubled_midpoints = [2 * end - size for end, size in zip(accumulate(sizes), sizes)]
    shards = [midpoint * 7 // (2 * sum(sizes)) for midpoint in doubled_midpoints]
    assert collect_ordered_values(sharded_df, "shard") == shards
    assert collect_ordered_values(sharded_df, "slot") == [
        n - shards.index(shard) for n, shard in enumerate(shards)
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [*range(500)]


def test_query_balances_bytes_and_assigns_consecutive_slots(
    spark, corpus, corpus_texts
):
    actual = collect_by_id(balanced_shards(spark, corpus))
    slots = defaultdict(list)
    shard_bytes = Counter()
    for doc_id, text in corpus_texts.items():
        row = actual[doc_id]
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 1,
            crc32(text.encode()),
        )
        slots[row["shard"]].append(row["slot"])
        shard_bytes[row["shard"]] += row["size"]
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_doc_size = max(row["size"] for row in actual.values())
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 8) <= max_doc_size
        for shard in range(8)
    )


def test_only_oversized_groups_are_split_across_shards(spark, as_if_huge):
    texts = ["hot" if n % 3 == 0 else f"{n % 200:03}" for n in range(1200)]
    rows = assign_shards(documents(spark, texts), 8, group=F.col("text")).collect()
    shards_per_group = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_group.pop("hot") == 3 and set(shards_per_group.values()) == {1}
    assert all(
        abs(count - 150) <= 4 for count in Counter(row.shard for row in rows).values()
    )


def test_nulls_duplicates_and_empty_input(spark):
    sharded_df = assign_shards(documents(spark, [None, "", "", ""], [None, 1, 1, 1]), 2)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert assign_shards(documents(spark, []), 2, group=F.col("text")).collect() == []
