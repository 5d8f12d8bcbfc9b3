"""Tests for table writes as seen by a plain Parquet reader, and for shared scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.monitoring.storage import detect_fragmented_folders, list_objects
from tallylake.session import overriding
from tallylake.sources.scratch import Scratch, new_scratch_path
from tallylake.sources.tables import Table, delta_overwrite_options, read_table
from tests.builders import rewritten_partitions


def make_range_df(spark, start, end):
    return spark.range(start, end).withColumn(
        "part", F.nullif(F.col("id") % 3, F.lit(2))
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def read_parquet_ids(table):
    return ids(table.spark.read.parquet(table.path))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["part"]).replace(
        make_range_df(spark, 0, 6)
    )


def test_replace_partitions_can_empty_partition_without_rewriting_others(spark, table):
    fingerprints_before = table.fingerprints()
    target_partitions = table.partitions_of(make_range_df(spark, 2, 4))
    table.replace_partitions(make_range_df(spark, 9, 10), target_partitions)
    assert (
        read_parquet_ids(table) == [1, 4, 9]
        and rewritten_partitions(table, fingerprints_before) == target_partitions
    )
    assert ids(table.read({"part=1", "part=7"})) == [1, 4]


@pytest.mark.parametrize("layout", [[], ["part"]])
def test_replace_overwrites_table_or_leaves_it_unchanged_on_failure(
    spark, tmp_path, layout
):
    table = Table(spark, str(tmp_path), layout).replace(make_range_df(spark, 0, 0))
    assert read_parquet_ids(table) == [] and read_parquet_ids(
        table.replace(make_range_df(spark, 0, 3))
    ) == [0, 1, 2]
    with pytest.raises(PySparkException):
        table.replace(
            make_range_df(spark, 0, 9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert read_parquet_ids(table) == [0, 1, 2]
    assert read_parquet_ids(table.replace(table.read().filter("id = 1"))) == [1]
    assert read_table(spark, table.path).columns == ["id", "part"]


def test_write_without_shuffle_limits_sort_size_per_task(spark, tmp_path):
    padding_col = F.concat(
        *(F.sha2(F.concat_ws(" ", "id", F.lit(n)), 512) for n in range(8))
    )
    source_df = make_range_df(spark, 0, 90_000).withColumn("noise", padding_col)
    source_df.repartition(9).write.parquet(str(tmp_path / "source"), compression="none")
    task_ids_df = spark.read.parquet(str(tmp_path / "source")).select(
        "part", F.spark_partition_id()
    )
    table = Table(spark, str(tmp_path / "copy"), ["part"])
    with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
        table.replace(task_ids_df.toDF("part", "task"), gather=False)
    rows_per_task = [
        row_count for _, row_count in table.read().groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 66_000


def test_put_partition_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["batch"])
    for partition_value, start in ("a", 0), ("b", 1), ("b", 1):
        table.put_partition(make_range_df(spark, start, start + 1), partition_value)
    assert read_parquet_ids(table) == [0, 1]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(make_range_df(spark, 6, 7).withColumn("note", F.lit("new")))
    assert ids(table.read().dropna(subset="note")) == [6]
    with pytest.raises(TypeError, match="note"):
        table.append(make_range_df(spark, 7, 8).withColumn("note", F.lit(1)))


@pytest.mark.parametrize("entry", ["_spark_metadata", "day=1"])
def test_replace_rejects_directory_with_different_writer_or_partitioning(
    spark, tmp_path, entry
):
    (tmp_path / entry).mkdir()
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path), ["part"]).replace(make_range_df(spark, 0, 1))


def test_delta_partition_overwrite_uses_replace_where():
    partitions = {"day=1/part=__HIVE_DEFAULT_PARTITION__", "day=2/part=0"}
    predicate = "day = '1' AND part IS NULL OR day = '2' AND part = '0'"
    assert delta_overwrite_options(partitions) == {"replaceWhere": predicate}
    assert delta_overwrite_options(()) == {"replaceWhere": "false"}
    assert delta_overwrite_options(None) == {"overwriteSchema": "true"}


def test_detects_fragmented_folders_from_object_listing(spark, table):
    fragmented_folders = detect_fragmented_folders(
        list_objects(spark, {"gold": table.path})
    ).collect()
    assert {row.folder for row in fragmented_folders} == {
        f"gold/{partition}" for partition in table.fingerprints()
    }


def test_scratch_paths_are_unique_and_under_checkpoint_directory(spark):
    scratch_path = new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir) and scratch_path != new_scratch_path(
        spark, "x"
    )


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    retained_df = Scratch(spark).store(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.exists() and retained_df.count() == 3
