"""Streaming jobs run against a dataset directory.

Each replays a table in several increments, restarting the job from its checkpoint for every
increment, and returns the final state of the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import SILVER
from tallylake.silver.store import Silver
from tallylake.sources.dataset import load, load_bronze, load_messages, load_silver
from tallylake.sources.scratch import Scratch, new_scratch_path
from tallylake.sources.tables import Table, read_table
from tallylake.streaming import accounts, dedupe, reordering, topic_watch, windows


def _build_silver(spark: SparkSession, dataset: str) -> Silver:
    return Silver(spark, new_scratch_path(spark, "silver")).build(
        load_silver(spark, dataset)
    )


def _new_scratch_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, new_scratch_path(spark, label))
