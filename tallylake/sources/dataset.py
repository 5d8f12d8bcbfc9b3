"""A dataset is a directory of named Parquet tables, such as an export of the lakehouse.

The `queries` module of each package runs that package's jobs on a dataset. The dataset is treated
as read-only: output tables are written to a new directory in shared scratch storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake import schemas
from tallylake.sources.scratch import new_scratch_path
from tallylake.sources.tables import Table

# The newer Bronze layout deliberately has no declared schema, so that it is inferred on read.
TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGE,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "bronze_transactions": schemas.BRONZE,
    "bronze_new_layout": None,
    "silver_transactions": schemas.SILVER,
    "silver_changes": schemas.SILVER_CHANGE,
    "delete_requests": schemas.DELETE_REQUEST,
    "merchants": schemas.MERCHANT,
    "profile_history": schemas.PROFILE_VERSION,
    "profile_snapshots": schemas.PROFILE_SNAPSHOT,
    "job_runs": schemas.JOB_RUN,
    "storage_objects": schemas.STORAGE_OBJECT,
}


def table_path(dataset: str, name: str) -> str:
    """Return the path of the named table in a dataset."""
    return f"{dataset.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read one of a dataset's tables with its declared schema."""
    return spark.read.load(
        table_path(dataset, name), format="parquet", schema=TABLE_SCHEMAS[name]
    )


def load_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's retained topic messages."""
    return load(spark, dataset, "topic_messages")


def load_bronze(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's parsed, unvalidated Bronze rows."""
    return load(spark, dataset, "bronze_transactions")


def load_silver(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's validated Silver transactions."""
    return load(spark, dataset, "silver_transactions")


def published(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as a table in scratch storage and read it back."""
    spark = df.sparkSession
    return Table(spark, new_scratch_path(spark, name), partition_by).replace(df).read()
