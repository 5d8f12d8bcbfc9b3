"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, outlives any
executor, and lets later scans read only the columns they need.
"""

import io
import tempfile
import uuid
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.files import HadoopPath

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in shared scratch storage."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    HadoopPath(spark, path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(HadoopPath(spark, path).uri)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


class Scratch:
    """A directory of intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark, "scratch")

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        sc = self.spark.sparkContext
        directory = sc._jvm.org.apache.hadoop.fs.Path(self.folder)
        directory.getFileSystem(sc._jsc.hadoopConfiguration()).delete(directory, True)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` without cleanup, for use when a returned DataFrame depends on the files."""
    return Scratch(df.sparkSession).store(df)
