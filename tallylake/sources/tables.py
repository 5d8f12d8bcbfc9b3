"""Tables stored as plain partitioned Parquet, which any reader can open, or as Delta.

Parquet tables are updated with dynamic partition overwrite: the job stages its files and commits
each partition only after all tasks succeed. As a result, a failed job changes nothing, unaffected
partitions keep their files, and a job may read the table it rewrites. The commit itself is atomic
only on Delta. Each table supports one writer at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.session import overriding
from tallylake.sources.files import HadoopPath
from tallylake.sources.inline import empty_dataframe

# Without a shuffle, each task writes a file per partition. Above this limit, files get too small.
MAX_PARTITIONS_WITHOUT_SHUFFLE = 200

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Spark stages only partitioned writes, so unpartitioned Parquet tables use this dummy partition.
_SOLE_COLUMN, _SOLE_VALUE = "snapshot", "current"
# Opening files is slow, so even a small write to many partitions should not coalesce to one task.
_HIGH_PARALLELISM_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# A task that copies rows must read more files than it writes, or each rewrite would add files.
_SMALL_FILE_OPTIONS = {"spark.sql.files.openCostInBytes": "64k"}
# Such a task also sorts its input, which takes about five times its on-disk size in memory.
_MAX_SORTED_BYTES = 64 * 2**20
# Number of candidate sizes for adaptive Bloom filters, halving from 1 MB. The smallest sufficient
# size is used; the default of five candidates only goes down to 64 kB.
_FILTER_SIZES = 11


@dataclass
class Table:
    """A path-based table. Partitions are identified by directory name: `event_date=2024-12-01`.

    Partition values must be dates, integers, plain words or null. If `schema` is omitted, it is
    merged from all files. Files are sorted by the first `lookups` column and have a Bloom filter
    for each one, so that point lookups skip most rows. `settings` are session config overrides
    applied during writes.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    schema: StructType | None = None
    lookups: Sequence[str] = ()
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return bool(
            self._location.find(
                "_delta_log" if self._is_delta else f"{self._layout[0]}=*"
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Call again after modifying the table."""
        reader = self.spark.read.format(self.file_format)
        if self._is_delta:
            df = reader.load(self.path)
            return df if partitions is None else df.filter(partition_filter(partitions))
        if self.schema is None:
            self.schema = read_table(self.spark, self.path).schema
        paths = [self.path]
        if partitions is not None:
            depths = {name.count("/") + 1 for name in partitions}
            existing = {
                name
                for depth in depths
                for name in self._location.find(self._glob(depth))
            }
            paths = [
                f"{self.path}/{name}"
                for name in sorted(existing.intersection(partitions))
            ]
        if not paths or not self.exists:
            return empty_dataframe(self.spark, self.schema)
        return reader.load(paths, schema=self.schema, basePath=self.path).select(
            *self.schema.names
        )

    @property
    def partition_name(self) -> Column:
        """A column expression for each row's partition name."""
        parts = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_VALUE)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *parts)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in `df`."""
        return {name for (name,) in df.select(self.partition_name).distinct().collect()}

    def fingerprints(self) -> dict[str, str]:
        """Return a hash of each partition's file names, which changes on every write to it."""
        depth = len(self._layout)
        partition_files = defaultdict(list)
        if self._is_delta:
            paths = map(unquote, self.read().inputFiles()) if self.exists else ()
        else:
            paths = self._location.find(f"{self._glob(depth)}/*.parquet")
        for path in sorted(paths):
            *directories, name = path.split("/")[-depth - 1 :]
            partition_files["/".join(directories)].append(name)
        return {
            partition: sha256(" ".join(names).encode()).hexdigest()
            for partition, names in partition_files.items()
        }

    def replace(self, df: DataFrame, gather: bool = True) -> "Table":
        """Overwrite the entire table with `df`."""
        return self.replace_partitions(df, None, gather)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] | None, gather: bool = True
    ) -> "Table":
        """Overwrite the given partitions (all if None) with `df`; some may end up empty.

        `gather` rebalances the rows before writing. If it is false, there is no shuffle and each
        task writes one file per table partition that it has rows for.
        """
        if self._is_delta:
            options = delta_overwrite_options(partitions)
            return self._write(df, "overwrite", options, gather)
        self.require_rewritable()
        old_fingerprints = self.fingerprints()
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"}, gather)
        unchanged = {
            name for name, _ in old_fingerprints.items() & self.fingerprints().items()
        }
        for name in (
            unchanged if partitions is None else unchanged.intersection(partitions)
        ):
            self._write_empty(df.schema, in_place_of=name)
        self.schema = df.schema.toNullable()
        return self

    def put_partition(self, df: DataFrame, value: str) -> "Table":
        """Write `df` as one partition, overwriting the output of any earlier attempt.

        Requires a single partition column. If `df` is empty, the earlier output is left in place.
        """
        (column,) = self.partition_by
        df = df.withColumn(column, F.lit(value))
        self.schema = df.schema.toNullable()
        return self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def append(self, df: DataFrame) -> "Table":
        """Append `df`, matching columns by name and adding new ones to the table schema."""
        existing_types = dict(self.read().dtypes) if self.exists else {}
        for name, dtype in df.dtypes:
            if (
                existing_types.get(name, dtype) != dtype
                and name not in self.partition_by
            ):
                raise TypeError(
                    f"column {name} is stored as {existing_types[name]}, not {dtype}"
                )
        if not existing_types:
            self.schema = df.schema.toNullable()
        elif not self._is_delta and not existing_types.keys() >= set(df.columns):
            self.schema = None
            self._write_empty(df.schema)
        return self._write(df, "append", {"mergeSchema": "true"})

    def require_rewritable(self) -> None:
        """Raise `ValueError` if overwriting the table would leave stale rows or break readers."""
        if self._is_delta:
            return
        entries = self._location.find("*")
        if "_spark_metadata" in entries:
            raise ValueError(
                f"{self.path} belongs to a file sink; rewrite a copy, or use Delta"
            )
        if not all(
            name.startswith(("_", ".", f"{self._layout[0]}=")) for name in entries
        ):
            raise ValueError(
                f"{self.path} holds files outside its {self._layout[0]} partitions"
            )

    @property
    def _is_delta(self) -> bool:
        return self.file_format == "delta"

    @property
    def _layout(self) -> Sequence[str]:
        return self.partition_by or ([] if self._is_delta else [_SOLE_COLUMN])

    @property
    def _location(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _glob(self, depth: int) -> str:
        return "/".join(f"{name}=*" for name in self._layout[:depth])

    def _write(
        self, df: DataFrame, mode: str, options: dict[str, str], gather: bool = True
    ) -> "Table":
        if gather:
            # Rebalancing yields few files per partition while still splitting skewed partitions.
            output_df = df.hint("rebalance", *self.partition_by)
            settings = _HIGH_PARALLELISM_OPTIONS if self.partition_by else {}
        else:
            output_df = df
            settings = _SMALL_FILE_OPTIONS | _sort_split_options(df.sparkSession)
        if self._layout and not self.partition_by:
            output_df = output_df.withColumn(_SOLE_COLUMN, F.lit(_SOLE_VALUE))
        if self.lookups:
            output_df = output_df.sortWithinPartitions(*self._layout, self.lookups[0])
            bloom_flags = [f"enabled#{name}" for name in self.lookups] + [
                "adaptive.enabled"
            ]
            options = options | {
                f"parquet.bloom.filter.{name}": "true" for name in bloom_flags
            }
            for name in self.lookups:
                options[f"parquet.bloom.filter.candidates.number#{name}"] = str(
                    _FILTER_SIZES
                )
        options = {"compression": "zstd"} | options
        with overriding(df.sparkSession, {**settings, **self.settings}):
            output_df.write.save(
                self.path, self.file_format, mode, list(self._layout), **options
            )
        if not self.exists:
            self._write_empty(df.schema)
        return self

    def _write_empty(self, schema: StructType, in_place_of: str | None = None) -> None:
        """Write an empty file to record the schema, or to truncate the `in_place_of` partition."""
        partition = in_place_of or self._glob(len(self._layout)).replace(
            "*", _NULL_PARTITION_VALUE
        )
        empty_df = empty_dataframe(self.spark, schema).drop(*self._layout)
        mode = "overwrite" if in_place_of else "append"
        with overriding(self.spark, self.settings):
            empty_df.write.parquet(f"{self.path}/{partition}", mode)


def partition_filter(partitions: Collection[str]) -> str:
    """Build a SQL predicate that matches rows in the given partitions."""

    def to_predicate(directory: str) -> str:
        column, _, value = directory.partition("=")
        return (
            f"{column} IS NULL"
            if value == _NULL_PARTITION_VALUE
            else f"{column} = '{value}'"
        )

    predicates = (
        " AND ".join(map(to_predicate, name.split("/"))) for name in sorted(partitions)
    )
    return " OR ".join(predicates) or "false"


def delta_overwrite_options(partitions: Collection[str] | None) -> dict[str, str]:
    """Return Delta writer options to overwrite the given partitions, or the whole table."""
    if partitions is None:
        return {"overwriteSchema": "true"}
    return {"replaceWhere": partition_filter(partitions)}


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Delta or Parquet table with the columns in `schema`, or else its merged schema."""
    if _is_delta(spark, path):
        df = spark.read.load(path, format="delta")
    else:
        df = spark.read.load(path, format="parquet", schema=schema, mergeSchema=True)
    return df.drop(_SOLE_COLUMN) if schema is None else df.select(*schema.names)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream, with at most `max_files` files per micro-batch.

    Deletes are skipped, and the rows of rewritten files are emitted again.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_delta(spark, path):
        return reader.load(path, format="delta", ignoreChanges=True).select(
            *schema.names
        )
    if HadoopPath(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a single file path.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    return reader.load(path, format="parquet", schema=schema).select(*schema.names)


def _sort_split_options(spark: SparkSession) -> dict[str, str]:
    """Return a config override that caps the input split size at `_MAX_SORTED_BYTES`."""
    key = "spark.sql.files.maxPartitionBytes"
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return {
        key: str(
            min(java_utils.byteStringAsBytes(spark.conf.get(key)), _MAX_SORTED_BYTES)
        )
    }


def _is_delta(spark: SparkSession, path: str) -> bool:
    location = HadoopPath(spark, path)
    return not location.is_file() and bool(location.find("_delta_log"))
