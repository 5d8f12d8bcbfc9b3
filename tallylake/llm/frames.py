"""The link between DataFrames and the array code that runs inside their tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.session import overriding
from tallylake.sources.scratch import Scratch, ship_package

# Array code needs tens of bytes for each byte of text, and is fastest within the CPU's cache.
CHUNK_BYTES = 2**18

# A batch is held several times outside the heap, so Spark's default limit is too high for text.
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_MAX_BATCH_BYTES = 2_000_000

_STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Steps(Scratch):
    """Stores the steps of a job, and frees the shuffle files of each as soon as it is stored."""

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        with overriding(rows.sparkSession, _STEP_OPTIONS):
            return super().store(rows, *partition_by)


def split_into_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Cut texts or lists into slices that exceed `size` bytes or elements by under one row."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = measure(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def chunked_udf(
    compute: Callable[..., pa.Array], returns: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that calls `compute` on `chunks` of its first argument."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        _use_system_allocator()
        parts = split_into_chunks(columns[0], size)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    _prepare_session(SparkSession.active())
    in_chunks.__name__ = compute.__name__.lstrip("_")
    # The result is repeatable. The mark keeps Spark from computing it again inside a filter.
    return F.arrow_udf(in_chunks, returns).asNondeterministic()


def map_batches(
    rows: DataFrame, compute: Callable, schema: str | StructType
) -> DataFrame:
    """Apply `compute` to the Arrow batches of each partition."""

    def in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        return compute(batches)

    _prepare_session(rows.sparkSession)
    in_batches.__name__ = compute.__name__.lstrip("_")
    return rows.mapInArrow(in_batches, schema)


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns of the same names."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut a partition that is sorted by integer `keys`, so that no group spans two batches.

    Yields each batch with the offsets of its groups. For many small groups this is far cheaper
    than a call from Spark for each. The caller must have bounded the size of a group.
    """
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        changes = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
        offsets = np.append(0, np.flatnonzero(changes) + 1)
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        unfinished = batch[offsets[-1] :]
    if unfinished:
        yield unfinished, np.array([0, len(unfinished)])


def text_hash() -> Column:
    """Tells apart the texts of rows that share a `doc_id`."""
    return F.hash("text").alias("text_hash")


def _prepare_session(spark: SparkSession) -> None:
    """Send the package to the executors, and limit Arrow batches unless the session does so."""
    ship_package(spark)
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, _DEFAULT_MAX_BATCH_BYTES)


def _use_system_allocator() -> None:
    """Let Arrow share NumPy's free memory, so that a reused worker does not hold two reserves."""
    pa.set_memory_pool(pa.system_memory_pool())
