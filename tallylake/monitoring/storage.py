"""Storage reports for each layer: row counts, freshness, growth and fragmentation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import ceil_div, safe_divide
from tallylake.functions.times import DAY, utc_date
from tallylake.operators.rows import union_by_name
from tallylake.sources.files import HadoopPath

MIB = 2**20


def layer_freshness(layers: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report each layer's row count, time range and rows in its latest 24 hours of data.

    `layers` maps each layer name to its DataFrame and timestamp column.
    """
    reports = []
    for layer, (df, timestamp_col) in layers.items():
        micros = F.unix_micros(timestamp_col)
        latest_micros = df.agg(F.max(micros)).first()[0] or 0
        reports.append(
            df.agg(
                F.lit(layer).alias("layer"),
                F.count("*").alias("row_count"),
                (F.count("*") == 0).alias("is_empty"),
                F.min(timestamp_col).alias("oldest_ts"),
                F.max(timestamp_col).alias("newest_ts"),
                F.count_if(micros > latest_micros - DAY).alias("rows_last_24h"),
            )
        )
    return union_by_name(*reports)


def list_objects(spark: SparkSession, buckets: Mapping[str, str]) -> DataFrame:
    """List the data files under each bucket's path, in the schema the reports below expect.

    Spark lists files in parallel without opening them, and skips hidden and empty files. An
    object store inventory, if available, is cheaper and also includes those files.
    """
    listings = []
    for bucket, path in buckets.items():
        root = HadoopPath(spark, path).uri.rstrip("/")
        files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        listings.append(
            files.select(
                F.overlay("path", F.lit(bucket), 1, len(root)).alias("object_path"),
                F.lit(bucket).alias("bucket"),
                F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("modified_at"),
            )
        )
    return union_by_name(*listings)


def compute_bucket_growth(objects: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Compute daily file and byte growth per bucket, flagging spikes over the prior week's average.

    The windows process one row per bucket and calendar day, regardless of the object count.
    """
    group_keys = ["bucket", "growth_date"]
    dated_objects = objects.withColumn("growth_date", utc_date("modified_at"))
    daily_totals = dated_objects.groupBy(*group_keys).agg(
        F.count("*").alias("files_added"), F.sum("size_bytes").alias("bytes_added")
    )
    date_spine = (
        dated_objects.groupBy("bucket")
        .agg(F.sequence(F.min("growth_date"), F.max("growth_date")).alias("dates"))
        .select("bucket", F.explode("dates").alias("growth_date"))
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("growth_date")
    prior_week_window = cumulative_window.rowsBetween(-7, -1)
    scaled_bytes = F.col("bytes_added").cast("double") * F.count("*").over(
        prior_week_window
    )
    growth_ratio = safe_divide(
        scaled_bytes, F.sum("bytes_added").over(prior_week_window)
    )
    metrics = {
        "total_files": F.sum("files_added").over(cumulative_window),
        "total_bytes": F.sum("bytes_added").over(cumulative_window),
        "growth_ratio": growth_ratio,
        "is_excessive": F.coalesce(growth_ratio > max_ratio, F.lit(False)),
    }
    return (
        date_spine.join(daily_totals, group_keys, "left").fillna(0).withColumns(metrics)
    )


def detect_fragmented_folders(
    objects: DataFrame,
    small_file_bytes: int = 32 * MIB,
    target_file_bytes: int = 128 * MIB,
) -> DataFrame:
    """Report file counts per Parquet folder, flagging those with over twice the target count."""
    path = F.col("object_path")
    size = F.col("size_bytes")
    is_hidden = path.startswith("_") | path.contains("/_")
    name_length = F.length(F.substring_index(path, "/", -1))
    target_file_count = F.greatest(ceil_div(F.sum(size), target_file_bytes), F.lit(1))
    return (
        objects.filter(path.contains("/") & path.endswith(".parquet") & ~is_hidden)
        .groupBy(F.left(path, F.length(path) - name_length - 1).alias("folder"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            F.count_if(size < small_file_bytes).alias("small_file_count"),
            target_file_count.alias("target_file_count"),
            (F.count("*") > 2 * target_file_count).alias("needs_compaction"),
        )
    )
