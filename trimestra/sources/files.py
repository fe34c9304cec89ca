"""List, land and decode file sets: DataFrames with one row per file.

The first column identifies the file by URL or path. The bytes are either inline, in ``content``,
or in external storage, described by ``path`` and ``size``. External files are opened only by the
task that decodes them, so filtering and joining a file set does not read their contents.
"""

import math
from collections.abc import Set
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trimestra import storage
from trimestra.sources import decoding

# Target input bytes per decoding task. Archives decompress to about ten times this size.
TASK_BYTES = 32 << 20
# Estimated cost of opening a file, expressed in bytes decoded.
FILE_OVERHEAD_BYTES = 1 << 10

_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(
    spark: SparkSession,
    folder: str,
    name_column: str,
    prefix: str = "",
    as_stream: bool = False,
) -> DataFrame:
    """List the files under ``folder`` recursively, naming each by ``prefix`` plus relative path.

    The file's modification time is used as ``published_at``.
    """
    root = storage.qualify_path(spark, folder)
    reader = spark.readStream if as_stream else spark.read
    binary_files = reader.load(
        root, "binaryFile", _BINARY_FILES, recursiveFileLookup=True
    )
    relative_path = substr(col("path"), lit(len(root) + 2))
    return binary_files.select(
        concat(lit(prefix), relative_path).alias(name_column),
        col("modificationTime").cast("timestamp_ntz").alias("published_at"),
        "path",
        col("length").alias("size"),
    )


def file_size(files: DataFrame) -> Column:
    """Return a column with each file's size in bytes, or 0 if its download failed."""
    return (
        col("size") if "path" in files.columns else coalesce(length("content"), lit(0))
    )


def land_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Write inline ``content`` to ``folder`` on the executors and return a path-based file set.

    ``folder`` defaults to a scratch folder. A file set that is already path-based is returned as is.
    """
    if "content" not in files.columns:
        return files
    spark = files.sparkSession
    name_column = files.columns[0]
    folder = storage.qualify_path(spark, folder or storage.create_scratch_folder(spark))
    landed_files = files.select(col(name_column).alias("source"), "content").mapInArrow(
        partial(decoding.store_files, folder=folder),
        from_arrow_schema(decoding.STORED_FILES),
    )
    return storage.materialize(landed_files.withColumnRenamed("source", name_column))


def _shard_archives(archives: DataFrame) -> DataFrame:
    """Explode each path-based archive into one row per shard to read its members in parallel."""
    return archives.withColumn(
        "share_count", expr(f"size div {TASK_BYTES} + 1")
    ).withColumn("share_no", expr("explode(sequence(0, share_count - 1))"))


def decode_files(
    files: DataFrame,
    cutter: decoding.BlockDecoder,
    wanted: Set[str],
    divisible: bool = False,
) -> DataFrame:
    """Decode a file set into blocks of CSV records, splitting the files with ``cutter``.

    ``cutter`` is one of the ``decoding`` functions. Columns whose header name is not in ``wanted``
    are pruned within the task.

    Most files are split and parsed by the task that opens them. To avoid skew, a file larger than
    the per-task byte budget is only split there, which is several times cheaper, and its blocks
    are shuffled and parsed in parallel. If the file is path-based and ``divisible`` is set, the
    splitting is also sharded across tasks.

    Spark estimates the result's size from the file listing, so materialize it before a join.
    """
    name_column = files.columns[0]
    is_path_based = "path" in files.columns
    size = file_size(files)
    file_count, total_bytes, max_file_size = files.agg(
        count("*"), F.sum(size), F.max(size)
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    total_cost = (total_bytes or 0) + file_count * FILE_OVERHEAD_BYTES
    num_tasks = max(parallelism, math.ceil(total_cost / TASK_BYTES))
    bytes_per_task = max(total_cost // num_tasks, decoding.BLOCK_BYTES)
    record_block_schema = from_arrow_schema(decoding.RECORD_BLOCKS)
    files = files.withColumnRenamed(name_column, "source")

    small_files = files.where(size <= bytes_per_task)
    if is_path_based or num_tasks == parallelism:
        # Spark partitions a large table of inline content well, but not a listing or a small table.
        small_files = small_files.repartition(
            max(1, min(num_tasks, file_count)), "source"
        )
    split_and_parse = partial(decoding.cut_and_parse, cutter=cutter, wanted=wanted)
    blocks = small_files.mapInArrow(split_and_parse, record_block_schema)

    if (max_file_size or 0) > bytes_per_task:
        large_files = files.where(size > bytes_per_task)
        if is_path_based:
            large_files = _shard_archives(large_files) if divisible else large_files
            large_files = large_files.repartition(num_tasks, *large_files.columns)
        text_blocks = large_files.mapInArrow(
            cutter, from_arrow_schema(decoding.TEXT_BLOCKS)
        )
        shuffled_blocks = text_blocks.repartition(
            num_tasks, "source", "member_no", "records_before"
        )
        parse = partial(decoding.parse_blocks, wanted=wanted)
        blocks = blocks.union(shuffled_blocks.mapInArrow(parse, record_block_schema))
    return blocks.withColumnRenamed("source", name_column)
