"""Shared file system utilities and lineage truncation that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trimestra.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by ``materialize`` to its scratch folder.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Folders of the scratch tables created in the innermost active ``scratch_scope``.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    file_system, glob_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(glob_path))


def rename_part_files(spark: SparkSession, folder: str, name: str) -> None:
    """Move each part file of a completed write into its own numbered subfolder as ``name``."""
    file_system, glob_path = _get_fs_and_path(spark, f"{folder}/part-*")
    part_files = [status.getPath() for status in file_system.globStatus(glob_path)]
    part_files.sort(
        key=lambda part_file: (
            int(part_file.getName().split("-")[1]),
            len(part_file.getName()),
        )
    )
    for index, part_file in enumerate(part_files):
        _, target = _get_fs_and_path(spark, f"{folder}/{index:07}/{name}")
        file_system.mkdirs(target.getParent())
        if not file_system.rename(part_file, target):
            raise OSError(f"could not create {target}")


def set_flag(spark: SparkSession, path: str, raised: bool) -> None:
    """Persist a boolean as a one-byte or empty marker file, which cannot be partially written."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    output_stream = file_system.create(hadoop_path, True)
    output_stream.writeBytes("1" if raised else "")
    output_stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Return the value last written by ``set_flag``, or False if the marker file is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trimestra-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir``, defaulting to a unique path for this ``job`` run in the shared folder."""
    return out_dir or f"{shared_folder(spark)}/trimestra/{job}-{uuid4().hex}"


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    root = f"{shared}/trimestra/scratch-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, root)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique shared folder path for intermediate data, deleted on application exit."""
    return f"{_get_scratch_root(spark, shared_folder(spark))}/{uuid4().hex}"


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the result only if it is small.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def drop_scratch_table(materialized_df: DataFrame) -> None:
    """Delete the scratch table backing a ``materialize`` result that is no longer needed."""
    _remove_scratch(materialized_df.sparkSession, _scratch_tables.pop(materialized_df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that this thread materialized inside the ``with`` block.

    Yields a variant of ``materialize`` whose results outlive the block.
    """
    outer_context, folders = copy_context(), []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            _remove_scratch(spark, folder)


def cache_or_materialize(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Collect ``df`` into memory if it has at most ``max_rows`` rows; otherwise materialize it."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading back through ``spark``."""
    folder = create_scratch_folder(spark)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        _remove_scratch(spark, folder)
