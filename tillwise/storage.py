"""Intermediate results on shared storage.

Results that are computed once and read several times are materialized under
``spark.checkpoint.dir``. They therefore survive executor loss, and nothing stays cached in memory
after a lazy result has been returned to the caller.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spark local property holding the current scratch folder. Threads that submit jobs inherit it.
_SCRATCH_SCOPE_KEY = "tillwise.scratch"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, inside the current ``scratch_scope`` if any."""
    folder = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY) or shared_folder(
        spark
    )
    return f"{folder}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch tables in a new folder and delete it on exit."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    scope_dir = scratch_path(spark, "scope")
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        _delete_path(spark, scope_dir)


def with_scratch_cleanup(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap ``job`` in a ``scratch_scope``. Its result must depend only on its persisted outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class OwnedFolders:
    """Tracks the folders a writer created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> str:
        """Record ownership of ``folder`` before it is created. Existing folders are not claimed."""
        if not exists(self._spark, folder):
            self._created.add(folder)
        return folder

    def release(self, folder: str, child: str | None = None) -> None:
        """Delete ``folder``, or only its ``child``, if the folder was claimed."""
        if folder in self._created:
            _delete_path(self._spark, f"{folder}/{child}" if child else folder)
            if not child:
                self._created.remove(folder)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Prefer this to a checkpoint for large tables whose readers benefit from column pruning.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in ``folder`` on any Hadoop file system; empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the recursive size of all paths matching the glob ``pattern``, or 0 if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or is under it, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a report, to any Hadoop file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a manifest, from any Hadoop file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
