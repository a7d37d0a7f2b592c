"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A staged table cuts lineage, outlives any executor, and gives Spark a measured size on which to
choose between a broadcast and a shuffle join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from refillbook.sources.files import ManagedFolder, join_path
from refillbook.sources.tables import WriteResult, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, ManagedFolder] = {}
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    parent = get_checkpoint_folder(spark)
    if parent not in _application_folders:
        folder = ManagedFolder(spark, parent, "refillbook")
        folder.remove_at_exit()
        _application_folders[parent] = folder
    return _application_folders[parent]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the scratch scope or application exits."""
    return join_path(
        (_scoped_folder.get() or _get_application_folder(spark)).location, uuid4().hex
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this scope on exit, so long-running jobs don't accumulate files."""
    folder = ManagedFolder(spark, _get_application_folder(spark).location, "block")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back."""
    location = new_scratch_path(df.sparkSession)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def stage_with_metrics(df: DataFrame, **metrics: Column) -> WriteResult:
    """Like :func:`stage`, but also compute aggregate metrics during the write."""
    return write_table(df, new_scratch_path(df.sparkSession), **metrics)
