"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources.folders import Folder

Held = TypeVar("Held", bound="Checkpoint")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], str] = {}
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_lock = threading.Lock()


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return (
        _scope.get() or _application_folder(spark)
    ) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs do not accumulate scratch files."""
    with _application_folder(spark).child_for_block("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def mounted_scratch(spark: SparkSession) -> str | None:
    """Return the application's scratch folder as a local path accessible to all tasks, or None if not mounted."""
    return _application_folder(spark).mounted_path()


@contextmanager
def mounted_folder(parent: str, purpose: str) -> Iterator[str]:
    """Create a unique subfolder of the mounted folder ``parent``, and delete it when the ``with`` block exits."""
    temp_dir = os.path.join(parent, f"{purpose}-{uuid.uuid4().hex}")
    os.mkdir(temp_dir)
    try:
        shutil.copymode(parent, temp_dir)
        yield temp_dir
    finally:
        shutil.rmtree(temp_dir, ignore_errors=True)


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        scratch_folder(spark, "output")
        if output_dir is None
        else Folder(spark, output_dir)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to truncate lineage and avoid recomputation."""
    return scratch_folder(rows.sparkSession, "table").write_table(rows)


class Checkpoint:
    """Checkpoints ``rows`` as ``stored`` for a ``with`` block. Unlike a table, it preserves partitioning and order."""

    def __init__(self, rows: DataFrame) -> None:
        prepare_checkpoints(rows.sparkSession)
        self.stored = rows.checkpoint()

    def __enter__(self: Held) -> Held:
        return self

    def __exit__(self, *_: object) -> None:
        remove_checkpoint(
            self.stored.sparkSession, self.stored._jdf.logicalPlan().rdd()
        )


def prepare_checkpoints(spark: SparkSession) -> None:
    """Set the session's checkpoint directory if it is not already set."""
    context = spark.sparkContext
    folder = _application_folder(spark)
    with _lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir((folder / "checkpoints").path)


def remove_checkpoint(spark: SparkSession, rdd: JavaObject) -> None:
    """Delete the checkpoint files this run wrote for ``rdd``. By default, Spark never cleans them up."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        rdd.getCheckpointFile().get()
    )
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def default_shared_folder(master: str) -> str:
    """Return the temp directory as the fallback shared folder. Only valid in local mode, where tasks share a disk."""
    if not is_local(master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> Folder:
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    key = (context.applicationId, configured_dir)
    with _lock:
        if key not in _application_folders:
            shared_dir = (
                configured_dir
                or context.getCheckpointDir()
                or default_shared_folder(context.master)
            )
            _application_folders[key] = (
                Folder(spark, shared_dir).child_until_exit("shelfcast").path
            )
        return Folder(spark, _application_folders[key])
