"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from metamart.storage.filesystem import PARQUET_CODEC, HadoopFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[HadoopFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``, grouped with the others of this application."""
    return f"{_get_scratch_root(spark)}/metamart-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. It also allows column pruning and gives Spark accurate size statistics
    for broadcast decisions. The table is written to a new folder, which is deleted when the application or the
    enclosing ``scratch_scope`` exits.
    """
    return _write_scratch_table(df, _scoped_folders.get())


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    outer_folders = _scoped_folders.get()
    with scratch_scope():
        return _write_scratch_table(compute(), outer_folders)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized in the block. Streaming jobs require this."""
    folders: list[HadoopFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``.

    Unlike ``materialize``, this preserves partitioning, and Spark can clean up the files once they are unused.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def _write_scratch_table(
    df: DataFrame, scoped_folders: list[HadoopFolder] | None
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, mode="errorifexists", compression=PARQUET_CODEC)
    if scoped_folders is None:
        HadoopFolder(spark, path).remove_on_exit()
    else:
        scoped_folders.append(HadoopFolder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return os.path.join(tempfile.gettempdir(), "metamart-scratch")
