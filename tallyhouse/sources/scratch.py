"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.paths import StoragePath

_PROCESS_FOLDER_NAME = f"tallyhouse-{uuid4().hex}"
_step_folder: ContextVar[StoragePath | None] = ContextVar("step_folder", default=None)


def _get_process_folder(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir) / _PROCESS_FOLDER_NAME


def new_scratch_path(spark: SparkSession, prefix: str) -> StoragePath:
    """A new, unused path inside the folder that this process keeps under ``spark.checkpoint.dir``."""
    return (_step_folder.get() or _get_process_folder(spark)).unique_child(f"{prefix}-")


def _delete_folder(folder: StoragePath) -> None:
    file_system, path = folder.hadoop()
    file_system.delete(path, True)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    _delete_folder(_get_process_folder(spark))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running loops don't leak storage."""
    folder = new_scratch_path(spark, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        _delete_folder(folder)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back with ``spark`` (default: the DataFrame's session).

    Use for results that a query plan reads several times. Unlike a cache, the table survives executor loss,
    truncates lineage, allows column pruning per reader, and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    folder = new_scratch_path(spark, "stage")
    with short_lived_scratch(spark):
        df = compute()
        df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    if not dfs:
        return []
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))
