"""Helpers for checkpointing, task sizing and running independent Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_TASK_SETTING = "spark.freehold.smallTaskRows"

_DEFAULT_SMALL_TASK_ROWS = 20_000
_SLICES_PER_TASK = 4


def get_small_task_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key or task is not worth splitting."""
    return int(spark.conf.get(SMALL_TASK_SETTING, str(_DEFAULT_SMALL_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices for skewed data: several per task, so that hash partitioning balances them."""
    return get_shuffle_partitions(spark) * _SLICES_PER_TASK


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by all executors and survives executor loss.

    If none is configured, only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="freehold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so that reuse or executor loss does not recompute it."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use this instead of ``materialize`` in iterative algorithms.

    A checkpoint keeps its plan's size estimate. Every join multiplies that estimate, so after a dozen
    iterations the planner stalls on numbers with millions of digits. Reading from Parquet resets it to
    the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised. They inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
