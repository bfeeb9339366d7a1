"""Backfill a streaming job from historical data that is already stored in tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from freehold.operators.deliveries import BACKFILL_DELIVERIES, build_delivery_filters
from freehold.operators.execution import run_in_parallel
from freehold.sources.warehouse import Warehouse
from freehold.streaming.job import StreamJob


def backfill(
    job_factory: Callable[..., StreamJob],
    history_dfs: Sequence[DataFrame],
    input_dirs: Sequence[str],
    order_col: Column,
    warehouse: Warehouse,
    deliveries: int = BACKFILL_DELIVERIES,
) -> None:
    """Replay each historical DataFrame, unchanged and in ``order_col`` order, through its empty input directory.

    ``job_factory`` builds the job from one Parquet stream per input directory. The job resumes from its
    checkpoint for each delivery, and can later continue with any new files in those directories.
    """
    spark = warehouse.spark
    sources = list(zip(history_dfs, input_dirs, strict=True))
    job = None
    for delivery_filter in build_delivery_filters(
        history_dfs[0], order_col, deliveries
    ):
        writes = (
            partial(df.filter(delivery_filter).write.parquet, path, mode="append")
            for df, path in sources
        )
        run_in_parallel(spark, *writes)
        # A file stream can only be defined once its input directory exists.
        job = job or job_factory(
            *(spark.readStream.schema(df.schema).parquet(path) for df, path in sources)
        )
        job.catch_up(warehouse)
