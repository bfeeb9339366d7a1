"""Write a stream to a warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freehold.sources.warehouse import BatchId, Release, Warehouse

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog for each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize stream startup, because each start temporarily modifies the shared session config.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``load`` function that writes each of its micro-batches.

    Spark replays any batch it has not committed. Each batch is written as one atomic release tagged with
    the batch ID, so a replayed batch is skipped and an interrupted one leaves no partial writes.
    """

    name: str
    stream: DataFrame
    load: Callable[[DataFrame, Release], object]
    output_mode: str = "append"

    def start(self, warehouse: Warehouse, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes Spark's trigger options, such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < warehouse.position(self.name):
                raise RuntimeError(
                    f"The checkpoint of {self.name} is older than its tables; new rows would be skipped."
                )
            if not warehouse.apply_once(
                BatchId(self.name, batch_id), partial(self.load, batch_df)
            ):
                # Spark only commits a stateful stream's state when the batch is evaluated, so force evaluation.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            self.stream.writeStream.trigger(**trigger)
            if trigger
            else self.stream.writeStream
        )
        with _STREAM_START_LOCK, _default_state_store_settings(
            self.stream.sparkSession
        ):
            return writer.foreachBatch(process_batch).start(
                outputMode=self.output_mode,
                checkpointLocation=f"{warehouse.root}/_streams/{self.name}",
            )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all available data, then stop."""
        self.start(warehouse, availableNow=True).awaitTermination()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A stream copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
