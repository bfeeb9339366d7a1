"""Jobs produce the same result under repeated executor loss, which discards shuffle output and cached blocks.

A local session has no executor to kill, so the loss is simulated through Spark's MapOutputTracker and BlockManager.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from freehold.crosscheck import statement
from freehold.registry import discover_queries
from tests.compare import assert_matches_sql, assert_same_rows


@contextmanager
def losing_data(spark: SparkSession) -> Iterator[list[int]]:
    """Continuously evict cached blocks and unregister the first map output of each new shuffle once.

    Yields the list of affected shuffle IDs.
    """
    spark_context = spark.sparkContext._jsc.sc()
    map_output_tracker = spark_context.env().mapOutputTracker()
    block_manager = spark_context.env().blockManager()
    stop_event = threading.Event()
    lost_shuffle_ids = []

    def get_ids(scala_map) -> set[int]:
        return set(map(int, scala_map.keys().mkString(" ").split()))

    def inject_data_loss(existing_shuffle_ids: set[int]) -> None:
        while not stop_event.wait(0.01):
            for rdd_id in get_ids(spark_context.getPersistentRDDs()):
                block_manager.removeRdd(rdd_id)
            for shuffle_id in (
                get_ids(map_output_tracker.shuffleStatuses())
                - existing_shuffle_ids
                - set(lost_shuffle_ids)
            ):
                if map_output_tracker.getNumAvailableOutputs(shuffle_id):
                    map_output_tracker.unregisterMapOutput(
                        shuffle_id, 0, block_manager.blockManagerId()
                    )
                    lost_shuffle_ids.append(shuffle_id)

    thread = threading.Thread(
        target=inject_data_loss, args=[get_ids(map_output_tracker.shuffleStatuses())]
    )
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "listing_history", "upsert_dim_property", "dwelling_clusters"],
)
def test_keys_and_ordered_results_are_stable_under_executor_loss(
    spark, messy_dir, as_if_large, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    with losing_data(spark) as lost_shuffle_ids:
        assert_matches_sql(
            discover_queries()[name](spark, messy_dir), statement(name), messy_dir
        )
    assert lost_shuffle_ids


def test_iterative_query_on_cached_data_is_stable_under_executor_loss(spark, messy_dir):
    query = discover_queries()["agent_referral_rank"]
    expected = query(spark, messy_dir).collect()
    with losing_data(spark):
        assert_same_rows(query(spark, messy_dir), expected)
