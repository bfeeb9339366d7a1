"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from freehold.operators.execution import SMALL_TASK_SETTING

# Forces large-data query plans on small inputs: keys are salted, groups are split and joins are shuffled.
LARGE_DATA_CONF = {SMALL_TASK_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
