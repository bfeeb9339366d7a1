"""Shared helpers for the corpus operators: text columns, row keys and materialization of intermediate results."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freehold.operators.execution import store

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_ROWS = 1000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns. The hash only distinguishes rows sharing an id; it never compares documents."""
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def select_rows_by_key(
    docs_df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``docs_df`` per key in ``keys_df``, whose columns are the fields of ``key``."""
    key_col = temp_column_name()
    join_keys_df = keys_df.select(struct(*keys_df.columns).alias(key_col))
    return (
        docs_df.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(join_keys_df, key_col, "left_semi")
        .drop(key_col)
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, so the result does not depend on partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(*keys, lit("sample")), 11) / 2**53
    # Pre-filter so that each task does not send ``max_rows`` rows of its own to the global limit.
    return (
        df.filter(hash_fraction < (1.2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``store`` and have Spark clean up its shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return store(df)
    finally:
        if previous_value == "false":
            conf.set(_SHUFFLE_CLEANUP_CONF, False)


def each(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Convert values lazily, so a batch of long texts is not held in memory twice. Lists must hold plain numbers."""
    if pa.types.is_list(values.type):
        return (
            value.values.to_numpy().tolist() if value.is_valid else None
            for value in values
        )
    return (value.as_py() for value in values)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the values of each row and flatten its tuples, using Arrow batches for input and output.

    Output is flushed after each input batch, whose byte size Spark limits, so results may be as long as the texts.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                chain.from_iterable(starmap(func, _batch_to_tuples(batch))),
                arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``flat_map``, for a ``func`` that initializes once per partition and produces small tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(chain.from_iterable(map(_batch_to_tuples, batches))), arrow_schema
        )

    return df.mapInArrow(map_batches, schema)


def make_arrow_table_builder(schema: str) -> Callable[[Iterable[tuple]], pa.Table]:
    """Return a function, for use on executors, that converts tuples to an Arrow table with ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.Table.from_batches(
        _to_record_batches(rows, arrow_schema), arrow_schema
    )


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(each, batch.columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch, strict=True)), schema=arrow_schema)
        for batch in batched(rows, _ARROW_BATCH_ROWS)
    )
