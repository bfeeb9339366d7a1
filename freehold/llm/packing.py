"""Pack tokenized documents into training sequences using bounded-space online best-fit (Csirik and Johnson, 2001).

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into shards of
bounded size, and each shard streams through a packer that holds a fixed number of open sequences (bins).
When a piece fits in none of them and the limit has been reached, the fullest is closed.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from freehold.llm.corpus import doc_id, map_partitions, utf8_bytes
from freehold.llm.encoders import Vocabulary
from freehold.operators.execution import store

# Low bits of a sequence id that hold its index within the shard. The higher bits hold the shard id.
_SEQUENCE_BITS = 36


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and
    ``ids`` encoded as little-endian uint32. Null or empty text yields just the end id. Every row produces its
    own pieces, even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = vocabulary.encoder()
        for document_id, text in rows:
            tokens = encoder.ids(text.decode(errors="replace"))
            ids = np.empty(len(tokens) + 1, "<u4")
            ids[:-1], ids[-1] = tokens, end_id
            for piece_index, stop in enumerate(
                range(len(tokens) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                yield document_id, piece_index, start, stop - start, ids[
                    start:stop
                ].tobytes()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(
        docs.select(doc_id(), utf8_bytes().alias("text")), tokenize_partition, schema
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 4096,
    shard_pieces: int = 100_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    Pieces are contiguous from offset 0 within a sequence. Each needs a ``length`` from 1 to ``capacity``, and
    its other columns are passed through. Duplicate pieces are packed separately. The result depends only on
    the rows, not on their order or partitioning.

    Pieces are processed in pseudorandom groups, longest first, so short pieces fill the gaps left by long ones.
    A group has about ``open_bins`` pieces, so the bins with those gaps are still open when they arrive.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    num_pieces = pieces.count()
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))
    num_groups = max(1, math.ceil(num_pieces / num_shards / open_bins))
    row_hash = xxhash64(*(pieces[i] for i in range(len(pieces.columns))))
    sharded = pieces.repartitionById(
        num_shards, pmod(shiftright(row_hash, 32), lit(num_shards)).cast("int")
    )
    sharded = sharded.sortWithinPartitions(
        pmod(row_hash, lit(num_groups)), desc("length"), row_hash
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            placements = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()], np.int64
            ).reshape(-1, 2)
            sequence_ids = pa.array(batch["sequence_id"].to_numpy() + placements[:, 0])
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", sequence_ids
            )
            yield packed_batch.append_column("offset", pa.array(placements[:, 1]))

    base_sequence_id = shiftleft(spark_partition_id().cast("bigint"), _SEQUENCE_BITS)
    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return sharded.withColumn("sequence_id", base_sequence_id).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` of each ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class OpenBins:
    """A best-fit packer with at most ``limit`` open bins, numbered in the order they are opened.

    Bit n of the bitset is set when some open bin has exactly n tokens of free space.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free: dict[int, deque[int]] = defaultdict(deque)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or in a new one if none fits. Return the bin id and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if free_space := self._least_free(length):
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(self._least_free(1))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._by_free[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int:
        """Return the smallest free space of at least ``min_space`` among the open bins, or 0 if there is none."""
        candidate_bits = self._bitset >> min_space
        return (
            min_space + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else 0
        )

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.popleft()
