"""Exact top-k search by inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block is scored
against each shard with tiled matrix multiplication, and a partial selection keeps the top k scores per query.
The per-shard results are then merged by tree reduction, so no step holds more than ``fan_in`` lists per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_SCORES_PER_TILE = 1 << 20
_SCORES_PER_RUN = 64
_MAX_SCORE = 2**63 - 1


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_numbers: int = 1 << 20,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches a row
    with its own id, and ties go to the smaller id. Integer vectors give exact bigint scores, which saturate
    on overflow; other types give doubles. Shorter vectors are zero-padded. Rows with a null id, a null
    vector or a null or non-finite component are excluded. Duplicate queries are deduplicated, while
    duplicate vectors each count as a match. Empty input returns no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "bigint" if is_integral else "double"
    # Duplicate vector rows have equal scores, and no result can include more than k of them.
    shards, num_shards = _partition_vectors(
        _filter_valid_vectors(vectors, element_type), shard_numbers, repeats=k
    )
    blocks, _ = _partition_vectors(
        _filter_valid_vectors(queries, element_type), shard_numbers, repeats=1
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, block, shard in zip(
                batch["part"].to_pylist(), batch["block"], batch["rows"], strict=True
            ):
                yield from _search_shard(block.values, shard.values, shard_id, k)

    replicated_blocks = blocks.select(
        col("rows").alias("block"), explode(sequence(lit(0), lit(num_shards - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast every replicated
    # block through the driver.
    block_shard_pairs = (
        replicated_blocks.toDF("block", "part").hint("merge").join(shards, "part")
    )
    hits_type = f"array<struct<cost: {element_type}, vec_id: bigint>>"
    hit_lists = block_shard_pairs.mapInArrow(
        search_partition, f"query_id bigint, draw bigint, part bigint, hits {hits_type}"
    )
    while num_shards > 1:
        merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias(
            "hits"
        )
        hit_lists = hit_lists.groupBy(
            "query_id", "draw", floor(col("part") / fan_in).alias("part")
        ).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)
    return hit_lists.select(
        "query_id", posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - col("hit.cost")).alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid = df.filter(isnotnull("vec_id") & is_finite_vector(col("embedding")))
    return valid.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{element_type}>")
    )


def _partition_vectors(
    df: DataFrame, values_per_partition: int, repeats: int
) -> tuple[DataFrame, int]:
    """Hash-partition the vectors into groups of about ``values_per_partition`` scalar values.

    Returns one row per ``part``, with its ``rows`` sorted by id, and the number of partitions. Identical rows
    hash to the same partition, so duplicates beyond ``repeats`` are dropped first. Counting hashes shows
    whether any can exist, which avoids a second shuffle of the vectors for most inputs.
    """
    hashed = df.withColumn("draw", xxhash64("vec_id", "embedding"))
    hash_stats = hashed.groupBy("draw").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("width")
    )
    capped_count = least("rows", lit(repeats))
    num_rows, max_copies, max_dim = (
        value or 0
        for value in hash_stats.agg(
            F.sum(capped_count), F.max("rows"), F.max("width")
        ).first()
    )
    if max_copies > repeats:
        deduplicated = hashed.groupBy(*hashed.columns).agg(count("*").alias("rows"))
        hashed = deduplicated.withColumn(
            "repeat", explode(sequence(lit(1), capped_count))
        )
    num_partitions = max(1, math.ceil(num_rows * (1 + max_dim) / values_per_partition))
    sorted_rows = sort_array(collect_list(struct("vec_id", "draw", "embedding"))).alias(
        "rows"
    )
    return (
        hashed.groupBy(pmod("draw", lit(num_partitions)).alias("part")).agg(
            sorted_rows
        ),
        num_partitions,
    )


def _search_shard(
    block: pa.StructArray, shard: pa.StructArray, shard_id: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits in one shard. ``cost`` is the negated score, so the best hit sorts first."""
    dim = min(
        pc.max(pc.list_value_length(rows.field("embedding"))).as_py()
        for rows in (block, shard)
    )
    vectors = _to_padded_matrix(shard, dim)
    vec_ids = shard.field("vec_id").to_numpy()
    vectors_f64 = vectors.astype(np.float64, copy=False)
    max_abs = np.abs(vectors_f64).max(initial=0)
    tile_size = max(1, _SCORES_PER_TILE // len(shard))
    for start in range(0, len(block), tile_size):
        tile = block[start : start + tile_size]
        scores = _compute_inner_products(
            _to_padded_matrix(tile, dim), vectors, vectors_f64, max_abs
        )
        rows, columns = _top_k_in_tile(
            scores, tile.field("vec_id").to_numpy(), vec_ids, k
        )
        hits = pa.StructArray.from_arrays(
            [-scores[rows, columns], vec_ids[columns]], ["cost", "vec_id"]
        )
        hit_lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(tile) + 1)).astype(np.int32), hits
        )
        fields = [
            tile.field("vec_id"),
            tile.field("draw"),
            np.full(len(tile), shard_id),
            hit_lists,
        ]
        yield pa.record_batch(fields, names=["query_id", "draw", "part", "hits"])


def _to_padded_matrix(rows: pa.StructArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate each vector to ``dim``. Truncated components would only be multiplied by zero."""
    values = rows.field("embedding").flatten().to_numpy()
    lengths = pc.list_value_length(rows.field("embedding")).to_numpy()
    matrix = np.zeros((len(rows), max(dim, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, vectors_f64: np.ndarray, max_abs: float
) -> np.ndarray:
    """Compute all pairwise inner products, falling back to Python integers when float64 could lose precision.

    float64 is fastest, and is exact for integers as long as no partial sum can reach 2**53.
    """
    if queries.dtype.kind == "f":
        return np.nan_to_num(queries @ vectors_f64.T)
    if np.abs(queries.astype(np.float64)).sum(axis=1).max() * max_abs < 2**53:
        return (queries.astype(np.float64) @ vectors_f64.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _top_k_in_tile(
    scores: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of each query's top ``k`` scores, masking self-matches in place.

    ``vec_ids`` must be sorted. A row's top ``k`` scores lie in the ``k`` runs of consecutive columns with the
    highest maxima, with ties going to the earlier run. One pass finds the maxima, and only those runs are ranked.
    """
    self_starts, self_stops = (
        np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")
    )
    for row in np.flatnonzero(self_starts < self_stops):
        scores[row, self_starts[row] : self_stops[row]] = (
            -np.inf if scores.dtype.kind == "f" else -_MAX_SCORE - 1
        )
    run_starts = np.arange(0, len(vec_ids), _SCORES_PER_RUN)
    run_maxima = np.maximum.reduceat(scores, run_starts, axis=1)
    top_runs = np.sort(
        _select_top_k(run_maxima, np.ones(run_maxima.shape, bool), k)[1].reshape(
            len(scores), -1
        ),
        axis=1,
    )
    columns = (run_starts[top_runs, None] + np.arange(_SCORES_PER_RUN)).reshape(
        len(scores), -1
    )
    clipped_columns = np.minimum(columns, len(vec_ids) - 1)
    is_valid = (columns == clipped_columns) & (
        vec_ids[clipped_columns] != query_ids[:, None]
    )
    rows, candidate_indices = _select_top_k(
        np.take_along_axis(scores, clipped_columns, axis=1), is_valid, k
    )
    return rows, columns[rows, candidate_indices]


def _select_top_k(
    scores: np.ndarray, is_valid: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` valid scores, best first, ties to the lower column."""
    scores = np.where(is_valid, scores, scores.min())
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & is_valid
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
    order = np.lexsort((columns, -scores[rows, columns], rows))
    return rows[order], columns[order]
