"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the bound
also holds per segment. Distinct fingerprints are therefore partitioned into tiles by their segment popcounts,
and only tiles whose popcounts are within the search radius are joined. Each task applies the same pruning
recursively to smaller tiles, then compares the remaining candidates with XOR and popcount. There are no
false negatives, and tasks emit spanning edges instead of all matching pairs.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from freehold.llm.corpus import ROW_KEY, each, select_rows_by_key, row_key, utf8_bytes
from freehold.operators.execution import store
from freehold.operators.graphs import connected_components
from freehold.operators.joins import salted_lookup

TILE_ROWS = 250_000

_FINGERPRINT_BITS = 64
# A profile packs a fingerprint's per-segment popcounts into one integer, as digits in this base.
_RADIX = 128
_SHINGLE_BATCH_SIZE = 1 << 15
_MIN_PAIRS_TO_SPLIT = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 19


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, bigint ``fingerprint`` and ``component_id`` of every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the row's connected component. Texts that are null or contain no words have
    fingerprint zero and are matched like any other. Texts are never truncated, and duplicate rows are
    preserved. Rows with a null id are grouped too, but ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_rows).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_groups`` group: the one with the smallest id, with all its columns."""
    components_df = _assign_components(docs, shingle_words, max_distance, tile_rows)
    representatives_df = components_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    retained_keys_df = representatives_df.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    return select_rows_by_key(
        docs, struct(*row_key()), retained_keys_df.select(*ROW_KEY)
    )


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the SimHash of a UTF-8 text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Only A-Z are lowercased, and every occurrence
    of a shingle counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words, seed) for text in each(texts)],
            pa.int64(),
        )

    return simhash(text)


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)),
        "<u8",
        len(words) - shingle_size + 1,
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Label each row with its connected component.

    Duplicates share one graph node, so they add no cost to the graph computation.
    """
    fingerprints_df = store(
        docs.select(*row_key(), fingerprint(utf8_bytes(), shingle_words).alias("node"))
    )
    nodes_df = store(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = find_spanning_edges(nodes_df.select("node"), max_distance, tile_rows)
    components_df = store(
        connected_components(nodes_df, edges_df).drop("component_size")
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes_df = salted_lookup(
        components_df.select("node", "component"),
        component_ids_df,
        ["component"],
        "node",
    )
    return salted_lookup(
        fingerprints_df, labelled_nodes_df, ["node"], "doc_id"
    ).withColumnRenamed("node", "fingerprint")


def find_spanning_edges(
    nodes_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    num_segments = segment_count(nodes_df.count(), max_distance, tile_rows)
    segment_bits = _FINGERPRINT_BITS // num_segments
    masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    ]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pairs = (
            (
                left.values.to_numpy().view(np.uint64),
                right.values.to_numpy().view(np.uint64),
            )
            for batch in batches
            for left, right in zip(batch["left"], batch["right"], strict=True)
        )
        close_pairs = (
            pairs
            for left, right in tile_pairs
            for pairs in _find_close_pairs(left, right, max_distance, masks)
        )
        for pairs in _batch_pairs(close_pairs):
            yield pa.record_batch(
                [endpoints.view(np.int64) for endpoints in _to_star_edges(pairs)],
                names=["a", "b"],
            )

    return build_tile_pairs(nodes_df, num_segments, max_distance, tile_rows).mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def segment_count(num_fingerprints: int, radius: int, tile_rows: int) -> int:
    """Choose the number of segments that minimises the estimated comparisons per tile. Affects performance only.

    More segments mean more neighbouring profiles but far fewer tiles per profile, so the number of
    comparisons per tile grows slowly with the input size.
    """

    def estimate_comparisons(num_segments: int) -> float:
        segment_bits = _FINGERPRINT_BITS // num_segments
        diff_counts = range(num_segments + 1)
        profile_fraction = (
            math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
        ) ** num_segments
        num_neighbours = sum(
            2**k * math.comb(num_segments, k) * math.comb(radius, k)
            for k in diff_counts
        )
        return num_neighbours * max(1, num_fingerprints * profile_fraction / tile_rows)

    return min((1, 2, 4, 8), key=estimate_comparisons)


def build_tile_pairs(
    nodes_df: DataFrame, num_segments: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return all tile pairs whose profiles are within L1 distance ``radius``, as ``left`` and ``right`` arrays."""
    segment_bits, offsets = _FINGERPRINT_BITS // num_segments, [(0, radius)]
    for _ in range(num_segments):
        offsets = [
            (offset * _RADIX + delta, budget - abs(delta))
            for offset, budget in offsets
            for delta in range(-budget, budget + 1)
        ]
    forward_offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in sorted({offset for offset, _ in offsets if offset >= 0}))})"
    )

    segments = (
        shiftrightunsigned(shiftleft("node", shift), _FINGERPRINT_BITS - segment_bits)
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    )
    profile = sum(
        bit_count(segment).cast("bigint") * _RADIX**i
        for i, segment in enumerate(segments)
    )
    profiled_df = nodes_df.withColumn("profile", profile)
    tile_counts_df = profiled_df.groupBy("profile").agg(
        ceil(F.count("*") / tile_rows).alias("parts")
    )
    tile_key = struct(
        "profile", pmod(xxhash64("node"), coalesce("parts", lit(1))).alias("part")
    ).alias("tile")
    with_tile_counts_df = salted_lookup(
        profiled_df, store(tile_counts_df.filter(col("parts") > 1)), ["profile"], "node"
    )
    tiles_df = store(
        with_tile_counts_df.groupBy(tile_key).agg(collect_list("node").alias("nodes"))
    )

    key_pairs_df = (
        tiles_df.select("tile", explode(forward_offsets).alias("step"))
        .join(
            tiles_df.select(col("tile").alias("partner")),
            expr("partner.profile = tile.profile + step"),
        )
        .filter(col("partner") >= col("tile"))
    )
    left_tiles_df = key_pairs_df.join(
        tiles_df.toDF("tile", "left"), "tile"
    ).repartition("partner")
    return left_tiles_df.join(tiles_df.toDF("partner", "right"), "partner").select(
        "left", "right"
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, masks: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within Hamming distance ``radius``, as arrays of shape (2, n).

    ``masks`` must partition the bits and be ordered widest first. Within a tile, all fingerprints must
    have the same popcount under each mask.
    """
    left_sample = int(left[0])
    right_sample = int(right[0])
    if (
        sum(
            abs((left_sample & mask).bit_count() - (right_sample & mask).bit_count())
            for mask in masks
        )
        > radius
    ):
        return
    widest_mask, *other_masks = masks
    if len(left) * len(right) > _MIN_PAIRS_TO_SPLIT and widest_mask.bit_count() > 1:
        half_mask = widest_mask & (widest_mask >> widest_mask.bit_count() // 2)
        for tile_pair in product(
            _split_by_popcount(left, half_mask), _split_by_popcount(right, half_mask)
        ):
            yield from _find_close_pairs(
                *tile_pair, radius, [*other_masks, half_mask, widest_mask ^ half_mask]
            )
        return
    batch_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + batch_size, None] ^ right) <= radius
        )
        if len(matches):
            yield np.stack(
                [left[start + matches // len(right)], right[matches % len(right)]]
            )


def _split_by_popcount(tile: np.ndarray, mask: int) -> list[np.ndarray]:
    popcounts = np.bitwise_count(tile & np.uint64(mask))
    return [
        tile[popcounts == count]
        for count in np.flatnonzero(np.bincount(popcounts)).tolist()
    ]


def _batch_pairs(close_pairs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_pairs = [], 0
    for pairs in close_pairs:
        buffer.append(pairs)
        num_pairs += pairs.shape[1]
        if num_pairs >= _EDGE_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce ``pairs`` to one edge from each non-root fingerprint to the smallest in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
