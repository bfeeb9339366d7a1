"""Find candidate duplicate excerpts in a corpus and assign partition keys that co-locate their occurrences.

Each sliding window of words is indexed by its anchor: the minimum hash of its n-grams (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor occurs in only one
document cannot be duplicated in another.

There is an anchor every few words, far too many to shuffle as rows. Texts are therefore hashed into buckets
(the ``bundle`` column). Each bucket sends one packed message of its distinct anchors to every hash range and
receives one message with the repeated ones. A bucket lists an anchor at most twice, however frequent it is.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, size, xxhash64

from freehold.llm.corpus import (
    ROW_KEY,
    materialize_and_release_shuffles,
    make_arrow_table_builder,
)
from freehold.operators.dedup import first_per_key

# A corpus position packs the document id into the high bits and the word index into this many low bits.
_WORD_BITS = 24
# Anchors first seen in the same 2**8 words of a document share a partition key, so copies shuffle as long excerpts.
_PARTITION_KEY_BITS = 8
# An odd number near 2**64 divided by the golden ratio, used to mix and combine hashes.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Message entries are pairs of 64-bit integers: an anchor and its corpus position.
_MESSAGE_SCHEMA = "bundle bigint, hash_range bigint, entries binary"
_EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, home bigint, text binary, starts array<int>"
)


def find_candidate_excerpts(
    texts_df: DataFrame, window: int, phrase_words: int, bucket_bytes: int
) -> DataFrame:
    """Materialize the runs of windows with repeated anchors. Equal windows get the same partition key, ``home``.

    Both ``texts_df`` and the result have the row key, a binary ``text`` and its word offsets in ``starts``.
    A run that occurs several times in a document produces a single row.
    """
    num_buckets = estimate_partition_count(texts_df, bucket_bytes)
    location_cols = [*ROW_KEY, "starts"]
    to_excerpt_table = make_arrow_table_builder(_EXCERPT_SCHEMA)
    # With n phrases per window, about 2 in n + 1 windows introduce a new anchor.
    num_ranges = math.ceil(num_buckets * 2 / (window - phrase_words + 2))
    bucketed_df = texts_df.select(
        pmod(xxhash64(*ROW_KEY), lit(num_buckets)).alias("bundle"),
        *location_cols,
        "text"
    )
    # Deduplicate within each bucket: identical rows share a bucket and would produce identical excerpts.
    by_bucket = first_per_key(
        bucketed_df.repartition("bundle"), ["bundle", *location_cols], ["bundle"]
    ).groupBy("bundle")

    def emit_anchors(bucket: pa.Table) -> pa.Table:
        return _TextBatch(bucket, window, phrase_words).parcels(num_ranges)

    def extract_excerpts(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        return to_excerpt_table(
            _TextBatch(bucket, window, phrase_words).excerpts(responses)
        )

    repeated_df = (
        by_bucket.applyInArrow(emit_anchors, _MESSAGE_SCHEMA)
        .groupBy("hash_range")
        .applyInArrow(_find_repeated_anchors, _MESSAGE_SCHEMA)
    )
    return materialize_and_release_shuffles(
        by_bucket.cogroup(repeated_df.groupBy("bundle")).applyInArrow(
            extract_excerpts, _EXCERPT_SCHEMA
        )
    )


def text_bytes() -> Column:
    """Return the document bytes a row represents: the length of ``text`` times the number of ``starts``."""
    return length("text").cast("bigint") * size("starts")


def estimate_partition_count(texts_df: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of about ``partition_bytes`` the total ``text_bytes`` needs; at least one."""
    return max(
        1,
        math.ceil(
            (texts_df.agg(F.sum(text_bytes())).first()[0] or 0) / partition_bytes
        ),
    )


class _TextBatch:
    """A batch of texts split into spans: runs of windows that share an anchor. Word indices are batch-wide."""

    def __init__(self, rows: pa.Table, window: int, phrase_words: int):
        self.rows = rows
        self.window = window
        self.phrase_words = phrase_words
        self.text = b" ".join([b"", *rows["text"].to_pylist(), b" " * 8])
        self.word_starts, self.word_stops = _find_word_bounds(self.text)
        text_stops = np.searchsorted(
            self.word_starts, np.cumsum(pc.binary_length(rows["text"]).to_numpy() + 1)
        )
        text_starts = np.concatenate([[0], text_stops[:-1]])

        anchors = _compute_anchors(
            _hash_words(self.text, self.word_starts, self.word_stops),
            window,
            phrase_words,
        )
        # Windows that start at or after a text's limit would extend into the next text.
        window_limits = np.maximum(text_starts, text_stops - window + 1)
        is_boundary = np.append(_run_start_mask(anchors), True)
        is_boundary[text_starts] = is_boundary[window_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(text_stops, boundaries[:-1], "right")
        in_bounds = boundaries[:-1] < window_limits[row_indices]
        self.owners = row_indices[in_bounds]
        self.begins = boundaries[:-1][in_bounds]
        self.ends = boundaries[1:][in_bounds]
        # Minimum hashes are skewed towards low values, so rehash them to spread them evenly.
        self.anchors = _mix_bits(anchors[self.begins]).view(np.int64)
        self.offsets = self.begins - text_starts[self.owners]

    def parcels(self, num_ranges: int) -> pa.Table:
        """Pack each anchor with its first position in the batch, listing it twice if several documents have it."""
        order = np.argsort(self.anchors)
        anchors = self.anchors[order]
        doc_ids = self.rows["doc_id"].to_numpy()[self.owners[order]]
        is_group_start = _run_start_mask(anchors)
        group_starts = np.flatnonzero(is_group_start)
        starts = (
            pc.list_element(self.rows["starts"], 0).to_numpy()[self.owners]
            + self.offsets
        )
        first_positions = np.minimum.reduceat(
            (doc_ids << _WORD_BITS) + starts[order], group_starts
        )
        repeats = 1 + np.logical_or.reduceat(
            _run_start_mask(doc_ids) & ~is_group_start, group_starts
        )
        entries = np.stack(
            [anchors[group_starts].repeat(repeats), first_positions.repeat(repeats)],
            axis=1,
        )
        bucket_ids = np.full(len(entries), self.rows["bundle"][0].as_py())
        return _pack_messages(
            bucket_ids, (((entries[:, 0] >> 32) + 2**31) * num_ranges) >> 32, entries
        )

    def excerpts(self, responses: pa.Table) -> Iterator[tuple]:
        """Return each document's distinct runs of matched spans with one partition key, whitespace-normalized."""
        anchors, positions = _unpack_messages(responses).T
        response_indices = (
            pc.index_in(self.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(response_indices >= 0)
        row_indices = self.owners[matched]
        begins = self.begins[matched]
        ends = self.ends[matched]
        positions = positions[response_indices[matched]]
        partition_keys = positions >> _PARTITION_KEY_BITS
        is_run_start = (
            _run_start_mask(row_indices)
            | _run_start_mask(partition_keys)
            | (begins != np.roll(ends, 1))
        )
        if self.phrase_words == self.window:
            # Each run then matches contiguous source text, which bounds the distinct excerpts per partition key.
            is_run_start |= positions != np.roll(positions, 1) + 1
        last_words = ends[np.roll(is_run_start, -1)] + self.window - 2
        byte_bounds = (
            self.word_starts[begins[is_run_start]],
            self.word_stops[last_words],
        )
        run_columns = (
            values.tolist()
            for values in (
                row_indices[is_run_start],
                partition_keys[is_run_start],
                self.offsets[matched[is_run_start]],
                *byte_bounds,
            )
        )
        doc_ids, text_hashes, starts = (
            self.rows[name].to_pylist() for name in (*ROW_KEY, "starts")
        )
        starts_by_excerpt = {}
        for row_idx, partition_key, offset, start, stop in zip(
            *run_columns, strict=True
        ):
            excerpt = (
                doc_ids[row_idx],
                text_hashes[row_idx],
                partition_key,
                b" ".join(self.text[start:stop].split()),
            )
            starts_by_excerpt.setdefault(excerpt, []).extend(
                word_idx + offset for word_idx in starts[row_idx]
            )
        return (
            (*excerpt, word_indices)
            for excerpt, word_indices in starts_by_excerpt.items()
        )


def _find_repeated_anchors(messages: pa.Table) -> pa.Table:
    """Return, for each bucket, its anchors that are listed more than once, with their first corpus position."""
    anchors, positions = _unpack_messages(messages).T
    bucket_ids = (
        messages["bundle"]
        .to_numpy()
        .repeat(pc.binary_length(messages["entries"]).to_numpy() // 16)
    )
    order = np.argsort(anchors)
    is_group_start = _run_start_mask(anchors[order])
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    order = order[is_repeated]
    is_group_start = is_group_start[is_repeated]
    first_positions = np.minimum.reduceat(
        positions[order], np.flatnonzero(is_group_start)
    )[is_group_start.cumsum() - 1]
    input_order = np.argsort(order)
    entries = np.stack([anchors[order], first_positions], axis=1)[input_order]
    return _pack_messages(
        bucket_ids[order[input_order]],
        np.full(len(entries), messages["hash_range"][0].as_py()),
        entries,
    )


def _pack_messages(
    bucket_ids: np.ndarray, hash_ranges: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Serialize each run of entries with the same bucket and hash range into one message."""
    run_starts = np.flatnonzero(
        _run_start_mask(bucket_ids) | _run_start_mask(hash_ranges)
    )
    payloads = pa.array(
        [
            entries[start:stop].tobytes()
            for start, stop in pairwise([*run_starts, len(entries)])
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "bundle": bucket_ids[run_starts],
            "hash_range": hash_ranges[run_starts],
            "entries": payloads,
        }
    )


def _unpack_messages(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(messages["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word. ``text`` must begin and end with whitespace."""
    byte_values = np.frombuffer(text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2] + 1, boundaries[1::2] + 1


def _hash_words(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word in full. Most are read as one or two 64-bit integers, so ``text`` needs 8 bytes of end padding."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    lengths = (stops - starts).view(np.uint64)
    hashes = (
        _mix_bits(uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8))) + lengths
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = _mix_bits(
        hashes[over_8_bytes] * np.uint64(_HASH_MULTIPLIER)
        + uint64_view[stops[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    bounds = zip(
        starts[over_16_bytes].tolist(), stops[over_16_bytes].tolist(), strict=True
    )
    hashes[over_16_bytes] = np.fromiter(
        (xxhash.xxh3_64_intdigest(text[start:stop]) for start, stop in bounds),
        np.uint64,
    )
    return hashes


def _compute_anchors(
    word_hashes: np.ndarray, window: int, phrase_words: int
) -> np.ndarray:
    """Return the anchor (minimum n-gram hash) of the window starting at each word."""
    padded_hashes = np.concatenate([word_hashes, np.zeros(window - 1, np.uint64)])
    ngram_hashes = padded_hashes[: len(padded_hashes) - phrase_words + 1].copy()
    for offset in range(1, phrase_words):
        ngram_hashes *= np.uint64(_HASH_MULTIPLIER)
        ngram_hashes += padded_hashes[offset : offset + len(ngram_hashes)]
    anchors = ngram_hashes[: len(word_hashes)].copy()
    for offset in range(1, window - phrase_words + 1):
        np.minimum(anchors, ngram_hashes[offset : offset + len(anchors)], out=anchors)
    return anchors


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place."""
    values ^= values >> 32
    values *= np.uint64(_HASH_MULTIPLIER)
    values ^= values >> 29
    return values
