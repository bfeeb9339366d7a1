"""Exact deduplication by comparing manifests of content-defined chunks.

Chunk boundaries depend on the content, so shared passages produce equal chunks regardless of their offset.
Distinct chunks are shuffled once, to check byte for byte for digest collisions.
After that only manifests are shuffled: the ordered identifiers of a text's chunks. Two texts are equal
if and only if their manifests are equal, even when digests collide.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from freehold.llm.corpus import (
    doc_id,
    flat_map,
    select_rows_by_key,
    materialize_and_release_shuffles,
    utf8_bytes,
)
from freehold.operators.joins import salted_lookup

_WINDOW_BYTES = 8
_HASH_BATCH_BYTES = 1 << 18
# 2**64 divided by the golden ratio (Fibonacci hashing), which distributes window values evenly.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ChunkingConfig(NamedTuple):
    """Chunks are ``shortest`` to ``longest`` bytes long, with a candidate boundary about every ``spacing`` bytes."""

    shortest: int = 512
    spacing: int = 2048
    longest: int = 16384
    digest: Callable[[Column], Column] = xxhash64


def find_exact_duplicate_groups(
    docs_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Among rows with identical text, of any length, the one with the largest id is kept. Null text is treated
    as empty. Fully duplicated rows are all returned and counted, but only one of them is kept. A null id
    sorts before any other. Other columns are ignored, and empty input produces empty output.
    """
    manifests_df = materialize_and_release_shuffles(
        build_chunk_manifests(docs_df, chunking)
    )
    groups_df = manifests_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    joined_df = salted_lookup(manifests_df, groups_df, ["recipe"], "doc_id")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return joined_df.withColumn("repeat", explode(sequence(lit(1), "rows"))).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` marks as kept, with all their columns."""
    kept_keys_df = (
        find_exact_duplicate_groups(docs_df, chunking)
        .filter("kept")
        .select("doc_id", "text_sha256")
    )
    return select_rows_by_key(docs_df, struct(doc_id(), _text_checksum()), kept_keys_df)


def build_chunk_manifests(
    docs_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the manifest (``recipe``) and row count (``rows``) for each distinct ``doc_id`` and ``text_sha256``.

    A chunk is identified by its digest. On a digest collision, the chunk's bytes are included as well.
    """
    chunks_df = _chunk_documents(docs_df, chunking)
    digest_counts_df = (
        chunks_df.select("digest", "content").distinct().groupBy("digest").count()
    )
    collisions_df = materialize_and_release_shuffles(
        digest_counts_df.filter(col("count") > 1)
    )
    manifest_entry = struct(
        "place", "digest", when(isnotnull("count"), F.hex("content")).alias("content")
    )
    return (
        chunks_df.join(collisions_df, "digest", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            sort_array(collect_set(manifest_entry)).alias("recipe"),
            count_if(col("place") == 0).alias("rows"),
        )
    )


def _text_checksum() -> Column:
    return sha2(utf8_bytes(), 256).alias("text_sha256")


def _chunk_documents(docs_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    chunk_sizes = (chunking.shortest, chunking.spacing, chunking.longest)

    def chunk_document(
        document_id: int | None, checksum: str, text: bytes
    ) -> Iterator[tuple]:
        return (
            (document_id, checksum, *indexed_chunk)
            for indexed_chunk in enumerate(split_into_chunks(text, *chunk_sizes))
        )

    texts_df = docs_df.select(doc_id(), _text_checksum(), utf8_bytes().alias("text"))
    chunks_df = flat_map(
        texts_df,
        chunk_document,
        "doc_id bigint, text_sha256 string, place int, content binary",
    )
    return chunks_df.withColumn("digest", chunking.digest(col("content")))


def split_into_chunks(
    text: bytes, shortest: int, spacing: int, longest: int
) -> list[bytes]:
    """Split ``text`` into chunks. Only the last may be under ``shortest`` bytes; empty text gives one empty chunk."""
    boundaries = [0]
    for candidate in chain(_find_candidate_boundaries(text, spacing), [len(text)]):
        boundaries.extend(range(boundaries[-1] + longest, candidate, longest))
        if boundaries[-1] + shortest <= candidate < len(text):
            boundaries.append(candidate)
    return [text[start:stop] for start, stop in pairwise([*boundaries, len(text)])]


def _find_candidate_boundaries(text: bytes, spacing: int) -> Iterator[int]:
    """Yield the end offset of each sliding byte window whose hash is in the top ``1 / spacing`` of the hash range."""
    windows = np.ndarray(
        max(len(text) - _WINDOW_BYTES + 1, 0), "<u8", text, strides=(1,)
    )
    for start in range(0, len(windows), _HASH_BATCH_BYTES):
        is_candidate = (
            windows[start : start + _HASH_BATCH_BYTES] * np.uint64(_HASH_MULTIPLIER)
            >= 2**64 - 2**64 // spacing
        )
        yield from (np.flatnonzero(is_candidate) + start + _WINDOW_BYTES).tolist()
