"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs hundreds of bytes of memory per token, so large documents are encoded in overlapping
chunks with character offsets. The left chunk's tokens are correct from the previous splice point until
near its end, where the chunk boundary may have split a unit (a piece of text that is tokenized
independently). Because tokenization restarts at each unit, the right chunk's tokens are correct from the
first unit that both chunks share away from their boundaries. The chunks are spliced at that unit, and the
overlap is doubled until it contains one.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from freehold.llm.corpus import doc_id, map_partitions, utf8_bytes
from freehold.llm.encoders import EncodedText, Encoder, Vocabulary

# Pre-tokenizer split patterns look ahead a few characters, e.g. to match the "'ll" in "we'll".
_LOOKAHEAD = 4
_BATCH_BYTES = 1 << 22


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Counts are identical to encoding each text in one piece. A null or empty text has zero bytes and zero
    tokens. Special tokens in the text follow the tokenizer's default handling. Rows are counted
    independently, including those with null or duplicate ids, and no shuffle is needed. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = vocabulary.encoder()
        for batch in _batch_rows(rows):
            counts = _count_batch_tokens(
                encoder,
                [text.decode(errors="replace") for _, text in batch],
                chunk_chars,
                overlap_chars,
            )
            yield from (
                (document_id, len(text), num_tokens)
                for (document_id, text), num_tokens in zip(batch, counts, strict=True)
            )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_partitions(
        docs.select(doc_id(), utf8_bytes().alias("text")),
        count_partition_tokens,
        schema,
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for document_id, text in rows:
        batch.append((document_id, text))
        batch_bytes += len(text) + 100
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _count_batch_tokens(
    encoder: Encoder, texts: list[str], chunk_chars: int, overlap_chars: int
) -> Iterator[int]:
    """Yield each text's token count. Texts that fit in one chunk need no splicing and are counted in a single call."""
    short_text_counts = iter(
        encoder.counts([text for text in texts if len(text) <= chunk_chars])
    )
    for text in texts:
        if len(text) <= chunk_chars:
            yield next(short_text_counts)
        else:
            yield sum(
                map(len, encode_in_chunks(encoder, text, chunk_chars, overlap_chars))
            )


class _Chunk(NamedTuple):
    start: int
    stop: int
    encoded: EncodedText

    def units_within(
        self, min_offset: int, max_offset: int
    ) -> Iterator[tuple[tuple, int]]:
        """Yield ``((start, end, *token_ids), first_token_index)`` for each unit between two document offsets."""
        for (char_start, token_start), (char_end, token_end) in pairwise(
            self.encoded.units
        ):
            if self.start + char_end > max_offset:
                return
            if self.start + char_start >= min_offset and char_start < char_end:
                yield (
                    self.start + char_start,
                    self.start + char_end,
                    *self.encoded.ids[token_start:token_end],
                ), token_start


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full ``text``, one list per segment between splice points."""

    def encode_chunk(start: int, stop: int) -> _Chunk:
        return _Chunk(start, stop, encoder.with_offsets(text[start:stop]))

    left = encode_chunk(0, chunk_chars)
    splice_index = 0
    overlap = overlap_chars
    while left.stop < len(text):
        right = encode_chunk(left.stop - overlap, left.stop + chunk_chars)
        if boundary := _find_stable_boundary(left, right, encoder.reach + _LOOKAHEAD):
            yield left.encoded.ids[splice_index : boundary[0]]
            left = right
            splice_index = boundary[1]
            overlap = overlap_chars
        else:
            left = encode_chunk(left.start, left.stop + overlap)
            overlap = 2 * overlap
    yield left.encoded.ids[splice_index:]


def _find_stable_boundary(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Find the first unit that both chunks encode identically, at least ``margin`` characters inside the overlap.

    Returns the index of the unit's first token in each chunk, or None if there is no such unit.
    """
    min_offset = right.start + margin
    max_offset = left.stop - margin
    left_units = dict(left.units_within(min_offset, max_offset))
    return next(
        (
            (left_units[unit], token_index)
            for unit, token_index in right.units_within(min_offset, max_offset)
            if unit in left_units
        ),
        None,
    )
