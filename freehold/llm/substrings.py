"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Anchors (see ``anchors``) identify word windows that may be duplicated and route all occurrences of
   such a window to the same shard.
2. Each shard verifies its candidate windows by exact comparison and merges the duplicates into passages.
3. Each shard's passages are compiled into automata. Every document excerpt is streamed to the only
   shard that can match it, where the automata locate all occurrences.

Hashes are used only for partitioning. Removal is based on exact word matches.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from freehold.llm.anchors import (
    estimate_partition_count,
    find_candidate_excerpts,
    text_bytes,
)
from freehold.llm.corpus import (
    ROW_KEY,
    flat_map,
    row_key,
    materialize_and_release_shuffles,
    make_arrow_table_builder,
    utf8_bytes,
)
from freehold.operators.execution import store
from freehold.operators.joins import salted_lookup

# Approximate number of bytes of text per shard.
SHARD_BYTES = 2 << 20

# Computing anchors takes less memory than verifying matches, so it runs on larger batches.
_SHARDS_PER_BATCH = 3
# An automaton uses about 70 bytes of memory per pattern character.
_MAX_AUTOMATON_CHARS = 1 << 20

_PASSAGE_SCHEMA = "shard bigint, first_id bigint, passage binary"
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, stop int"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    For every row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word indices
    (``start`` inclusive, ``stop`` exclusive) and the remaining words as ``text``, joined by single spaces.
    Windows are matched against the full original texts. A null text has no words, and nothing is removed
    from a text shorter than one window. Rows that share an id are all returned and are not deduplicated
    against each other. Rows with a null id keep all their words and cause no removals elsewhere. Other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(*row_key(), utf8_bytes().alias("text"))
    sorted_spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    spans_df = materialize_and_release_shuffles(
        find_repeated_spans(docs, window, shard_bytes)
        .groupBy(*ROW_KEY)
        .agg(sorted_spans)
    )
    with_spans_df = texts_df.join(spans_df, list(ROW_KEY), "left").select(
        "doc_id", "text", "spans.start", "spans.stop"
    )
    return flat_map(with_spans_df, _remove_spans, _RESULT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the word spans that duplicate a passage from a document with a smaller id. Spans may overlap."""
    texts_df = docs.select(
        *row_key(), lit([0]).alias("starts"), utf8_bytes().alias("text")
    ).filter(isnotnull("doc_id"))
    excerpts_df = find_candidate_excerpts(
        texts_df, window, (window + 1) // 2, _SHARDS_PER_BATCH * shard_bytes
    )
    excerpts_df = _spread(excerpts_df, window, shard_bytes)

    num_shards = estimate_partition_count(excerpts_df, shard_bytes)
    excerpts_df = excerpts_df.withColumn(
        "shard", pmod(xxhash64("home"), lit(num_shards))
    ).drop("home")
    to_passage_table = make_arrow_table_builder(_PASSAGE_SCHEMA)
    to_span_table = make_arrow_table_builder(_SPAN_SCHEMA)
    passages_df = (
        excerpts_df.groupBy("shard", "text")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .groupBy("shard")
        .applyInArrow(
            lambda distinct_excerpts: to_passage_table(
                _find_shared_passages(distinct_excerpts, window)
            ),
            _PASSAGE_SCHEMA,
        )
    )

    # A very common passage skews its shard, so salt such shards into parts that each build their own automata.
    part_counts_df = excerpts_df.groupBy("shard").agg(
        floor(F.sum(text_bytes()) / shard_bytes).alias("parts")
    )
    skewed_shards_df = store(part_counts_df.filter(col("parts") > 1))
    num_parts = coalesce("parts", lit(1))
    replicated_df = passages_df.join(skewed_shards_df, "shard", "left").withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    )
    salted_df = salted_lookup(excerpts_df, skewed_shards_df, ["shard"], "doc_id")
    salted_df = salted_df.withColumn("part", pmod(xxhash64(*ROW_KEY), num_parts))
    cogrouped = (
        replicated_df.drop("parts")
        .groupBy("shard", "part")
        .cogroup(salted_df.drop("parts").groupBy("shard", "part"))
    )
    return cogrouped.applyInArrow(
        lambda passages, excerpts: to_span_table(_locate(passages, excerpts)),
        _SPAN_SCHEMA,
    )


def _spread(excerpts_df: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Mitigate skew by re-anchoring, on full windows, each ``home`` key with over ``shard_bytes`` of distinct text.

    Exact duplicates do not count towards the limit because they are deduplicated before verification.
    Near-duplicates and very common passages do, because the words in and around them vary between
    documents. Anchoring on full windows drops those varying words and keeps the shared text contiguous.
    """
    distinct_df = excerpts_df.select(
        "home", xxhash64("text"), length("text").alias("size")
    ).distinct()
    hot_keys_df = store(
        distinct_df.groupBy("home")
        .agg((F.sum("size") > shard_bytes).alias("crowded"))
        .filter("crowded")
    )
    if hot_keys_df.isEmpty():
        return excerpts_df
    flagged_df = salted_lookup(excerpts_df, hot_keys_df, ["home"], "doc_id")
    reanchored_df = find_candidate_excerpts(
        flagged_df.filter("crowded"), window, window, _SHARDS_PER_BATCH * shard_bytes
    )
    return (
        flagged_df.filter(isnull("crowded")).drop("crowded").unionByName(reanchored_df)
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on spaces and return the flattened, dictionary-encoded words and each text's offset into them."""
    words = pc.split_pattern(texts, " ")
    return words.flatten().dictionary_encode(), words.offsets.to_numpy().astype(
        np.int64
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return a zero-based id for each matrix row, such that two rows share an id if and only if they are equal."""
    packed = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_shared_passages(excerpts: pa.Table, window: int) -> Iterator[tuple]:
    """Yield the passages in one shard that occur in multiple documents, each with its smallest document id.

    A passage is a maximal sequence of windows that always occur together, so an occurrence of any of its
    windows implies an occurrence of the whole passage.
    """
    words, word_offsets = _dictionary_encode_words(excerpts["text"].combine_chunks())
    window_counts = np.diff(word_offsets) - window + 1
    excerpt_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_offsets = window_counts.cumsum() - window_counts
    first_word_indices = np.arange(len(excerpt_indices)) + excerpt_indices * (
        window - 1
    )
    window_ids = _factorize_rows(
        sliding_window_view(words.indices.to_numpy(), window)[first_word_indices]
    )

    def reduce_by_window(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """For each occurrence, return the min or max of ``values`` over all occurrences of the same window."""
        reduced = np.empty(len(window_ids), np.int64)
        reduced[window_ids] = values
        reducer.at(reduced, window_ids, values)
        return reduced[window_ids]

    prev_ids = np.roll(window_ids, 1)
    next_ids = np.roll(window_ids, -1)
    prev_ids[window_offsets], next_ids[window_offsets + window_counts - 1] = -1, -1
    has_unique_prev, has_unique_next = (
        reduce_by_window(np.minimum, ids) == reduce_by_window(np.maximum, ids)
        for ids in (prev_ids, next_ids)
    )
    starts = np.flatnonzero(
        ~((prev_ids >= 0) & has_unique_prev & np.roll(has_unique_next, 1))
    )
    lengths = np.diff(starts, append=len(window_ids)) + window - 1

    first_ids = reduce_by_window(
        np.minimum, excerpts["first_id"].to_numpy()[excerpt_indices]
    )
    is_shared = first_ids < reduce_by_window(
        np.maximum, excerpts["last_id"].to_numpy()[excerpt_indices]
    )
    passage_indices = np.unique(window_ids[starts], return_index=True)[1]
    shard = excerpts["shard"][0].as_py()
    text = b" ".join(excerpts["text"].to_pylist())
    byte_offsets = np.append(
        0,
        np.cumsum(
            pc.binary_length(words.dictionary).take(words.indices).to_numpy() + 1
        ),
    )
    for i in passage_indices[is_shared[starts[passage_indices]]]:
        word_index = first_word_indices[starts[i]]
        yield shard, first_ids[starts[i]], text[
            byte_offsets[word_index] : byte_offsets[word_index + lengths[i]] - 1
        ]


def _locate(passages: pa.Table, excerpts: pa.Table) -> Iterator[tuple]:
    """Yield every span in the excerpts that matches a passage from a document with a smaller id.

    Identical excerpts are scanned only once. A document's spans are merged across its excerpts, so
    consecutive repeats of a phrase produce a single span.
    """
    if not len(passages):
        return
    occurrences_by_text, spans_by_key = {}, {}
    for text, *occurrence in zip(
        *(excerpts[name].to_pylist() for name in ("text", *ROW_KEY, "starts")),
        strict=True,
    ):
        occurrences_by_text.setdefault(text, []).append(occurrence)
    encoded_texts = _encode_words_as_char_pairs(
        [*passages["passage"].to_pylist(), *occurrences_by_text]
    )
    for automaton in _build_automata(
        encoded_texts[: len(passages)], passages["first_id"].to_pylist()
    ):
        for text, occurrences in zip(
            encoded_texts[len(passages) :], occurrences_by_text.values(), strict=True
        ):
            matches = sorted(
                (end // 2 + 1 - num_words, end // 2 + 1, first_id)
                for end, (first_id, num_words) in automaton.iter(text)
            )
            for document_id, text_hash, starts in occurrences:
                for start, stop in _merge_spans(
                    [
                        (start, stop)
                        for start, stop, first_id in matches
                        if first_id < document_id
                    ]
                ):
                    spans_by_key.setdefault((document_id, text_hash), []).append(
                        (starts, start, stop)
                    )
    for key, spans in spans_by_key.items():
        for span in _merge_spans(
            sorted(
                (offset + start, offset + stop)
                for starts, start, stop in spans
                for offset in starts
            )
        ):
            yield *key, *span


def _build_automata(passages: list[str], first_ids: list[int]) -> Iterator:
    """Yield size-bounded automata that together match all encoded passages.

    Each match reports the passage's smallest document id and its word count.
    """
    automaton, num_chars = ahocorasick.Automaton(), 0
    for num_added, (first_id, passage) in enumerate(
        zip(first_ids, passages, strict=True), start=1
    ):
        automaton.add_word(passage, (first_id, len(passage) // 2))
        num_chars += len(passage)
        if num_chars >= _MAX_AUTOMATON_CHARS or num_added == len(passages):
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            num_chars = 0


def _encode_words_as_char_pairs(texts: list[bytes]) -> list[str]:
    """Encode each distinct word as a unique character pair, using two disjoint alphabets so only whole words match."""
    words, word_offsets = _dictionary_encode_words(pa.array(texts, pa.binary()))
    alphabet_size = math.isqrt(len(words.dictionary)) + 1
    high, low = np.divmod(words.indices.to_numpy(), alphabet_size)
    chars = (
        np.stack([1 + low, 1 + alphabet_size + high], axis=1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return [
        chars[2 * start : 2 * stop] for start, stop in pairwise(word_offsets.tolist())
    ]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = spans[:1]
    for start, stop in spans[1:]:
        if start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def _remove_spans(
    document_id: int | None, text: bytes, starts: list | None, stops: list | None
) -> Iterator[tuple]:
    words = text.split()
    spans = _merge_spans(list(zip(starts or (), stops or (), strict=True)))
    retained_words, prev_stop = [], 0
    for start, stop in [*spans, (len(words), len(words))]:
        retained_words += words[prev_stop:start]
        prev_stop = stop
    yield document_id, len(words), len(words) - len(retained_words), spans, b" ".join(
        retained_words
    )
