from itertools import accumulate, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from freehold.llm.encoders import Vocabulary
from freehold.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_into_pieces,
    pack_best_fit,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_tokens import library
from tests.rows import values

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Return each piece's offset under best-fit packing, tracking the free space of open bins in a plain list."""
    free_spaces, offsets = [], []
    for length in lengths:
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and length < capacity:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        offsets.append(capacity - space)
    return offsets


def assert_gapless(packed_df, capacity: int) -> int:
    sequences = groupby(
        values(packed_df, "sequence_id", "offset", "length"), key=lambda row: row[0]
    )
    layouts = [list(zip(*rows, strict=True))[1:] for _, rows in sequences]
    for offsets, lengths in layouts:
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(layouts)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_packing_matches_reference_best_fit(limit):
    lengths = Random(limit).choices(range(1, 41), k=3000)
    bins = OpenBins(40, limit)
    assert [bins.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, 40, limit
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        bins.place(11)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        *((size, " the" * size) for size in (254, 255, 256, 511, 512)),
        (9, "a<|endoftext|>b"),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), Vocabulary.read(TOKENIZER_FILE), capacity=256
    )
    packed_df = pack_best_fit(pieces, capacity=256, open_bins=16, shard_pieces=500)
    assert_gapless(packed_df, 256)

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.drop("ids").collect()
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library(TOKENIZER_FILE)(text or ""), 0], "<u4")
        starts = [0, *range(len(token_ids) % 256 or 256, len(token_ids), 256)]
        expected += [
            (doc_id, i, starts[i], piece.tobytes())
            for i, piece in enumerate(np.split(token_ids, starts[1:]))
        ]
    assert_same_rows(actual, expected)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1, 30_000).astype(np.int64) % 2048 + 1
    )
    pieces = spark.createDataFrame(
        pa.table(
            {"doc_id": np.arange(len(lengths)), "length": lengths, "offset": lengths}
        )
    )
    packed_df = pack_best_fit(pieces)
    assert assert_gapless(packed_df, 2048) < 1.002 * lengths.sum() / 2048
    assert values(pack_best_fit(pieces.repartition(5)), *packed_df.columns) == values(
        packed_df, *packed_df.columns
    )
