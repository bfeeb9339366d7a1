import re
from pathlib import Path
from random import Random

import pytest

from freehold.llm.substrings import remove_repeated_passages, find_repeated_spans
from freehold.operators.execution import get_shared_dir
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)
from tests.rows import values


def brute_force_duplicate_spans(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(
        (doc_id, words) for doc_id, words in tokenized if doc_id is not None
    ):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    expected = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_ngram[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return expected


def test_passage_removal_matches_brute_force_on_edge_cases(spark):
    cleaned_df = remove_repeated_passages(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        cleaned_df.drop("removed"),
        brute_force_duplicate_spans(make_edge_case_rows(), 13),
    )


def test_result_is_unchanged_with_many_shards_and_overloaded_buckets(
    spark, as_if_large
):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    cleaned_df = remove_repeated_passages(documents(spark, rows), shard_bytes=1000)
    assert_same_rows(cleaned_df.drop("removed"), brute_force_duplicate_spans(rows, 13))


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (4, 11), (13, 2)])
def test_finds_all_overlapping_repeats(spark, window, vocabulary):
    rng = Random(window)
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 90), vocabulary))
        for doc_id in rng.sample(range(500), 60)
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=700
    )
    assert_same_rows(
        cleaned_df.drop("removed"), brute_force_duplicate_spans(rows, window)
    )


def test_windows_are_matched_on_original_text_and_only_across_documents(spark):
    rows = [(1, "a b c a b c"), (2, "x a b c d e"), (3, "b c d y aa b c")]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert values(cleaned_df, "text", "removed", by="doc_id") == [
        ("a b c a b c", []),
        ("x d e", [{"start": 1, "stop": 4}]),
        ("y aa b c", [{"start": 0, "stop": 3}]),
    ]


def test_distinguishes_words_of_any_length_by_a_single_byte(spark):
    rng = Random(3)
    # Synthetic words that differ by a single byte, separated by every kind of ASCII whitespace.
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in (0, 7, 8, 20)
        for char in "b\0é"
        for suffix_len in (0, 7, 8)
    ]
    rows = [
        (
            doc_id,
            "".join(
                word + rng.choice(" \t\n\x0b\x0c\r")
                for word in rng.choices(words, k=30)
            ),
        )
        for doc_id in [-(2**63), *range(0, 2**63, 2**58), 2**63 - 1]
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window=2, shard_bytes=700
    )
    assert_same_rows(cleaned_df.drop("removed"), brute_force_duplicate_spans(rows, 2))


def test_many_near_duplicates_yield_few_long_spans(spark):
    rng = Random(4)
    words = random_text(rng, 200).split()
    edit_positions = rng.choices(range(200), k=150)
    rows = [
        (doc_id, " ".join([*words[:pos], f"own{doc_id}", *words[pos + 1 :]]))
        for doc_id, pos in enumerate(edit_positions)
    ]
    spans = find_repeated_spans(documents(spark, rows), shard_bytes=1000).collect()
    covered = {
        (span.doc_id, pos) for span in spans for pos in range(span.start, span.stop)
    }
    assert len(covered) == sum(
        num_removed for _, _, num_removed, _ in brute_force_duplicate_spans(rows, 13)
    )
    assert len(spans) <= 5 * len(rows)


@pytest.mark.parametrize("period", [2, 5])
def test_periodic_near_duplicates_yield_few_spans_and_materialized_rows(spark, period):
    words = [f"w{pos % period}" for pos in range(600)]
    edit_positions = Random(8).choices(range(600), k=60)
    rows = [
        (doc_id, " ".join([*words[:pos], f"own{doc_id}", *words[pos + 1 :]]))
        for doc_id, pos in enumerate(edit_positions)
    ]
    get_shared_dir(spark)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.glob("step-*"))
    spans = find_repeated_spans(documents(spark, rows), shard_bytes=20_000).collect()
    covered = {
        (span.doc_id, pos) for span in spans for pos in range(span.start, span.stop)
    }
    assert len(covered) == sum(
        num_removed for _, _, num_removed, _ in brute_force_duplicate_spans(rows, 13)
    )
    assert len(spans) <= 2 * len(rows)
    num_materialized = sum(
        spark.read.parquet(str(path)).count()
        for path in set(shared_dir.glob("step-*")) - existing_paths
    )
    # Allow six rows per document: one for each side of its unique word, plus one full period and three partial ones.
    assert 0 < num_materialized <= 6 * len(rows)


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 20])
def test_removes_every_occurrence_of_a_duplicate_passage_in_a_document(
    spark, shard_bytes
):
    rng = Random(9)
    blocks = [
        *(random_text(rng, 20) for _ in range(4)),
        *(" ".join([random_text(rng, size)] * 12) for size in (2, 3, 7)),
    ]
    texts = [
        *blocks,
        *(
            apply_random_edits(rng, " ".join(rng.choices(blocks, k=3) * 5), 3)
            for _ in range(60)
        ),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21])]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), shard_bytes=shard_bytes
    )
    assert_same_rows(cleaned_df.drop("removed"), brute_force_duplicate_spans(rows, 13))


def test_unique_text_is_not_materialized(spark):
    rng = Random(5)
    passage = random_text(Random(6), 40)
    rows = [
        (doc_id, f"{random_text(rng, 1000, 10**6)} {passage}") for doc_id in range(30)
    ]
    get_shared_dir(spark)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.glob("step-*"))
    assert (
        find_repeated_spans(documents(spark, rows)).select("doc_id").distinct().count()
        == len(rows) - 1
    )
    num_materialized = sum(
        spark.read.parquet(str(path)).count()
        for path in set(shared_dir.glob("step-*")) - existing_paths
    )
    assert 0 < num_materialized <= 3 * len(rows)
