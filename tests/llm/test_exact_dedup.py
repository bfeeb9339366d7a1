import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import coalesce, crc32, lit, sha2

from freehold.llm.exact_dedup import (
    ChunkingConfig,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        checksum = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, doc_ids[0], len(doc_ids), i == 0, checksum)
            for i, doc_id in enumerate(doc_ids)
        ]
    return expected


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    assert_same_rows(
        find_exact_duplicate_groups(documents(spark, make_edge_case_rows())),
        brute_force_dedup(make_edge_case_rows()),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    weak_hash_config = ChunkingConfig(
        shortest=8, spacing=32, longest=64, digest=lambda content: crc32(content) % 3
    )
    assert_same_rows(
        find_exact_duplicate_groups(
            documents(spark, make_edge_case_rows()), weak_hash_config
        ),
        brute_force_dedup(make_edge_case_rows()),
    )


def test_grouping_is_sensitive_to_chunk_order_and_count(spark):
    rows = list(enumerate(["aaaabbbb", "bbbbaaaa", "aaaabbbbbbbb", "aaaabbbb"]))
    groups = find_exact_duplicate_groups(
        documents(spark, rows), ChunkingConfig(shortest=4, spacing=10**9, longest=4)
    )
    assert_same_rows(groups, brute_force_dedup(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, checksum, "extra")
        for doc_id, _, _, is_kept, checksum in brute_force_dedup(make_edge_case_rows())
        if is_kept
    ]
    assert_same_rows(
        deduped_df.select("doc_id", sha2(coalesce("text", lit("")), 256), "kept"),
        expected,
    )


@pytest.mark.parametrize(
    "text",
    [b"", b"short", b"\0" * 5000, random_text(Random(1), 9000).encode()],
    ids=len,
)
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = split_into_chunks(text, shortest=50, spacing=200, longest=700)
    assert b"".join(chunks) == text
    assert (
        all(50 <= len(chunk) <= 700 for chunk in chunks[:-1]) and len(chunks[-1]) <= 700
    )


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(Random(1), 9000).encode()
    original, shifted = (
        set(split_into_chunks(prefix + text, 50, 200, 700))
        for prefix in (b"", b"a new opening ")
    )
    assert len(original) > 100 and len(original - shifted) <= 2
