import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from freehold.llm import simhash
from freehold.llm.corpus import utf8_bytes
from freehold.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_simhash_groups,
    find_spanning_edges,
    build_tile_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in make_edge_case_rows()]
    nodes = [node for _, node in rows]
    components = connected_components(
        nodes, [(a, b) for a in nodes for b in nodes if (a ^ b).bit_count() <= 3]
    )
    min_doc_ids = {
        component: min(
            (
                doc_id
                for doc_id, node in rows
                if node in component and doc_id is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    assert max(map(len, components.values())) > 5
    return [
        (
            doc_id,
            node - (node >> 63 << 64),
            min_doc_ids[components[node]],
            min(components[node]),
        )
        for doc_id, node in rows
    ]


def test_simhash_groups_match_brute_force_on_edge_cases(spark, expected, as_if_large):
    assert_same_rows(
        find_simhash_groups(documents(spark, make_edge_case_rows()), tile_rows=4),
        [row[:3] for row in expected],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, expected):
    docs = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "node"),
        [(min_doc_id, "extra") for min_doc_id, _ in {row[2:] for row in expected}],
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs = documents(spark, [(1, "Ünï  CODE\tText")])
    assert docs.select(
        fingerprint(utf8_bytes()) == xxhash64(lit("Ünï code text"))
    ).first()[0]


@pytest.mark.parametrize(("radius", "segments"), [(0, 1), (3, 1), (5, 2), (3, 8)])
def test_tiling_preserves_connected_components(spark, monkeypatch, radius, segments):
    monkeypatch.setattr(simhash, "segment_count", lambda *_: segments)
    rng = Random(radius)
    nodes = {0, 7, 2**64 - 1, 2**64 - 8}
    while len(nodes) < 9000:
        node = sum(1 << bit for bit in rng.sample(range(64), 32))
        for _ in range(rng.randint(1, 4)):
            nodes.add(node)
            node ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    fingerprints = np.array(sorted(nodes), np.uint64)
    near_pairs = [
        (int(a), int(b))
        for a in fingerprints
        for b in fingerprints[np.bitwise_count(fingerprints ^ a) <= radius]
    ]
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"node": fingerprints.view(np.int64)})),
        radius,
        3000,
    ).collect()
    assert connected_components(
        nodes, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == connected_components(nodes, near_pairs)


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    nodes = {(1 << a) ^ (1 << b) for a in range(60) for b in range(60)}
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"node": list(nodes)})), 4
    )
    assert len(nodes) - 1 <= edges.count() < 10 * len(nodes)


def test_only_tiles_within_radius_are_paired(spark):
    nodes = spark.createDataFrame(
        pa.table({"node": [2**popcount - 1 for popcount in (0, 3, 4, 20)]})
    )
    pairs = [
        (left[0].bit_count(), right[0].bit_count())
        for left, right in build_tile_pairs(nodes, 1, 3, 10).collect()
    ]
    assert sorted(pairs) == [(0, 0), (0, 3), (3, 3), (3, 4), (4, 4), (20, 20)]


def test_segment_count_grows_with_corpus_size():
    assert [
        simhash.segment_count(10**exponent, 3, simhash.TILE_ROWS)
        for exponent in (5, 8, 9, 11)
    ] == [1, 2, 4, 8]
