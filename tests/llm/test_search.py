import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from freehold.llm.search import _top_k_in_tile, _partition_vectors, top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import with_colliding_columns


def table(spark, rows: list[tuple], element_type: pa.DataType = pa.int64()):
    columns = {
        "vec_id": [vec_id for vec_id, _ in rows],
        "embedding": [vector for _, vector in rows],
    }
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return with_colliding_columns(spark.createDataFrame(pa.table(columns, schema)))


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        non_null = [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
        ]
        return [
            row
            for row in non_null
            if all(x is not None and math.isfinite(x) for x in row[1])
        ]

    expected = []
    for query_id, query in set(filter_valid(queries)):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(vectors)
        ]
        neighbors = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        expected += [
            (query_id, rank, vec_id, 0 - neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, start=1)
        ]
    return expected


@pytest.mark.parametrize("shard_numbers", [60, 10**6])
def test_top_k_matches_brute_force_on_ties_and_edge_cases(spark, shard_numbers):
    rng = Random(1)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=3))
        for vec_id in rng.sample(range(-100, 10**6), 200)
    ]
    rows += [(-200 - i, [2, 2, 2]) for i in range(70)]
    rows += [
        rows[0],
        (rows[1][0], [9, 0, 0]),
        (None, [9, 9, 9]),
        (1, None),
        (2, [9, None, 9]),
        (3, []),
        (4, [1] * 7),
    ]
    queries = rows[::9] + rows[-7:]
    result = top_k(
        table(spark, queries), table(spark, rows), 5, shard_numbers, fan_in=3
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, brute_force_top_k(queries, rows, 5))


def test_heavily_duplicated_row_fills_top_k_without_skewing_shards(spark):
    rng = Random(2)
    rows = [(vec_id, rng.choices(range(-9, 10), k=3)) for vec_id in range(600)] + [
        (77, [20, 20, 20])
    ] * 300
    vectors, queries = table(spark, rows), rows[::40]
    assert_same_rows(
        top_k(table(spark, queries), vectors, 5, shard_numbers=200),
        brute_force_top_k(queries, rows, 5),
    )
    shards, _ = _partition_vectors(
        vectors.select("vec_id", "embedding"), 200, repeats=5
    )
    assert max(len(shard.rows) for shard in shards.collect()) < 100


@pytest.mark.parametrize("settings", [{"k": 0}, {"k": 5, "fan_in": 1}])
def test_rejects_invalid_k_and_fan_in(spark, settings):
    vectors = table(spark, [(1, [1])])
    with pytest.raises(ValueError, match="at least"):
        top_k(vectors, vectors, **settings)


@pytest.mark.parametrize(
    "levels", [[0], [1 - 2**63, 0, 2**63 - 1], list(range(-500, 500)), [-1.5, 0.0, 2.5]]
)
def test_top_k_in_tile_matches_full_sort(levels):
    rng = np.random.default_rng(3)
    for _ in range(150):
        width, num_ids, k = (
            rng.choice(options)
            for options in ([1, 63, 64, 65, 700], [1, 3, 1000], [1, 5, 80])
        )
        vec_ids, query_ids = np.sort(rng.integers(num_ids, size=width)), rng.integers(
            num_ids, size=4
        )
        scores = rng.choice(levels, (4, width))
        expected = [
            (row, column)
            for row, query_id in enumerate(query_ids)
            for column in sorted(
                np.flatnonzero(vec_ids != query_id),
                key=lambda column: -scores[row, column],
            )[:k]
        ]
        assert list(zip(*_top_k_in_tile(scores, query_ids, vec_ids, k))) == expected


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert_same_rows(
        top_k(table(spark, rows), table(spark, rows), 5),
        brute_force_top_k(rows, rows, 5),
    )
    overflow_df = table(spark, [(1, [2**62]), (2, [-(2**62)])])
    assert {row.score for row in top_k(overflow_df, overflow_df, 1).collect()} == {
        1 - 2**63
    }


def test_float_search_skips_non_finite_vectors(spark):
    rows = [
        (1, [0.5, 0.25]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 1.0]),
        (4, [-1.0, 0.5]),
        (5, [0.125, 3.0]),
    ]
    vectors = table(spark, rows, pa.float32())
    assert_same_rows(top_k(vectors, vectors, 5), brute_force_top_k(rows, rows, 5))


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert [
        top_k(*tables, 5).count()
        for tables in (
            (single_row_df, single_row_df),
            (empty_df, single_row_df),
            (single_row_df, empty_df),
        )
    ] == [0] * 3


def test_small_query_set_joins_many_shards_without_broadcast(spark):
    rng = Random(4)
    rows = [(vec_id, rng.choices(range(-9, 10), k=3)) for vec_id in range(300)]
    result = top_k(table(spark, rows[::50]), table(spark, rows), 5, shard_numbers=60)
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_top_k(rows[::50], rows, 5)
    )
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
