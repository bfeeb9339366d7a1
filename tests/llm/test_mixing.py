from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from freehold.llm.mixing import assign_cyclic_weights, mix_sources, add_running_total
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, random_text
from tests.rows import values

# Number of documents per source. Each document has 10 to 30 words.
DOCUMENT_COUNTS = {"hot": 900, "Zeta": 200, "é": 12, "": 150, "silent": 0, None: 60}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (doc_id, random_text(rng, rng.randint(10, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "silent"),
        (-2, " \n", "hot"),
        (None, "no id", "é"),
        (rows[0][0], "same id", "hot"),
    ]
    return [*rows, *edge_cases, rows[-1], rows[-1]]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = documents(spark, rows)
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if size_per_weight * remaining[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weight for source, weight in remaining.items()
        }
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return targets


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, rows):
    weights = assign_cyclic_weights(documents(spark, rows), (5, 2, 1))
    assert dict(weights.collect()) == {
        "": 5,
        "Zeta": 2,
        "hot": 1,
        "silent": 5,
        "é": 2,
        None: 1,
    }


def test_each_source_approximates_its_target_within_budget(rows, mix):
    sizes = Counter()
    sampled_sizes = Counter()
    usage = mix.usage().collect()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(
        sizes, {"": 5, "Zeta": 2, "hot": 1, "silent": 5, "é": 2, None: 1}
    )
    expected = [
        (doc_id, len((text or "").split()), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        sampled_sizes[row.source] += row.taken
        epochs = targets[row.source] / max(row.source_size, 1)
        assert row.taken in {int(epochs) * row.size, min(int(epochs) + 1, 3) * row.size}
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert sizes.total() - 30 < sampled_sizes.total() <= sizes.total()


def test_schedule_follows_weighted_fair_queuing(mix):
    targets = dict(values(mix.sized, "source", "target"))
    served = Counter()
    position = 0
    for entry in mix.schedule.orderBy("finish", "source").collect():
        served[entry.source] += entry.size * entry.rows
        position += entry.size * entry.rows
        assert (entry.finish, entry.position) == (
            pytest.approx(served[entry.source] / targets[entry.source]),
            position,
        )


def test_output_has_one_full_row_per_sampled_occurrence(mix):
    mixed_df = mix.documents()
    assert mixed_df.dtypes == mix.docs.dtypes
    expected = [
        (row.doc_id, "extra")
        for row in mix.usage().collect()
        for _ in range(row.taken // max(row.size, 1))
    ]
    assert_same_rows(mixed_df.select("doc_id", "position"), expected)
    assert dict(mix.documents("position").dtypes)["position"] == "bigint"


def test_mix_is_independent_of_partitioning(mix, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = mix.docs.repartition(7)
    assert_same_rows(
        mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).usage(), mix.usage()
    )


def test_excludes_unweighted_sources_and_over_budget_documents(spark):
    docs = documents(
        spark,
        [(1, "a b", "x"), (2, "c d", "unweighted"), (3, "word " * 50_000, "long")],
    )
    weights = spark.createDataFrame(
        [("x", 1), ("long", 1)], "source string, weight int"
    )
    assert values(
        mix_sources(docs, weights, budget_share=0.5).usage(), "taken", by="doc_id"
    ) == [6, 0, 0]


def test_running_total_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals = add_running_total(spark.range(1000), [desc("id")], col("id"), "total")
    assert values(totals, "total", by="id") == [
        sum(range(start, 1000)) for start in range(1000)
    ]
