"""Compare the generic operators with brute-force implementations, on both their small-group and hot-key plans."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)
from freehold.operators.dedup import (
    first_per_key,
    last_per_key,
    flag_first_per_key,
    top_n_per_key,
)
from freehold.operators.deliveries import build_delivery_filters
from freehold.operators.execution import (
    CHECKPOINT_SETTING,
    SMALL_TASK_SETTING,
    run_in_parallel,
    new_scratch_path,
    get_shared_dir,
)
from freehold.operators.frames import conform_to_schema
from freehold.operators.graphs import connected_components, page_rank
from freehold.operators.joins import find_hot_keys, lookup, salted_join
from freehold.operators.numbering import number_accepted_rows, number_rows, range_bounds
from freehold.operators.ordered import asof_join, ordered_groups
from freehold.operators.quantiles import exact_quantiles
from freehold.operators.series import fill_missing_months
from freehold.operators.validation import first_failed_rule
from freehold.schemas import Table
from tests.compare import assert_same_rows
from tests.rows import RUN_TIME, values


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param


def generate_skewed_rows(num_rows: int = 600, seed: int = 1) -> list[tuple]:
    """Generate (key, position, value) rows in which one hot key holds about half of the rows.

    The data includes null keys and long runs of null values.
    """
    rng = Random(seed)
    keys = ["hot"] * 30 + [None] * 5 + [f"key {i}" for i in range(25)]
    return [
        (
            rng.choice(keys),
            position,
            None if 200 < position < 400 or position % 7 == 0 else rng.randint(-9, 9),
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]


def create_skewed_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "key string, position bigint, value bigint")


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return list(groups.values())


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_first_and_last_per_key_preserve_nulls_in_selected_row(spark):
    rows = generate_skewed_rows()
    df = create_skewed_df(spark, rows)
    assert_same_rows(
        first_per_key(df, ["key"], ["position"]),
        [group[0] for group in group_by_key(rows)],
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["position", "key"], rows=F.count("*")),
        [(*group[-1], len(group)) for group in group_by_key(rows)],
    )


def test_flag_first_per_key_keeps_all_rows(spark):
    rows = generate_skewed_rows()
    expected = [
        (*row, row == group[0]) for group in group_by_key(rows) for row in group
    ]
    assert_same_rows(
        flag_first_per_key(create_skewed_df(spark, rows), ["key"], "position").select(
            "key", "position", "value", "is_first"
        ),
        expected,
    )


def test_top_n_per_key_applies_limit_before_shuffle(spark, capsys):
    rows = generate_skewed_rows()
    top_df = top_n_per_key(create_skewed_df(spark, rows), ["key"], ["position"], 3)
    assert_same_rows(
        top_df,
        [
            (*row, rank)
            for group in group_by_key(rows)
            for rank, row in enumerate(group[:3], start=1)
        ],
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(top_df, capsys))
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_key(create_skewed_df(spark, rows), ["key"], ["position"], 10**6)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, configure, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", partitions)
    ids = Random(1).sample(range(-(2**61), 2**61), 500)
    df = spark.createDataFrame([(key,) for key in ids], "id bigint").repartition(5)
    assert values(number_rows(df, ["id"], "key", start=10), "key", "id") == list(
        enumerate(sorted(ids), start=10)
    )


def test_rejected_rows_are_kept_but_not_numbered(spark, configure):
    def add_reject_reason(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "reason", when((col("id") % 3 == 0) | (col("id") > 150), "odd one out")
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    accepted_ids = [key for key in range(151) if key % 3]
    expected = [
        accepted_ids.index(key) + 1 if key in accepted_ids else None
        for key in range(300)
    ]
    assert (
        values(
            number_accepted_rows(spark.range(300), add_reject_reason, ["id"], "key"),
            "key",
            by="id",
        )
        == expected
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_lookup_distributes_hot_key_without_aqe(
    spark, as_if_large, configure, hot_key
):
    configure("spark.sql.adaptive.enabled", False)
    configure(SMALL_TASK_SETTING, 2000)
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, col("id")).otherwise(hot_key)
    )
    hot_keys = find_hot_keys(df, ["key"], "id")
    assert len(hot_keys.hashes) == 1

    lookup_df = spark.range(20_000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("found")
    )
    joined_df = lookup(df, lookup_df, ["key"], hot=hot_keys)
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", "left").select("id", "key", "found")
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 30_000 / 4
    )


def test_numbering_with_explicit_range_bounds_produces_balanced_partitions(
    spark, configure
):
    configure(SMALL_TASK_SETTING, 150)
    df = spark.range(1000).select((col("id") * col("id") - 500).alias("position"))
    bounds = range_bounds(df, "position")
    numbered_df = number_accepted_rows(
        df,
        lambda partitioned_df: partitioned_df.selectExpr("*", "NULL reason"),
        ["position"],
        "n",
        5,
        bounds,
    )
    assert values(numbered_df, "n", by="position") == list(range(5, 1005))
    partition_sizes = values(numbered_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 7 and max(partition_sizes) < 300


def test_salted_join_distributes_hot_keys_from_either_side(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure(SMALL_TASK_SETTING, 2000)
    left_df, right_df = (
        spark.range(20_000).select(
            col("id").alias(id_col), expr(f"if(id % 2 = 0, id, {hot_key})").alias("key")
        )
        for id_col, hot_key in (("deal", 2), ("listing", 4))
    )
    joined_df = salted_join(left_df, right_df, ["key"], "deal", "listing")
    assert_same_rows(
        joined_df, left_df.join(right_df, "key").select(*joined_df.columns)
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id(), "key").count(), "count"))
        < 10_000 / 3
    )


def test_lookup_allows_aqe_skew_join_optimization(
    spark, as_if_large, configure, capsys
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    lookup_df = (
        spark.range(30_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("found"))
    )
    joined_df = lookup(df, lookup_df, ["key"])
    assert "skew=true" in get_final_plan(joined_df, capsys)
    assert joined_df.filter(col("key") == col("found")).count() == 30_000


def test_ordered_groups_chains_window_operations(spark, any_size):
    rows = generate_skewed_rows()
    groups = ordered_groups(create_skewed_df(spark, rows), ["key"], ["position"])
    assert (groups.cut_groups is not None) == (any_size == "large")
    result_df = (
        groups.running_sum("total", col("value"))
        .previous("earlier", col("value"))
        .filter(isnotnull("value"))
        .following("next", col("position"))
        .rows
    )
    expected = []
    for group in group_by_key(rows):
        non_null_rows = [row for row in group if row[2] is not None]
        for i, row in enumerate(non_null_rows):
            previous_value = non_null_rows[i - 1][2] if i else None
            next_position = (
                non_null_rows[i + 1][1] if row != non_null_rows[-1] else None
            )
            expected.append(
                (
                    *row,
                    sum(value for _, _, value in non_null_rows[: i + 1]),
                    previous_value,
                    next_position,
                )
            )
    assert_same_rows(result_df, expected)


def test_ordered_groups_distributes_hot_key_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).withColumn("key", lit("only"))
    numbered_df = ordered_groups(df, ["key"], ["id"]).running_sum("number", lit(1)).rows
    per_partition_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("number") == col("id") + 1).alias("right")
    )
    correct_counts = values(per_partition_df, "right")
    assert sum(correct_counts) == 20_000 and max(correct_counts) < 20_000 / 3


def test_asof_join(spark, any_size):
    probes = [
        (key, position // 20, position)
        for key, position, _ in generate_skewed_rows(seed=2)
    ]
    versions = [
        (key, position // 20, position)
        for key, position, _ in generate_skewed_rows(seed=3)
        if position > 90
    ]
    result_df = asof_join(
        spark.createDataFrame(probes, "key string, day bigint, probe bigint"),
        spark.createDataFrame(versions, "key string, day bigint, version bigint"),
        ["key"],
        "day",
        ties=["version"],
    )
    expected = []
    for key, day, probe in probes:
        matching_versions = [
            version
            for version_key, valid_from, version in versions
            if version_key == key and valid_from <= day
        ]
        expected.append(
            (probe, max(matching_versions, default=None), len(matching_versions))
        )
    assert_same_rows(result_df.select("probe", "latest.version", "versions"), expected)


def test_exact_quantiles(spark, any_size):
    rng = Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(400)],
        "ties": [float(rng.randint(-1, 1)) for _ in range(100)],
        "pair": [1.0, 1000.0],
        None: [4.0],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ] + [("nulls", None)]
    probabilities = {"low": 0.0, "p10": 0.1, "median": 0.5, "high": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    )
    expected = [
        (
            key,
            len(samples),
            *map(float, np.quantile(samples, list(probabilities.values()))),
        )
        for key, samples in groups.items()
    ]
    assert_same_rows(result_df, expected)
    assert result_df.filter(col("key") == "narrow").first()["high"] == max(
        groups["narrow"]
    )


def test_connected_components_handles_long_chains_and_hubs(spark, any_size):
    rng = Random(1)
    nodes = rng.sample(range(-500, 10**6), 600)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    random_graph_nodes = nodes[400:580]
    edges = [
        *pairwise(chain_nodes),
        *((max(star_nodes), node) for node in star_nodes),
        *(tuple(rng.choices(random_graph_nodes, k=2)) for _ in range(120)),
    ]
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    assert_same_rows(
        result_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def test_connected_components_converges_on_very_long_chain(spark):
    edges_df = spark.range(50_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    components_df = connected_components(spark.range(50_001).toDF("node"), edges_df)
    assert values(
        components_df.drop("node").distinct(), "component", "component_size"
    ) == [(0, 50_001)]


@pytest.mark.parametrize("iterations", [0, 3, 20])
def test_page_rank_matches_power_iteration(spark, monkeypatch, iterations):
    monkeypatch.setattr("freehold.operators.graphs._LINKS_PER_FAN", 8)
    rng = Random(1)
    weights = Counter(
        (rng.choice([0] * 10 + list(range(20))), rng.randrange(5, 30))
        for _ in range(300)
    )
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], dtype=float
    )
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix

    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source bigint, target bigint, weight bigint",
    )
    expected = zip(
        nodes,
        map(int, adjacency.sum(axis=0)),
        map(int, out_weights[:, 0]),
        map(float, scores),
        strict=True,
    )
    assert_same_rows(page_rank(edges_df, iterations), expected)


def test_fill_missing_months(spark):
    monthly_df = spark.createDataFrame(
        [(None, date(2024, 11, 1), 3), (None, date(2025, 1, 1), 5)],
        "key string, month_start date, n int",
    )
    assert values(fill_missing_months(monthly_df, ["key"]), "n", by="month_start") == [
        3,
        0,
        5,
    ]
    assert values(
        fill_missing_months(monthly_df, ["key"], lit(date(2025, 3, 1))),
        "n",
        by="month_start",
    ) == [3, 0, 5, 0, 0]


@pytest.mark.parametrize("count", [1, 4])
def test_delivery_filters_cover_every_position_once_and_in_order(spark, count):
    filters = build_delivery_filters(spark.range(100), col("id"), count)
    batches = [
        values(spark.range(-50, 200).filter(condition), "id") for condition in filters
    ]
    assert len(batches) == count and sum(batches, []) == list(range(-50, 200))


def test_first_failed_rule_treats_null_as_failure(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, None), (3, -1), (4, 50)], "id int, value int"
    )
    reason = first_failed_rule(
        {"not_positive": col("value") > 0, "too_large": col("value") < 10}
    )
    assert values(df.withColumn("reason", reason), "reason", by="id") == [
        None,
        "not_positive",
        "not_positive",
        "too_large",
    ]


def test_conform_to_schema_applies_mappings_casts_and_defaults(spark):
    table = Table(
        "t",
        {
            "id": "bigint",
            "active": "boolean",
            "note": "string",
            "load_date": "timestamp",
        },
        defaults={"active": True},
    )
    df = spark.createDataFrame(
        [("7", None, "extra")], "code string, active boolean, other string"
    )
    assert values(
        conform_to_schema(df, table, RUN_TIME, {"id": "code"}), *table.columns
    ) == [(7, None, None, RUN_TIME)]
    assert values(conform_to_schema(df, table, keep_nulls=False), "active") == [True]
    assert values(conform_to_schema(df.drop("active"), table), "active") == [True]


def test_scratch_path_is_under_configured_shared_dir(spark, configure, tmp_path):
    get_shared_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, str(tmp_path))
    assert Path(new_scratch_path(spark, "work")).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    completed_results = []
    assert run_in_parallel(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(4).count()),
        )
    assert completed_results == [4]
