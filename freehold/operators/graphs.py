"""Iterative graph algorithms built on joins and aggregations. Each iteration is written to the shared directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from freehold.operators.execution import get_shuffle_partitions, store
from freehold.operators.frames import union_all
from freehold.operators.joins import find_hot_keys, lookup, salted_lookup

_LINKS_PER_FAN = 20_000


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` (the lowest id connected to ``node``) and ``component_size`` to each node.

    ``nodes`` has one row per ``node``; ``links`` holds undirected edges with endpoints ``a`` and ``b``.
    Alternating large-star and small-star steps (Kiveris et al., 2014) reduce every component to a star
    centred on its lowest id. The edge count never grows, and a chain of n nodes converges in about
    log2(n) iterations.
    """
    edges = store(
        links.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))

    assignments = edges.select(col("high").alias("node"), col("low").alias("component"))
    component_sizes = assignments.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    labelled_nodes = nodes.join(assignments, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    hot_components = find_hot_keys(assignments, ["component"], "node")
    return lookup(
        labelled_nodes, component_sizes, ["component"], hot=hot_components
    ).fillna({"component_size": 1})


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's lowest neighbour, if it has a lower one."""
    with_lowest = salted_lookup(edges, _min_neighbours(edges, "low"), ["low"], "high")
    return with_lowest.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    with_lowest = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_lowest.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over weighted ``source``-``target`` links.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores start uniform and always sum
    to 1: the score of a dangling node (one with no outgoing links) is redistributed across all nodes.
    The links are partitioned once and cached, so each iteration shuffles only scores. The links of a
    high-degree node are split into salt buckets (``fan``), and its score is replicated to each bucket.
    """
    links = store(links)
    state = store(_aggregate_node_weights(links).withColumn("inflow", lit(0.0)))
    partitioned_links = _partition_links(links, state).persist()
    try:
        for _ in range(iterations):
            state = store(_propagate_scores(state, partitioned_links, damping))
    finally:
        partitioned_links.unpersist()
    return _with_score(state).drop("fans", "inflow")


def _aggregate_node_weights(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        posexplode(array("target", "source")).alias("is_source", "node"), "weight"
    )
    return endpoints.groupBy("node").agg(
        F.sum(col("weight") * (1 - col("is_source"))).alias("weight_in"),
        F.sum(col("weight") * col("is_source")).alias("weight_out"),
        ceil(F.sum("is_source") / _LINKS_PER_FAN).alias("fans"),
    )


def _partition_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Salt the links, then partition and sort them by the join keys used in every iteration."""
    spark = links.sparkSession
    # Adaptive execution does not coalesce cached partitions, so limit the partition count for small graphs.
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, links.count() // _LINKS_PER_FAN),
    )
    return (
        salted_lookup(
            links,
            nodes.select(col("node").alias("source"), "fans"),
            ["source"],
            "target",
        )
        .select(
            "source", pmod(xxhash64("target"), "fans").alias("fan"), "target", "weight"
        )
        .repartition(num_partitions, "source", "fan")
        .sortWithinPartitions("source", "fan")
    )


def _propagate_scores(
    state: DataFrame, partitioned_links: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration and return the nodes with ``inflow``, the score received over incoming links."""
    source_nodes = _with_score(state).filter(col("fans") > 0)
    shares = source_nodes.select(
        col("node").alias("source"),
        explode(sequence(lit(0), col("fans") - 1)).alias("fan"),
        (damping * col("score") / col("weight_out")).alias("share"),
    )
    contributions = partitioned_links.join(shares, ["source", "fan"]).select(
        col("target").alias("node"), (col("share") * col("weight")).alias("inflow")
    )
    agg_exprs = (F.sum(name).alias(name) for name in state.columns if name != "node")
    return (
        union_all([state.withColumn("inflow", lit(0.0)), contributions])
        .groupBy("node")
        .agg(*agg_exprs)
    )


def _with_score(state: DataFrame) -> DataFrame:
    """Add ``score``: the node's inflow plus an equal share of the score lost to damping and dangling nodes."""
    base_score = state.select(try_divide(1 - F.sum("inflow"), count("*"))).scalar()
    return state.withColumn("score", col("inflow") + base_score)
