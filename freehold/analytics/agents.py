"""Agent and agency analytics: rankings, commission statements, market shares and the referral network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    trim,
    unix_date,
)

from freehold.functions.dates import year_number
from freehold.operators.dedup import top_n_per_key
from freehold.operators.execution import materialize
from freehold.operators.graphs import page_rank
from freehold.operators.joins import find_hot_keys, lookup
from freehold.operators.ordered import ordered_groups
from freehold.star.records import join_homes

_MARKET_KEYS = ["country_code", "year_number"]


def _deals_with_agent(deals: DataFrame) -> DataFrame:
    return deals.filter(isnotnull("agent_id")).withColumn(
        "year_number", year_number("transaction_date")
    )


def rank_top_agents(deals: DataFrame, agents: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top agents per country and year by deals, then distinct properties. ``agents`` must be unique by id."""
    agent_stats = materialize(
        _deals_with_agent(deals)
        .groupBy(*_MARKET_KEYS, "agent_id")
        .agg(
            count("*").alias("deals"), count_distinct("property_id").alias("properties")
        )
    )
    market_deals = agent_stats.groupBy(*_MARKET_KEYS).agg(
        F.sum("deals").alias("market_deals")
    )
    ranked = top_n_per_key(
        agent_stats,
        _MARKET_KEYS,
        [desc("deals"), desc("properties"), "agent_id"],
        top_n,
        "agent_rank",
    )
    return lookup(
        lookup(ranked, market_deals, _MARKET_KEYS), agents, ["agent_id"]
    ).select(
        *_MARKET_KEYS,
        "agent_rank",
        "agent_id",
        "agent_name",
        "deals",
        "properties",
        (col("deals") / col("market_deals")).alias("deal_share"),
    )


def compute_commission_statements(deals: DataFrame) -> DataFrame:
    """Return each deal with its account's year-to-date commission and rolling 90-day deal count.

    An account is an (agent, currency) pair. Commission is computed as price times percentage, not the reported amount.
    """
    account_keys = ["agent_id", "currency_code"]
    commission = col("sale_price_local") * col("commission_pct") / 100
    commissions = materialize(
        _deals_with_agent(deals).select(
            "stg_id",
            *account_keys,
            "year_number",
            "transaction_date",
            commission.alias("commission"),
        )
    )
    # Pre-aggregate by day so that each window partition has at most one row per calendar day.
    rolling_window = (
        Window.partitionBy(*account_keys)
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-89, 0)
    )
    rolling_counts = (
        commissions.groupBy(*account_keys, "transaction_date")
        .count()
        .select(
            *account_keys,
            "transaction_date",
            F.sum("count").over(rolling_window).alias("deals_90_days"),
        )
    )
    statements = (
        ordered_groups(
            commissions, [*account_keys, "year_number"], ["transaction_date", "stg_id"]
        )
        .running_sum("year_to_date", col("commission"))
        .rows
    )
    hot_keys = find_hot_keys(commissions, [*account_keys, "transaction_date"], "stg_id")
    return lookup(statements, rolling_counts, hot_keys.keys, hot=hot_keys).drop(
        "year_number"
    )


def compute_agency_shares(deals: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute each agency's share and rank per country and year, and the market's Herfindahl-Hirschman index.

    Ranks and totals are computed from a histogram of agencies by deal count. For a market with n deals,
    the histogram has fewer than sqrt(2n) rows regardless of the number of agencies.
    """
    agencies = agents.select("agent_id", trim("agency").alias("agency")).filter(
        col("agency") != ""
    )
    agent_counts = _deals_with_agent(deals).groupBy(*_MARKET_KEYS, "agent_id").count()
    agency_stats = materialize(
        lookup(agent_counts, agencies, ["agent_id"], "inner")
        .groupBy(*_MARKET_KEYS, "agency")
        .agg(F.sum("count").alias("deals"), count("*").alias("agents"))
    )
    market_window = Window.partitionBy(*_MARKET_KEYS)
    higher_ranked_count = F.sum("count").over(
        market_window.orderBy(desc("deals"))
    ) - col("count")
    rankings = (
        agency_stats.groupBy(*_MARKET_KEYS, "deals")
        .count()
        .withColumn(
            "deal_share",
            col("deals") / F.sum(col("deals") * col("count")).over(market_window),
        )
        .withColumn("agency_rank", (higher_ranked_count + 1).cast("int"))
        .withColumn(
            "concentration",
            F.sum(col("deal_share") ** 2 * col("count")).over(market_window),
        )
        .drop("count")
    )
    return lookup(agency_stats, rankings, [*_MARKET_KEYS, "deals"])


def compute_referral_scores(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Score agents with PageRank, treating each deal as an edge from the listing agent to the closing agent."""
    listing_agents = homes.select("property_id", col("agent_id").alias("source"))
    referrals = (
        join_homes(deals.withColumnRenamed("agent_id", "target"), listing_agents)
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(referrals).toDF(
        "agent_id", "referrals_in", "referrals_out", "score"
    )
