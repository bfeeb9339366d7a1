"""Approximate aggregation and sampling queries over a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from freehold.estimates import sketches
from freehold.estimates.sampling import stratified_sample
from freehold.functions.parsing import as_id
from freehold.schemas import STG_TRANSACTIONS
from freehold.sources.tables import read_table
from freehold.sources.warehouse import Warehouse
from freehold.star.records import read_deals


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct properties and agents for every country and year roll-up from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_sketches(read_deals(spark, data_dir))
    return sketches.roll_up_sketches(
        Warehouse.scratch(spark).replace(sketches.MONTHLY_SKETCHES, monthly_sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 prices per currency, transaction type and year, with a bounded rank error."""
    return sketches.estimate_price_quantiles(read_deals(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter agents and properties: all with at least 0.2% of transactions, and none below 0.1%."""
    transactions = read_table(spark, data_dir, STG_TRANSACTIONS)
    return sketches.find_heavy_hitters(
        transactions, {name: as_id(name) for name in ("agent_id", "property_id")}
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of deals, stratified by country and transaction type."""
    strata = ["country_code", "transaction_type"]
    deals = read_deals(spark, data_dir).select("stg_id", *strata, "sale_price_local")
    return stratified_sample(deals, strata, "stg_id", one_in=20).withColumnRenamed(
        "stratum_rows", "stratum_deals"
    )
