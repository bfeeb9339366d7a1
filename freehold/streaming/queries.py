"""Queries that backfill a streaming job from a directory of input tables and return its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from freehold.schemas import (
    AUDIT_COLUMNS,
    LISTING_UPDATES,
    STG_CURRENCY,
    STG_LISTINGS,
    STG_TRANSACTIONS,
    Table,
)
from freehold.sources.tables import StagingTables, read_table
from freehold.sources.warehouse import Warehouse
from freehold.star.build import StarSchemaBuilder
from freehold.star.currency import forward_fill_rates, deduplicate_usd_rates
from freehold.streaming import listings, transactions
from freehold.streaming.backfill import backfill
from freehold.streaming.job import StreamJob


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    source_tables: Sequence[Table],
    order_col: Column | None = None,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    history_dfs = [read_table(spark, data_dir, table) for table in source_tables]
    input_dirs = [f"{warehouse.root}/_inbox/{table.name}" for table in source_tables]
    backfill(
        job_factory,
        history_dfs,
        input_dirs,
        col("stg_id") if order_col is None else order_col,
        warehouse,
    )
    return warehouse


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table loaded incrementally from the transaction stream, keyed by ``stg_id``."""
    job_factory = partial(
        transactions.load_facts,
        lookups=StarSchemaBuilder(StagingTables.from_folder(spark, data_dir)).lookups,
    )
    return (
        _run_backfill(spark, data_dir, job_factory, [STG_TRANSACTIONS])
        .read(transactions.STREAMED_FACTS)
        .drop(*AUDIT_COLUMNS)
    )


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions, dropping exact duplicates and keeping corrections."""
    return _run_backfill(
        spark, data_dir, transactions.drop_resends, [STG_TRANSACTIONS]
    ).read(transactions.DISTINCT_TRANSACTIONS)


def stream_usd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily USD sales totals per country."""
    rates_df = forward_fill_rates(
        deduplicate_usd_rates(read_table(spark, data_dir, STG_CURRENCY))
    )
    job_factory = partial(transactions.total_in_usd, rates_by_day=rates_df)
    return _run_backfill(spark, data_dir, job_factory, [STG_TRANSACTIONS]).read(
        transactions.DAILY_USD_SALES
    )


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales totals per currency, counting deals that arrived over 30 days late separately."""
    return _run_backfill(
        spark, data_dir, transactions.total_by_week, [STG_TRANSACTIONS]
    ).read(transactions.WEEKLY_SALES)


def stream_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current asking price and status of every property in the stream of listing updates."""
    return _run_backfill(spark, data_dir, listings.track_state, [LISTING_UPDATES]).read(
        listings.LISTING_STATE
    )


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each listing update that lowers a property's asking price."""
    return _run_backfill(
        spark, data_dir, listings.alert_price_cuts, [LISTING_UPDATES]
    ).read(listings.PRICE_CUTS)


def stream_listing_deal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings joined to deals for the same property, regardless of which arrives first."""
    warehouse = _run_backfill(
        spark,
        data_dir,
        listings.match_deals,
        [STG_LISTINGS, STG_TRANSACTIONS],
        unix_micros("load_date"),
    )
    return warehouse.read(listings.LISTING_DEAL_PAIRS)
