"""Queries that backfill the incremental loads from a directory of input tables into a scratch warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, unix_micros

from freehold.functions.dates import utc_day
from freehold.incremental import dollars, parking, properties, rosters, transactions
from freehold.operators.deliveries import build_delivery_filters
from freehold.schemas import (
    AGENT_SNAPSHOTS,
    LISTING_UPDATES,
    STG_CURRENCY,
    STG_LISTINGS,
    STG_TRANSACTIONS,
)
from freehold.sources.tables import StagingTables, read_table
from freehold.sources.warehouse import BatchId, Release, Warehouse


def _backfill(
    history: DataFrame,
    warehouse: Warehouse,
    load_fn: Callable[[DataFrame, Release], object],
) -> Warehouse:
    for batch_no, batch_filter in enumerate(
        build_delivery_filters(history, col("stg_id"))
    ):
        warehouse.apply_once(
            BatchId(f"delivery {batch_no}"),
            partial(load_fn, history.filter(batch_filter)),
        )
    return warehouse


def upsert_dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the property dimension and upsert listing updates into it (SCD Type 1), preserving surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    warehouse.apply_once(
        BatchId("seed"),
        partial(properties.seed_properties, read_table(spark, data_dir, STG_LISTINGS)),
    )
    _backfill(
        read_table(spark, data_dir, LISTING_UPDATES),
        warehouse,
        properties.upsert_properties,
    )
    return warehouse.read(properties.CURRENT_PROPERTIES)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each property's asking price and status."""
    versions = properties.build_listing_versions(
        *(
            read_table(spark, data_dir, table)
            for table in (STG_LISTINGS, LISTING_UPDATES)
        )
    )
    return Warehouse.scratch(spark).replace(properties.LISTING_HISTORY, versions)


def sync_dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the agent dimension with full roster snapshots, preserving keys and soft-deleting absent agents."""
    warehouse = Warehouse.scratch(spark)
    rosters.sync_rosters(read_table(spark, data_dir, AGENT_SNAPSHOTS), warehouse)
    return warehouse.read(rosters.SYNCED_AGENTS)


def agent_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive roster snapshots into a change feed of inserts, updates and deletes."""
    return rosters.diff_roster_snapshots(read_table(spark, data_dir, AGENT_SNAPSHOTS))


def merge_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each transaction, deduplicating redelivered and corrected records."""
    history = read_table(spark, data_dir, STG_TRANSACTIONS)
    return _backfill(history, Warehouse.scratch(spark), transactions.merge_deals).read(
        transactions.CURRENT_DEALS
    )


def monthly_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals incrementally, recomputing only the months affected by each batch."""
    history = read_table(spark, data_dir, STG_TRANSACTIONS)
    return _backfill(
        history, Warehouse.scratch(spark), transactions.restate_months
    ).read(transactions.MONTHLY_TOTALS)


def late_dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each deal became loadable, given that its listing and agent may arrive late."""
    history = StagingTables.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for batch_no, batch_filter in enumerate(
        build_delivery_filters(history.transactions, unix_date(utc_day("load_date")))
    ):
        batch = StagingTables(
            *(staged_df.filter(batch_filter) for _, staged_df in history.by_feed())
        )
        warehouse.apply_once(
            BatchId("deliveries", batch_no), partial(parking.load_or_park, batch)
        )
    return parking.build_replay_report(warehouse)


def restate_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deal's USD amount as booked on arrival and as restated after all late and revised rates."""
    deals, rates = (
        read_table(spark, data_dir, table) for table in (STG_TRANSACTIONS, STG_CURRENCY)
    )
    warehouse = Warehouse.scratch(spark)
    for batch_no, batch_filter in enumerate(
        build_delivery_filters(deals, unix_micros("load_date"))
    ):
        load_fn = partial(
            dollars.book_and_restate,
            deals.filter(batch_filter),
            rates.filter(batch_filter),
        )
        warehouse.apply_once(BatchId("deliveries", batch_no), load_fn)
    return dollars.build_restatement_report(warehouse.read(dollars.BOOKED_DEALS))
