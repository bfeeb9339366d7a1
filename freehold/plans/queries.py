"""Batch jobs that run on a folder of input tables. Each loads a scratch warehouse and reports on it."""

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freehold import schemas
from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS, Feed
from freehold.operators.joins import find_hot_keys_per_lookup, lookup
from freehold.plans import increments, staging
from freehold.plans.drill_through import FactFilter, drill_through
from freehold.plans.refresh import MissingFeedError, refresh, run_recovery_drill
from freehold.sources.run_log import FAILED, SUCCESS, now
from freehold.sources.tables import StagingTables, read_table
from freehold.sources.warehouse import Warehouse
from freehold.star.build import StarSchemaBuilder
from freehold.star.marts import MONTHLY_TRENDS, SALES_BY_LOCATION


def _stage_landed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lines = read_table(spark, data_dir, schemas.LANDED_LINES)
    with Warehouse.scratch(spark).release() as release:
        return staging.stage_feed(lines, feed, release, now()).drop("load_date")


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed listing files into a string-typed staging table, numbered in arrival order."""
    return _stage_landed_feed(spark, data_dir, LISTINGS)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed transaction files into a string-typed staging table, numbered in arrival order."""
    return _stage_landed_feed(spark, data_dir, TRANSACTIONS)


def stage_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed agent files into a string-typed staging table, numbered in arrival order."""
    return _stage_landed_feed(spark, data_dir, AGENTS)


def stage_encoded_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode branch rosters with mixed encodings and line endings, and stage them as Unicode rows."""
    files = read_table(spark, data_dir, schemas.ROSTER_FILES)
    with Warehouse.scratch(spark).release() as release:
        return staging.stage_rosters(files, release, now()).drop("load_date")


def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed exchange-rate responses as one row per payload and currency."""
    payloads = read_table(spark, data_dir, schemas.RATE_PAYLOADS)
    with Warehouse.scratch(spark).release() as release:
        return staging.stage_rate_payloads(payloads, release, now()).drop(
            "fetched_at", "load_date"
        )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly staging job and count each file's staged and quarantined lines."""
    lines = read_table(spark, data_dir, schemas.LANDED_LINES)
    warehouse = Warehouse.scratch(spark)
    staging.load_feeds(lines, warehouse, now())
    return staging.build_file_report(lines, warehouse)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly staging job and return the quarantined lines for data providers to correct."""
    warehouse = Warehouse.scratch(spark)
    staging.load_feeds(
        read_table(spark, data_dir, schemas.LANDED_LINES), warehouse, now()
    )
    return staging.read_quarantine(warehouse).drop("load_date")


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its log: the start and end of each load, with actual timestamps and row counts."""
    warehouse = Warehouse.scratch(spark)
    refresh(
        read_table(spark, data_dir, schemas.LANDED_LINES),
        warehouse,
        now(),
        required_feeds=(),
    )
    return warehouse.read(schemas.LOAD_LOG)
