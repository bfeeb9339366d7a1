"""Data quality checks and audits that run on a folder of staging tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freehold.feeds import FEEDS, Feed
from freehold.operators.frames import union_all
from freehold.operators.validation import accepted
from freehold.quality import audits, checks, deliveries, integrity, profiles
from freehold.quality.runs import summarize_runs
from freehold.schemas import (
    CURRENCY_NAMES,
    LANDED_LINES,
    LOAD_LOG,
    STG_CURRENCY,
    STG_LISTINGS,
    STG_TRANSACTIONS,
)
from freehold.sources.tables import StagingTables, read_table
from freehold.star.build import StarSchemaBuilder
from freehold.star.currency import (
    forward_fill_rates,
    convert_deals_to_usd,
    deduplicate_usd_rates,
)
from freehold.star.records import read_deals


def _check_staging_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(
        check(staged, feed)
        for feed, staged in StagingTables.from_folder(spark, data_dir).by_feed()
    )


def _create_star_builder(spark: SparkSession, data_dir: str) -> StarSchemaBuilder:
    return StarSchemaBuilder(StagingTables.from_folder(spark, data_dir), dense=())


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file's header has the declared fields in the declared order."""
    lines = read_table(spark, data_dir, LANDED_LINES)
    return union_all(deliveries.validate_headers(lines, feed) for feed in FEEDS)


def check_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check natural key uniqueness and required columns in the three staging tables."""
    return _check_staging_tables(spark, data_dir, checks.key_and_null_counts)


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged value that exceeds its declared column width."""
    return _check_staging_tables(spark, data_dir, checks.over_wide_values)


def check_strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged value that would fail a strict cast to its warehouse type."""
    return _check_staging_tables(spark, data_dir, checks.malformed_values)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's six foreign keys on all staged transactions before a load."""
    return integrity.count_foreign_key_matches(
        StagingTables.from_folder(spark, data_dir),
        read_table(spark, data_dir, CURRENCY_NAMES),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return property and agent ids that transactions reference but no feed contains, for data providers to supply."""
    return integrity.find_orphan_ids(StagingTables.from_folder(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw staging column: nulls, blanks, padding, cardinality, max length and most frequent value."""
    return _check_staging_tables(spark, data_dir, profiles.column_profile)


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by deduplicating each property to its first listing."""
    return profiles.profile_duplicate_listings(
        read_table(spark, data_dir, STG_LISTINGS)
    )


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each transaction file with the fact table by row count and amount."""
    return audits.compute_control_totals(
        _create_star_builder(spark, data_dir).transactions
    )


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score nightly listing and transaction loads against recent history to detect missing files and broken feeds."""
    builder = _create_star_builder(spark, data_dir)
    validated_by_table = {
        STG_LISTINGS.name: builder.listings,
        STG_TRANSACTIONS.name: builder.transactions,
    }
    return deliveries.score_load_anomalies(
        union_all(
            df.select(lit(name).alias("table_name"), "load_date", "reason")
            for name, df in validated_by_table.items()
        )
    )


def repeat_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much re-sent and corrected transactions inflate each month's fact count and value."""
    return audits.overcount_by_month(
        accepted(_create_star_builder(spark, data_dir).transactions)
    )


def rate_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals with a stale or missing exchange rate, and sum the USD value converted at stale rates."""
    rates = forward_fill_rates(
        deduplicate_usd_rates(read_table(spark, data_dir, STG_CURRENCY))
    )
    return audits.summarize_stale_conversions(
        convert_deals_to_usd(read_deals(spark, data_dir), rates)
    )


def commission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose stated commission does not match their price and percentage."""
    return audits.find_commission_mismatches(read_deals(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving deals to determine the lookback window each load must restate."""
    return audits.lateness_by_month(read_deals(spark, data_dir))


def load_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, duration and attempt number of every logged run, including unfinished ones."""
    return summarize_runs(read_table(spark, data_dir, LOAD_LOG))
