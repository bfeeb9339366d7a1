"""Star schema tables and marts, built from a directory of staging tables.

Queries that load a table publish it to a scratch warehouse and return the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession

from freehold import schemas
from freehold.functions.parsing import as_id
from freehold.operators.execution import run_in_parallel
from freehold.operators.frames import conform_to_schema
from freehold.schemas import AUDIT_COLUMNS, STAR_TABLES, Table
from freehold.sources.run_log import now
from freehold.sources.tables import StagingTables, read_table
from freehold.sources.warehouse import Warehouse
from freehold.star import currency, marts
from freehold.star.build import StarSchemaBuilder
from freehold.star.legacy import compare_fact_counts
from freehold.star.records import read_deals, clean_complete_transactions
from freehold.star.slicers import build_slicer_cube


def _publish_tables(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    """Publish the tables in one release and return the first. Reject tables alone do not need dense surrogate keys."""
    builder = StarSchemaBuilder(
        StagingTables.from_folder(spark, data_dir),
        dense=STAR_TABLES if tables[0] in STAR_TABLES else (),
    )
    with Warehouse.scratch(spark).release() as release:
        return release.replace_all([(table, builder.rows(table)) for table in tables])[
            tables[0].name
        ]


def _read_currency_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    currency_names = read_table(spark, data_dir, schemas.CURRENCY_NAMES)
    return currency.build_currency_dimension(
        _read_usd_rates(spark, data_dir), currency_names
    )


def _read_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return currency.deduplicate_usd_rates(
        read_table(spark, data_dir, schemas.STG_CURRENCY)
    )


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension: each property's first listing, if valid, cleaned and assigned a surrogate key."""
    return _publish_tables(
        spark, data_dir, schemas.DIM_PROPERTY, schemas.REJECTED_LISTINGS
    ).drop(*AUDIT_COLUMNS)


def dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent dimension: distinct, valid agent rows with normalized flags, phone numbers and hire dates."""
    return _publish_tables(
        spark, data_dir, schemas.DIM_AGENT, schemas.REJECTED_AGENTS
    ).drop(*AUDIT_COLUMNS)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: every city and country in the listings, with the country name and region."""
    return _publish_tables(spark, data_dir, schemas.DIM_LOCATION).drop(*AUDIT_COLUMNS)


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension: one USD rate per currency and date, with currency names."""
    currency_dim = conform_to_schema(
        _read_currency_dimension(spark, data_dir), schemas.DIM_CURRENCY, now()
    )
    return (
        Warehouse.scratch(spark)
        .replace(schemas.DIM_CURRENCY, currency_dim)
        .drop(*AUDIT_COLUMNS)
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: valid transactions with dimension keys, days on market and price per square metre."""
    return _publish_tables(
        spark, data_dir, schemas.FACT_SALES, schemas.REJECTED_TRANSACTIONS
    ).drop(*AUDIT_COLUMNS)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings rejected from the property dimension, each with its first failed rule."""
    rejects = _publish_tables(spark, data_dir, schemas.REJECTED_LISTINGS)
    return rejects.select(
        "stg_id", "source_file", as_id("property_id").alias("property_id"), "reason"
    )


def agent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged agent rows rejected from the agent dimension, each with its first failed rule."""
    rejects = _publish_tables(spark, data_dir, schemas.REJECTED_AGENTS)
    return rejects.select(
        "stg_id", "source_file", as_id("agent_id").alias("agent_id"), "reason"
    )


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions rejected from the fact table, each with its first failed rule."""
    rejects = _publish_tables(spark, data_dir, schemas.REJECTED_TRANSACTIONS)
    return rejects.select(
        "stg_id",
        "source_file",
        as_id("transaction_id").alias("transaction_id"),
        "reason",
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the staged transactions. Unparseable values become null."""
    return clean_complete_transactions(
        read_table(spark, data_dir, schemas.STG_TRANSACTIONS)
    )


def mart_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal counts, prices, sizes and days on market per city and transaction type."""
    return marts.SALES_BY_LOCATION.from_staging(
        StagingTables.from_folder(spark, data_dir)
    )


def mart_sales_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes, prices, sizes, bedrooms and commission per property type and country."""
    return marts.SALES_BY_PROPERTY_TYPE.from_staging(
        StagingTables.from_folder(spark, data_dir)
    )


def mart_agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals, value, commission and days on market per agent, with separate sale and rental counts."""
    return marts.AGENT_PERFORMANCE.from_staging(
        StagingTables.from_folder(spark, data_dir)
    )


def mart_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly volumes, prices and commission per country and transaction type."""
    return marts.MONTHLY_TRENDS.from_staging(StagingTables.from_folder(spark, data_dir))


def mart_buyer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals per buyer nationality, payment method, country, property type and transaction type."""
    return marts.BUYER_ANALYSIS.from_staging(StagingTables.from_folder(spark, data_dir))


def mart_full_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per fact, with its property, location, agent and date attributes."""
    return marts.FULL_DASHBOARD.from_staging(StagingTables.from_folder(spark, data_dir))


def fact_sales_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its currency key and USD amounts at the rate effective on the transaction date."""
    facts, rates = run_in_parallel(
        spark,
        lambda: StarSchemaBuilder(
            StagingTables.from_folder(spark, data_dir), dense=[schemas.FACT_SALES]
        ).facts,
        lambda: _read_currency_dimension(spark, data_dir),
    )
    return currency.convert_facts_to_usd(
        facts, currency.forward_fill_rates(rates)
    ).select(
        "fact_id",
        "transaction_id",
        "date_key",
        "currency_code",
        "sale_price_local",
        *schemas.USD_COLUMNS
    )


def agent_performance_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and commission per agent in USD, so that they are comparable across countries."""
    rates = currency.forward_fill_rates(_read_usd_rates(spark, data_dir))
    return currency.agent_totals_usd(
        currency.convert_deals_to_usd(read_deals(spark, data_dir), rates)
    )


def dashboard_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD totals for every combination of the region, year and property type slicers."""
    builder = StarSchemaBuilder(
        StagingTables.from_folder(spark, data_dir), dense=(), carry=["property_type"]
    )
    facts = currency.convert_facts_to_usd(
        builder.facts, currency.forward_fill_rates(_read_usd_rates(spark, data_dir))
    )
    return build_slicer_cube(facts, builder.rows(schemas.DIM_LOCATION))


def legacy_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that the legacy pipeline duplicated or dropped, compared with the current fact table."""
    return compare_fact_counts(StagingTables.from_folder(spark, data_dir))
