"""Queries that run individual steps of the load over a directory of staging tables."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from freehold.feeds import AGENTS, FEEDS, LISTINGS
from freehold.functions import cleaning, dates, measures, parsing
from freehold.operators.frames import union_all
from freehold.operators.validation import accepted
from freehold.plans.staging import number_feed_lines
from freehold.quality.checks import cast_valid_rows
from freehold.schemas import (
    DIM_AGENT,
    DIM_LOCATION,
    DIM_PROPERTY,
    FACT_SALES,
    LANDED_LINES,
    ROSTER_FILES,
    STG_AGENTS,
    STG_CURRENCY,
    STG_LISTINGS,
    STG_TRANSACTIONS,
    Table,
)
from freehold.sources.tables import StagingTables, read_table
from freehold.star.build import StarSchemaBuilder
from freehold.star.currency import (
    forward_fill_rates,
    convert_deals_to_usd,
    deduplicate_usd_rates,
)
from freehold.star.dimensions import build_date_dimension
from freehold.star.fact import build_fact_rows
from freehold.star.records import (
    CURRENCY_CODE_WIDTH,
    filter_complete_transactions,
    read_deals,
    read_homes,
    typed_transactions,
)
from freehold.trace import steps


def _trace_text_rule(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    col_name: str,
    rule: Callable[[str], Column],
) -> DataFrame:
    return steps.trace_rule(
        read_table(spark, data_dir, table), [col_name], result=rule(col_name)
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_transactions(read_table(spark, data_dir, STG_TRANSACTIONS))


def _trace_date_rule(
    spark: SparkSession, data_dir: str, **output_exprs: Column
) -> DataFrame:
    return steps.trace_rule(
        _read_transactions(spark, data_dir), ["transaction_date"], **output_exprs
    )


def _create_star_builder(
    spark: SparkSession, data_dir: str, *dense_key_tables: Table
) -> StarSchemaBuilder:
    return StarSchemaBuilder(
        StagingTables.from_folder(spark, data_dir), dense=dense_key_tables
    )


def clean_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned value for each raw property type."""
    return _trace_text_rule(
        spark, data_dir, STG_LISTINGS, "property_type", cleaning.clean_property_type
    )


def clean_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned value for each raw listing status."""
    return _trace_text_rule(
        spark, data_dir, STG_LISTINGS, "status", cleaning.clean_status
    )


def clean_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned value for each raw payment method."""
    return _trace_text_rule(
        spark,
        data_dir,
        STG_TRANSACTIONS,
        "payment_method",
        cleaning.clean_payment_method,
    )


def clean_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flag for each raw value of the agents' ``active`` column."""
    return _trace_text_rule(spark, data_dir, STG_AGENTS, "active", cleaning.clean_flag)


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned value for each raw phone number."""
    return _trace_text_rule(spark, data_dir, STG_AGENTS, "phone", cleaning.clean_phone)


def clip_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw currency code truncated to fit a three-character column."""
    return _trace_text_rule(
        spark,
        data_dir,
        STG_TRANSACTIONS,
        "currency_code",
        lambda code: cleaning.truncate_code(code, CURRENCY_CODE_WIDTH),
    )


def map_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country code to its country name."""
    return _trace_text_rule(
        spark,
        data_dir,
        STG_LISTINGS,
        "country_code",
        lambda code: cleaning.country_name(trim(code)),
    )


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country code to its sales region."""
    return _trace_text_rule(
        spark,
        data_dir,
        STG_LISTINGS,
        "country_code",
        lambda code: cleaning.region(trim(code)),
    )


def date_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing date using the property dimension's rule."""
    return _trace_text_rule(
        spark, data_dir, STG_LISTINGS, "listing_date", cleaning.clean_dimension_date
    )


def date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw transaction date using the fact table's lenient rule."""
    return _trace_text_rule(
        spark, data_dir, STG_TRANSACTIONS, "transaction_date", parsing.as_date
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw price to a number using the fact table's lenient rule."""
    return _trace_text_rule(
        spark, data_dir, STG_TRANSACTIONS, "sale_price_local", parsing.as_number
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings that pass strict casting, with their warehouse types."""
    return cast_valid_rows(read_table(spark, data_dir, STG_LISTINGS), LISTINGS)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yyyymmdd key for each transaction date, including dates outside the calendar range."""
    return _trace_date_rule(
        spark, data_dir, date_key=dates.date_key("transaction_date")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, month, quarter and year numbers for each transaction date."""
    return _trace_date_rule(spark, data_dir, **dates.calendar_parts("transaction_date"))


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, month and quarter names for each transaction date."""
    return _trace_date_rule(spark, data_dir, **dates.calendar_names("transaction_date"))


def calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sunday-based week number and week start for each transaction date."""
    date_col = "transaction_date"
    return _trace_date_rule(
        spark,
        data_dir,
        week_of_year=dates.week_of_year(date_col),
        week_start=dates.week_start(date_col),
    )


def weekend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend flags for each transaction date."""
    return _trace_date_rule(spark, data_dir, **dates.weekend_flags("transaction_date"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of staged transactions per day."""
    return steps.count_transactions_by_day(
        build_date_dimension(spark), read_table(spark, data_dir, STG_TRANSACTIONS)
    )


def roster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each branch roster file with its staged and ragged line counts or its decoding error."""
    return steps.summarize_roster_files(read_table(spark, data_dir, ROSTER_FILES))


def number_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and line number for every ``stg_id`` assigned during staging."""
    lines_df = read_table(spark, data_dir, LANDED_LINES)
    return union_all(
        accepted(number_feed_lines(lines_df, feed)).select(
            lit(feed.name).alias("feed"), "stg_id", "source_file", "line_no"
        )
        for feed in FEEDS
    )


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions that have a transaction ID, property ID and date."""
    return filter_complete_transactions(read_table(spark, data_dir, STG_TRANSACTIONS))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct roster row with its occurrence count."""
    return steps.trace_rule(read_table(spark, data_dir, STG_AGENTS), AGENTS.fields)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by property, keeping the first to arrive even if it is invalid."""
    return read_homes(spark, data_dir)


def split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by source file and outcome (accepted, or the rejection reason)."""
    return steps.count_outcomes_by_file(_create_star_builder(spark, data_dir).listings)


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by source file and outcome (accepted, or the rejection reason)."""
    return steps.count_outcomes_by_file(
        _create_star_builder(spark, data_dir).transactions
    )


def join_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions for listed properties, with the city, size and date of each property's first listing."""
    return steps.join_transactions_to_listings(
        StagingTables.from_folder(spark, data_dir)
    )


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by days on market, including negative values."""
    days_expr = measures.days_on_market("listing_date", "transaction_date")
    return steps.trace_rule(
        join_listings(spark, data_dir).withColumn("days_on_market", days_expr),
        ["days_on_market"],
    )


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per square metre, to two decimals, for each combination of price and size."""
    input_cols = ["sale_price_local", "size_sqm"]
    return steps.trace_rule(
        join_listings(spark, data_dir),
        input_cols,
        result=measures.price_per_area(*input_cols),
    )


def lookup_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the property key for each property ID in the transactions."""
    properties_df = accepted(
        _create_star_builder(spark, data_dir, DIM_PROPERTY).listings
    )
    return steps.trace_lookup(
        _read_transactions(spark, data_dir),
        properties_df,
        ["property_id"],
        "property_key",
    )


def lookup_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the agent key for each agent ID in the transactions, using the lowest key if several match."""
    agents_df = _create_star_builder(spark, data_dir, DIM_AGENT).lookups.agents
    return steps.trace_lookup(
        _read_transactions(spark, data_dir), agents_df, ["agent_id"], "agent_key"
    )


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date key for each transaction date in the date dimension."""
    dim_date_df = build_date_dimension(spark).withColumnRenamed(
        "full_date", "transaction_date"
    )
    return steps.trace_lookup(
        _read_transactions(spark, data_dir),
        dim_date_df,
        ["transaction_date"],
        "date_key",
    )


def lookup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the location key for each combination of listing city and transaction country."""
    locations_df = _create_star_builder(spark, data_dir, DIM_LOCATION).locations
    return steps.trace_lookup(
        join_listings(spark, data_dir),
        locations_df,
        ["city", "country_code"],
        "location_key",
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed dimension lookup for each staged transaction, not just the first."""
    builder = _create_star_builder(spark, data_dir)
    return steps.find_failed_lookups(builder.transactions, builder.calendar)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted transaction's derived date keys and measures alongside their input columns."""
    input_cols = ["transaction_date", "listed_on", "sale_price_local", "size_sqm"]
    derived_cols = [
        "date_key",
        "listing_date_key",
        "days_on_market",
        "price_per_sqm_local",
    ]
    return build_fact_rows(_create_star_builder(spark, data_dir).transactions).select(
        "stg_id", *input_cols, *derived_cols
    )


def sink_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension values filled from defaults rather than source data, for a load run on 2026-01-01 UTC."""
    builder = StarSchemaBuilder(
        StagingTables.from_folder(spark, data_dir),
        datetime(2026, 1, 1, tzinfo=UTC),
        dense=(),
    )
    listing_defaults_df = steps.find_defaulted_values(
        builder.staging.listings,
        builder.rows(DIM_PROPERTY),
        DIM_PROPERTY,
        ["listing_date"],
    )
    agent_defaults_df = steps.find_defaulted_values(
        builder.staging.agents,
        builder.rows(DIM_AGENT),
        DIM_AGENT,
        ["phone", "hire_date"],
    )
    return union_all([listing_defaults_df, agent_defaults_df])


def convert_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's USD price with the exchange rate applied and that rate's effective date."""
    rates_df = forward_fill_rates(
        deduplicate_usd_rates(read_table(spark, data_dir, STG_CURRENCY))
    )
    return convert_deals_to_usd(read_deals(spark, data_dir), rates_df).select(
        "stg_id",
        "transaction_date",
        "currency_code",
        "effective_date",
        "rate_to_usd",
        "sale_price_usd",
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``stg_id`` and source file for every ``fact_id``."""
    return accepted(
        _create_star_builder(spark, data_dir, FACT_SALES).transactions
    ).select("fact_id", "stg_id", "source_file")
