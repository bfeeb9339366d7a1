"""Parse staged rows into typed records. The star schema and the analyses share these definitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, isnotnull, trim

from freehold.functions.cleaning import (
    clean_payment_method,
    clean_property_type,
    clean_status,
    truncate_code,
)
from freehold.functions.dates import CALENDAR, Calendar, date_key
from freehold.functions.parsing import (
    as_date,
    as_id,
    as_integer,
    as_number,
    as_positive_number,
    column,
)
from freehold.operators.dedup import first_per_key
from freehold.operators.joins import salted_lookup
from freehold.operators.validation import filter_without_pushdown, filter_required
from freehold.schemas import LINEAGE_COLUMNS, STG_LISTINGS, STG_TRANSACTIONS
from freehold.sources.tables import read_table

CURRENCY_CODE_WIDTH = 3
SALE, RENT = "Sale", "Rent"

# Parser for each field of a staged transaction.
TRANSACTION_PARSERS = {
    "transaction_id": as_id,
    "property_id": as_id,
    "agent_id": as_id,
    "transaction_type": column,
    "sale_price_local": as_number,
    "currency_code": trim,
    "commission_pct": as_number,
    "commission_amount": as_number,
    "transaction_date": as_date,
    "buyer_nationality": column,
    "payment_method": clean_payment_method,
    "country_code": trim,
}


def typed_transactions(transactions: DataFrame) -> DataFrame:
    """Parse staged transactions into typed columns and trim their codes. Unparseable values become null."""
    return transactions.withColumns(
        {name: parser(name) for name, parser in TRANSACTION_PARSERS.items()}
    )


def filter_complete_transactions(transactions: DataFrame) -> DataFrame:
    """Keep staged transactions that have a transaction id, property id and date, whether or not these parse."""
    return filter_required(
        transactions,
        not_null=["transaction_id", "property_id"],
        not_blank=["transaction_date"],
    )


def clean_complete_transactions(transactions: DataFrame) -> DataFrame:
    """Parse complete transactions and set ``is_valid`` if price and commission are positive and the date parses."""
    return typed_transactions(filter_complete_transactions(transactions)).select(
        "stg_id",
        "transaction_id",
        "property_id",
        "agent_id",
        "transaction_type",
        "sale_price_local",
        truncate_code("currency_code", CURRENCY_CODE_WIDTH).alias("currency_code"),
        "commission_pct",
        "commission_amount",
        "transaction_date",
        date_key("transaction_date").alias("date_key"),
        "buyer_nationality",
        "payment_method",
        "country_code",
        (_has_positive_amounts() & isnotnull("transaction_date"))
        .eqNullSafe(True)
        .alias("is_valid"),
    )


def valid_deals(transactions: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the *deals*: typed transactions with a positive price and commission, dated within the calendar.

    Re-sent and corrected transactions are not deduplicated, and no matching listing or agent is required.
    """
    return filter_without_pushdown(
        typed_transactions(transactions),
        _has_positive_amounts() & calendar.contains("transaction_date"),
    )


def _has_positive_amounts() -> Column:
    return (col("sale_price_local") > 0) & (col("commission_pct") > 0)


def with_parsed_id(staged: DataFrame, id_col: str) -> DataFrame:
    """Parse ``id_col`` as an id and drop the rows where it is missing or invalid."""
    return filter_without_pushdown(
        staged.withColumn(id_col, as_id(id_col)), isnotnull(id_col)
    )


def parse_listings(listings: DataFrame) -> DataFrame:
    """Leniently parse every staged listing that has a property id. Sizes and prices are positive or null."""
    return _parse_listing_columns(with_parsed_id(listings, "property_id"))


def first_listings(listings: DataFrame) -> DataFrame:
    """Return the *homes*: the first ingested listing for each property id, parsed but not validated."""
    return _parse_listing_columns(
        first_per_key(
            with_parsed_id(listings, "property_id"), ["property_id"], ["stg_id"]
        )
    )


def _parse_listing_columns(listings: DataFrame) -> DataFrame:
    return listings.select(
        "property_id",
        *LINEAGE_COLUMNS,
        clean_property_type("property_type").alias("property_type"),
        "city",
        trim("country_code").alias("country_code"),
        trim("currency_code").alias("currency_code"),
        as_positive_number("price_local").alias("asking_price"),
        as_positive_number("size_sqm").alias("size_sqm"),
        *(
            as_integer(name).alias(name)
            for name in ("bedrooms", "bathrooms", "floor_number", "year_built")
        ),
        "amenities",
        as_date("listing_date").alias("listing_date"),
        clean_status("status").alias("status"),
        as_id("agent_id").alias("agent_id"),
    )


def deduplicate_agents(agents: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first ingested row for each combination of ``extra_keys`` and agent id."""
    return first_per_key(
        with_parsed_id(agents, "agent_id"), [*extra_keys, "agent_id"], ["stg_id"]
    )


def join_homes(
    transactions: DataFrame, homes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join typed transactions to homes on ``property_id``, salting hot keys to avoid skew."""
    return salted_lookup(transactions, homes, ["property_id"], "stg_id", how)


def with_closing_date(homes: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``closed_on``: the date of the home's first deal on or after its listing date, or null if there is none.

    Deals are pre-aggregated to a set of distinct dates per property, whose size is bounded by the calendar.
    Both sides of the join then have one row per property and are already partitioned by the join key.
    """
    deal_dates = deals.groupBy("property_id").agg(
        collect_set("transaction_date").alias("deal_days")
    )
    closed_on = array_min(F.filter("deal_days", lambda day: day >= col("listing_date")))
    return (
        homes.join(deal_dates, "property_id", "left")
        .withColumn("closed_on", closed_on)
        .drop("deal_days")
    )


def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid deals from a directory of staging tables."""
    return valid_deals(read_table(spark, data_dir, STG_TRANSACTIONS))


def read_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each property's first listing from a directory of staging tables."""
    return first_listings(read_table(spark, data_dir, STG_LISTINGS))
