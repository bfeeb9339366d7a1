"""Reproduce the star schema built by the legacy pipeline, for teams migrating from it.

That pipeline had four bugs. It joined each transaction to every staged listing of its property, which
duplicated fact rows. It truncated the transaction's country code to two characters, which dropped all
UAE transactions. It stored the listing agent's id as the number of bathrooms. And it labelled the price
per square metre as USD although it was in local currency.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, lit

from freehold.functions.cleaning import truncate_code
from freehold.functions.parsing import as_id
from freehold.operators.frames import conform_to_schema
from freehold.operators.joins import find_hot_keys, lookup
from freehold.operators.numbering import number_accepted_rows
from freehold.operators.validation import filter_without_pushdown
from freehold.schemas import DIM_PROPERTY, FACT_SALES
from freehold.sources.tables import StagingTables
from freehold.star.build import StarSchemaBuilder
from freehold.star.fact import (
    build_fact_rows,
    resolve_dimension_keys,
    screen_transactions,
)
from freehold.star.records import parse_listings, typed_transactions

LEGACY_COUNTRY_WIDTH = 2

# The only reject reasons that depend on which listing a transaction is joined to, or on its country code.
_JOIN_REJECT_REASONS = ("unknown_location", "bad_listing_date")


def build_legacy_tables(
    staging: StagingTables, run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Build ``dim_property`` and ``fact_sales``, the only two tables that differ, with the legacy bugs.

    The legacy fact table can be many times larger than the current one. Use ``compare_fact_counts``
    to compare the two without building it.
    """
    builder = StarSchemaBuilder(staging, run_time)
    listings = parse_listings(staging.listings).select(
        "property_id",
        "city",
        col("listing_date").alias("listed_on"),
        col("stg_id").alias("listing_stg_id"),
    )
    with_listings = (
        resolve_dimension_keys(staging.transactions, builder.lookups)
        .drop("city", "listed_on", "location_key")
        .join(listings, "property_id")
        .withColumn("country_code", truncate_code("country_code", LEGACY_COUNTRY_WIDTH))
    )
    with_location = lookup(
        with_listings, builder.lookups.locations, ["city", "country_code"]
    )
    validate_fn = partial(screen_transactions, calendar=builder.calendar)
    validated = number_accepted_rows(
        with_location, validate_fn, ["stg_id", "listing_stg_id"], "fact_id"
    )
    facts = conform_to_schema(build_fact_rows(validated), FACT_SALES, builder.run_time)

    listing_agents = builder.listings.select("stg_id", "property_key").join(
        staging.listings.select("stg_id", as_id("agent_id").alias("listing_agent")),
        "stg_id",
    )
    properties = builder.rows(DIM_PROPERTY).join(listing_agents, "property_key")
    return {
        DIM_PROPERTY.name: properties.withColumn(
            "bathrooms", col("listing_agent")
        ).select(*DIM_PROPERTY.columns),
        FACT_SALES.name: facts.withColumnRenamed(
            "price_per_sqm_local", "price_per_sqm_usd"
        ),
    }


def compare_fact_counts(staging: StagingTables) -> DataFrame:
    """Return the staged transactions whose fact row count differs between the legacy and current pipelines.

    Legacy rows are counted without being built. Listings are pre-aggregated per property and joinable country
    code to avoid join fan-out, so a property's cost is the sum of its listings and transactions, not their product.
    """
    builder = StarSchemaBuilder(staging, dense=())
    joinable_locations = builder.locations.filter(
        length("country_code") <= LEGACY_COUNTRY_WIDTH
    ).select("city", "country_code")
    listing_counts = (
        parse_listings(staging.listings)
        .filter(builder.calendar.contains("listing_date"))
        .groupBy("property_id", "city")
        .count()
        .join(joinable_locations, "city")
        .groupBy("property_id", "country_code")
        .agg(F.sum("count").alias("legacy_rows"))
    )
    candidates = filter_without_pushdown(
        builder.transactions,
        isnull("reason") | col("reason").isin(*_JOIN_REJECT_REASONS),
    )
    truncated = candidates.withColumn(
        "country_code", truncate_code("country_code", LEGACY_COUNTRY_WIDTH)
    )
    hot_keys = find_hot_keys(
        typed_transactions(staging.transactions), ["property_id"], "stg_id"
    )
    return (
        lookup(truncated, listing_counts, ["property_id", "country_code"], hot=hot_keys)
        .select(
            "stg_id",
            "transaction_id",
            "property_id",
            coalesce("legacy_rows", lit(0)).alias("legacy_rows"),
            isnull("reason").cast("bigint").alias("current_rows"),
        )
        .filter(col("legacy_rows") != col("current_rows"))
    )
