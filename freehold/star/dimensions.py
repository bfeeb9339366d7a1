"""Prepare rows for the date, property, agent and location dimensions, before surrogate keys are assigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, isnotnull, lit, trim

from freehold.feeds import AGENTS, LISTINGS
from freehold.functions import cleaning, dates
from freehold.functions.parsing import (
    as_date,
    as_id,
    as_number,
    as_smallint,
    as_tinyint,
    column,
    has_text,
    is_malformed,
)
from freehold.operators.dedup import first_per_key, flag_first_per_key
from freehold.operators.validation import filter_without_pushdown, filter_required
from freehold.schemas import DIM_DATE
from freehold.star.screening import with_reject_reason, nest_raw_fields

# Parsers for the dimension attributes, each applied to the staged field of the same name.
_INTEGER_PARSERS = {
    "bedrooms": as_tinyint,
    "bathrooms": as_tinyint,
    "floor_number": as_smallint,
    "year_built": as_smallint,
}
_PROPERTY_PARSERS = {
    "property_type": cleaning.clean_property_type,
    "city": column,
    "country_code": trim,
    "size_sqm": as_number,
    **_INTEGER_PARSERS,
    "amenities": column,
    "listing_date": cleaning.clean_dimension_date,
    "status": cleaning.clean_status,
}
_AGENT_PARSERS = {
    "agent_name": column,
    "agency": column,
    "specialization": column,
    "country": trim,
    "phone": cleaning.clean_phone,
    "email": column,
    "hire_date": cleaning.clean_dimension_date,
    "active": cleaning.clean_flag,
    "experience_years": as_tinyint,
}

PROPERTY_ATTRIBUTES = tuple(_PROPERTY_PARSERS)
AGENT_ATTRIBUTES = tuple(_AGENT_PARSERS)


def build_date_dimension(
    spark: SparkSession, calendar: dates.Calendar = dates.CALENDAR
) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    offsets = spark.range(0, (calendar.last - calendar.first).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(calendar.first), col("id").cast("int")).alias("full_date")
    )
    return days.withColumns(
        {
            "date_key": dates.date_key("full_date"),
            "week_of_year": dates.week_of_year("full_date"),
            **dates.calendar_parts("full_date"),
            **dates.calendar_names("full_date"),
            **dates.weekend_flags("full_date"),
        }
    ).select(*DIM_DATE.columns)


def parse_listing_ids(listings: DataFrame) -> DataFrame:
    """Nest listing fields in ``raw`` and parse ``property_id``. Every row is flagged ``is_first`` (no deduplication)."""
    return nest_raw_fields(listings, LISTINGS).withColumns(
        {"property_id": as_id("raw.property_id"), "is_first": lit(True)}
    )


def flag_first_listings(listings: DataFrame) -> DataFrame:
    """Parse listing ids and flag each property's first ingested listing as ``is_first``.

    Later listings count as duplicates even when the first is invalid, so they are never used as a fallback.
    """
    flagged = flag_first_per_key(
        parse_listing_ids(listings).drop("is_first"), ["property_id"], "stg_id"
    )
    return flagged.withColumn("is_first", col("is_first") & isnotnull("property_id"))


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return only the listings that ``flag_first_listings`` would flag, using one shuffle and no join."""
    deduplicated = first_per_key(
        listings.withColumn("id", as_id("property_id")), ["id"], ["stg_id"]
    )
    return parse_listing_ids(filter_without_pushdown(deduplicated, isnotnull("id")))


def screen_listings(marked: DataFrame) -> DataFrame:
    """Clean and validate listings flagged with ``is_first``, setting ``reason`` to the first failed rule.

    A listing is never rejected for its price or for a non-positive size. ``listed_on`` is the listing
    date used by the fact table: it accepts single-digit months and days, and has no default for a missing date.
    """
    attributes = {
        name: parser(f"raw.{name}") for name, parser in _PROPERTY_PARSERS.items()
    }
    cleaned = marked.withColumns(
        {**attributes, "listed_on": as_date("raw.listing_date")}
    )
    has_malformed_integer = greatest(
        *(is_malformed(f"raw.{name}", name) for name in _INTEGER_PARSERS)
    )
    rules = {
        "missing_id": isnotnull("property_id"),
        "duplicate": col("is_first"),
        "missing_city": has_text("city"),
        "missing_size": has_text("raw.size_sqm"),
        "missing_required": isnotnull("raw.property_type")
        & isnotnull("raw.country_code"),
        "malformed_number": isnotnull("size_sqm") & ~has_malformed_integer,
        "malformed_date": isnotnull("listing_date"),
    }
    return with_reject_reason(cleaned, rules)


def parse_agent_ids(agents: DataFrame) -> DataFrame:
    """Nest agent fields in ``raw`` and parse ``agent_id``. Every row is flagged ``is_first`` (no deduplication)."""
    return nest_raw_fields(agents, AGENTS).withColumns(
        {"agent_id": as_id("raw.agent_id"), "is_first": lit(True)}
    )


def flag_first_agent_rows(agents: DataFrame) -> DataFrame:
    """Nest agent fields in ``raw`` and parse ``agent_id``. Among exact duplicates, only one is flagged ``is_first``."""
    return flag_first_per_key(
        nest_raw_fields(agents, AGENTS), ["raw"], "stg_id"
    ).withColumn("agent_id", as_id("raw.agent_id"))


def screen_agents(marked: DataFrame) -> DataFrame:
    """Clean and validate agent rows flagged with ``is_first``, setting ``reason`` to the first failed rule.

    Distinct rows that share an agent id are all kept, as are inactive agents.
    """
    cleaned = marked.withColumns(
        {name: parser(f"raw.{name}") for name, parser in _AGENT_PARSERS.items()}
    )
    rules = {
        "duplicate": col("is_first"),
        "missing_id": isnotnull("agent_id"),
        "missing_name": isnotnull("agent_name"),
        "malformed_date": isnotnull("hire_date"),
        "malformed_number": ~is_malformed("raw.experience_years", "experience_years"),
    }
    return with_reject_reason(cleaned, rules)


def locations(listings: DataFrame, order_col: str = "stg_id") -> DataFrame:
    """Return each distinct city and country code with its minimum ``order_col``. Includes rejected listings."""
    return (
        filter_required(listings, not_null=["country_code"], not_blank=["city"])
        .groupBy("city", trim("country_code").alias("country_code"))
        .agg(F.min(order_col).alias(order_col))
        .withColumns(
            {
                "country_name": cleaning.country_name("country_code"),
                "region": cleaning.region("country_code"),
            }
        )
    )
