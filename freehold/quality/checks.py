"""Staging table checks: key uniqueness, required columns, column widths and type casts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    trim,
    when,
)

from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS, Feed
from freehold.functions.parsing import (
    as_id,
    as_number,
    as_positional_date,
    as_smallint,
    as_tinyint,
    is_malformed,
)
from freehold.operators.validation import filter_without_pushdown

# Required columns per feed. The first is the feed's natural key.
REQUIRED_COLUMNS = {
    LISTINGS.name: ("property_id", "property_type", "city", "country_code"),
    AGENTS.name: ("agent_id", "agent_name"),
    TRANSACTIONS.name: (
        "transaction_id",
        "property_id",
        "agent_id",
        "transaction_date",
    ),
}

# Expected format of each strictly typed column.
EXPECTED_FORMATS = {
    LISTINGS.name: {
        "property_id": "id",
        "size_sqm": "number",
        "bedrooms": "tinyint",
        "bathrooms": "tinyint",
        "floor_number": "smallint",
        "year_built": "smallint",
        "listing_date": "date",
    },
    AGENTS.name: {"agent_id": "id", "hire_date": "date", "experience_years": "tinyint"},
    TRANSACTIONS.name: {"transaction_id": "id", "property_id": "id", "agent_id": "id"},
}

_PARSERS = {
    "id": as_id,
    "number": as_number,
    "tinyint": as_tinyint,
    "smallint": as_smallint,
    "date": as_positional_date,
}


class ConversionError(Exception):
    """Raised when a staged string cannot be cast to its warehouse type."""


def key_and_null_counts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count nulls and blanks in each required column, and duplicates of the natural key."""
    required_cols = REQUIRED_COLUMNS[feed.name]
    key_counts = staged.groupBy(as_id(required_cols[0]).alias("key")).agg(
        count("*").alias("rows"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in required_cols),
        *(count_if(trim(name) == "").alias(f"blank_{name}") for name in required_cols),
    )
    duplicate_count = when(isnotnull("key"), col("rows") - 1)
    column_stats = (
        struct(
            lit(feed.table).alias("table_name"),
            lit(name).alias("column_name"),
            _sum_or_zero("rows").alias("total_rows"),
            _sum_or_zero(f"null_{name}").alias("null_rows"),
            _sum_or_zero(f"blank_{name}").alias("blank_rows"),
            when(lit(name == required_cols[0]), count_if(duplicate_count > 0)).alias(
                "repeated_keys"
            ),
            when(lit(name == required_cols[0]), _sum_or_zero(duplicate_count)).alias(
                "surplus_rows"
            ),
        )
        for name in required_cols
    )
    return key_counts.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )


def over_wide_values(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value whose character length exceeds its column's declared width."""
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(width).alias("declared_width"),
            length(name).alias("actual_length"),
        )
        for name, width in feed.widths.items()
    )
    # Prefilter on byte length, which is cheap and drops nearly every row before exploding to one row per value.
    candidates = staged.filter(
        greatest(*(octet_length(name) > width for name, width in feed.widths.items()))
    )
    lengths = candidates.select(
        lit(feed.table).alias("table_name"), "stg_id", inline(array(*length_structs))
    )
    return lengths.filter(col("actual_length") > col("declared_width"))


def malformed_values(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value that would fail a strict cast. Nulls pass; empty strings do not."""
    violations = (
        when(
            is_malformed(name, _PARSERS[fmt](name)),
            struct(
                lit(name).alias("column_name"),
                col(name).alias("raw_value"),
                lit(fmt).alias("expected"),
            ),
        )
        for name, fmt in EXPECTED_FORMATS[feed.name].items()
    )
    exploded = staged.select(
        lit(feed.table).alias("table_name"), "stg_id", inline(array(*violations))
    )
    return exploded.filter(isnotnull("column_name"))


def cast_or_raise(staged: DataFrame, feed: Feed) -> DataFrame:
    """Cast the strictly typed columns, or raise ``ConversionError`` for the first value that fails.

    The check runs as a separate action because Catalyst prunes a failing cast whose result is unused.
    """
    for violation in (
        malformed_values(staged, feed).orderBy("stg_id", "column_name").take(1)
    ):
        raise ConversionError(
            f"{feed.table}.{violation.column_name} of row {violation.stg_id} is no {violation.expected}: {violation.raw_value!r}"
        )
    return cast_valid_rows(staged, feed)


def cast_valid_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Cast the strictly typed columns and drop rows in which any cast fails."""
    formats = EXPECTED_FORMATS[feed.name]
    typed = staged.withColumns(
        {
            "_raw": struct(*formats),
            **{name: _PARSERS[formats[name]](name) for name in formats},
        }
    )
    return filter_without_pushdown(
        typed, ~greatest(*(is_malformed(f"_raw.{name}", name) for name in formats))
    ).drop("_raw")


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
