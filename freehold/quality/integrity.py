"""Referential integrity checks of staged transactions against listings, agents, dates and currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from freehold.functions.dates import CALENDAR, Calendar
from freehold.functions.parsing import as_id, has_text
from freehold.operators.frames import create_single_row_df, union_all
from freehold.sources.tables import StagingTables
from freehold.star.records import first_listings, typed_transactions, join_homes


def find_orphan_ids(staging: StagingTables) -> DataFrame:
    """Return the property and agent ids that transactions reference but the staged listings and agents lack."""
    transactions = typed_transactions(staging.transactions)

    def find_orphans(entity: str, parent: DataFrame) -> DataFrame:
        referenced_ids = (
            transactions.groupBy(col(f"{entity}_id").alias("missing_id"))
            .agg(
                count("*").alias("transactions"),
                F.min("stg_id").alias("first_stg_id"),
                F.min("transaction_date").alias("first_date"),
                F.max("transaction_date").alias("last_date"),
            )
            .filter(isnotnull("missing_id"))
        )
        parent_ids = parent.select(as_id(f"{entity}_id").alias("missing_id")).distinct()
        return referenced_ids.join(parent_ids, "missing_id", "left_anti").select(
            lit(entity).alias("lookup"), "*"
        )

    return union_all(
        [
            find_orphans("property", staging.listings),
            find_orphans("agent", staging.agents),
        ]
    )


def count_foreign_key_matches(
    staging: StagingTables, currency_names: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count null, matched and unmatched transactions for each of the fact table's six foreign keys.

    Referenced and existing key values are unioned into one aggregation, so each distinct value
    is shuffled once per partition and no key needs its own join.
    """
    properties = first_listings(staging.listings).select(
        "property_id", "city", "listing_date"
    )
    foreign_keys = {
        "property": col("property_id"),
        "agent": col("agent_id"),
        "date": col("transaction_date"),
        "listing_date": col("listing_date"),
        "currency": nullif(upper("currency_code"), lit("")),
        "location": _location_join_key(),
    }
    in_calendar = {
        name: calendar.contains(foreign_keys[name]) for name in ("date", "listing_date")
    }
    key_values = union_all(
        [
            _values(
                join_homes(
                    typed_transactions(staging.transactions), properties, "left"
                ),
                foreign_keys,
                1,
                in_calendar,
            ),
            _values(
                staging.listings,
                {"property": as_id("property_id"), "location": _location_join_key()},
            ),
            _values(staging.agents, {"agent": as_id("agent_id")}),
            _values(currency_names, {"currency": col("currency_code")}),
            _values(
                create_single_row_df(currency_names.sparkSession),
                dict.fromkeys(foreign_keys, lit(None)),
            ),
        ]
    )
    value_counts = key_values.groupBy("foreign_key", "value").agg(
        F.sum("uses").alias("uses"), bool_or("known").alias("known")
    )
    is_matched = isnotnull("value") & col("known")
    is_unmatched = isnotnull("value") & ~col("known")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    return value_counts.groupBy("foreign_key").agg(
        count_rows_where(isnull("value")).alias("rows_null"),
        count_rows_where(is_matched).alias("rows_matched"),
        count_rows_where(is_unmatched).alias("rows_missing"),
        count_if(is_unmatched).alias("distinct_missing"),
    )


def _location_join_key() -> Column:
    """Build a composite key from city and trimmed country code. The code's length is prefixed to prevent collisions."""
    code = trim("country_code")
    return when(
        has_text("city") & has_text(code), concat_ws(":", length(code), code, "city")
    )


def _values(
    df: DataFrame,
    key_cols: dict[str, Column],
    reference_count: int = 0,
    match_conditions: dict[str, Column] | None = None,
) -> DataFrame:
    """Unpivot ``key_cols`` to one row per input row and foreign key.

    Rows with a nonzero ``reference_count`` reference a value; the others mark it as existing.
    ``match_conditions`` holds predicates for keys that need no lookup, such as a date within the calendar range.
    """
    entries = (
        struct(
            lit(name).alias("foreign_key"),
            value.cast("string").alias("value"),
            lit(reference_count).alias("uses"),
            (match_conditions or {})
            .get(name, lit(reference_count == 0))
            .alias("known"),
        )
        for name, value in key_cols.items()
    )
    return df.select(inline(array(*entries)))
