"""Diagnostic views of individual load steps, built on the same rules as the load itself."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from freehold.functions.dates import Calendar
from freehold.operators.frames import union_all
from freehold.operators.joins import lookup
from freehold.schemas import AUDIT_COLUMNS, Table
from freehold.sources.rosters import validate_rosters
from freehold.sources.tables import StagingTables
from freehold.star.records import first_listings, typed_transactions, join_homes


def trace_rule(
    rows: DataFrame, input_cols: Sequence[str], **output_exprs: Column
) -> DataFrame:
    """Return each distinct input to a rule with its ``staged_rows`` count and the rule's outputs."""
    return (
        rows.groupBy(*input_cols)
        .agg(count("*").alias("staged_rows"))
        .withColumns(output_exprs)
    )


def trace_lookup(
    rows: DataFrame, dim_df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return each distinct natural key with its ``staged_rows`` count and matching ``surrogate_key``, if any."""
    return lookup(
        trace_rule(rows, natural_key),
        dim_df.select(*natural_key, surrogate_key),
        natural_key,
    )


def count_outcomes_by_file(validated_df: DataFrame) -> DataFrame:
    """Count rows by source file and outcome (accepted, or the rejection reason)."""
    return trace_rule(
        validated_df.withColumn("outcome", coalesce("reason", lit("accepted"))),
        ["source_file", "outcome"],
    )


def join_transactions_to_listings(staging: StagingTables) -> DataFrame:
    """Return transactions for listed properties, with the city, size and date of each property's first listing."""
    listings_df = first_listings(staging.listings).select(
        "property_id", "city", "size_sqm", "listing_date"
    )
    transactions_df = typed_transactions(staging.transactions).select(
        "stg_id", "property_id", "country_code", "sale_price_local", "transaction_date"
    )
    return join_homes(transactions_df, listings_df)


def find_failed_lookups(validated_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per transaction and failed lookup. A rejected row's reason only records its first failure."""
    match_conditions = {
        "property": isnotnull("property_key"),
        "agent": isnotnull("agent_key"),
        "date": calendar.contains("transaction_date").eqNullSafe(True),
        "location": isnotnull("location_key"),
    }
    failed_lookups = array(
        *(when(~is_matched, name) for name, is_matched in match_conditions.items())
    )
    return validated_df.select(
        "stg_id", explode(failed_lookups).alias("lookup")
    ).filter(isnotnull("lookup"))


def summarize_roster_files(files_df: DataFrame) -> DataFrame:
    """Return each roster file's declared charset, staged and ragged line counts, and ``fault`` if decoding failed."""
    valid_df, errors_df = validate_rosters(files_df)
    outcome_dfs = [
        valid_df.select("file_name", lit("staged").alias("reason")),
        errors_df.select("file_name", "reason"),
    ]
    return (
        union_all([files_df.select("file_name", "charset"), *outcome_dfs])
        .groupBy("file_name")
        .agg(
            F.max("charset").alias("charset"),
            *(
                count_if(col("reason") == outcome).alias(f"lines_{outcome}")
                for outcome in ("staged", "ragged")
            ),
            F.max(when(~col("reason").isin("staged", "ragged"), col("reason"))).alias(
                "fault"
            ),
        )
    )


def find_defaulted_values(
    staging_df: DataFrame, dim_df: DataFrame, table: Table, fields: Sequence[str]
) -> DataFrame:
    """Return one row per dimension value that was missing from the source, with the default stored in its place.

    Covers the table's declared defaults, its audit timestamps, and any of ``fields`` that are null
    in the staged row. ``dim_df`` must use ``stg_id`` values as its surrogate key.
    """
    col_names = [
        name
        for name in table.columns
        if name in (*fields, *table.defaults, *AUDIT_COLUMNS)
    ]
    missing_flags = struct(
        *(
            (isnull(name) if name in staging_df.columns else lit(True)).alias(name)
            for name in col_names
        )
    )

    def build_default_entry(name: str) -> Column:
        value = (
            convert_timezone(None, lit("UTC"), name)
            if name in AUDIT_COLUMNS
            else col(name)
        )
        entry = struct(
            lit(name).alias("column_name"), value.cast("string").alias("stored_value")
        )
        return when(col(f"left_out.{name}"), entry)

    return (
        dim_df.withColumnRenamed(table.key, "stg_id")
        .join(staging_df.select("stg_id", missing_flags.alias("left_out")), "stg_id")
        .select(
            lit(table.name).alias("table_name"),
            "stg_id",
            inline(array(*map(build_default_entry, col_names))),
        )
        .filter(isnotnull("column_name"))
    )


def count_transactions_by_day(
    dim_date_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return the date dimension with a ``staged_rows`` count per day. Consecutive zeros indicate a missing delivery."""
    typed_df = typed_transactions(transactions_df).withColumnRenamed(
        "transaction_date", "full_date"
    )
    return lookup(
        dim_date_df, trace_rule(typed_df, ["full_date"]), ["full_date"]
    ).fillna({"staged_rows": 0})
