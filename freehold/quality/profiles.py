"""Source data profiling: statistics for each raw column and differences between duplicate listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    trim,
    when,
)

from freehold.feeds import LISTINGS, Feed
from freehold.functions.parsing import as_id, has_text
from freehold.operators.frames import create_df_from_values, union_all


def column_profile(staged: DataFrame, feed: Feed) -> DataFrame:
    """Profile every raw column in one scan: nulls, blanks, padding, cardinality, max length and most frequent value."""
    unpivoted = staged.select(
        posexplode(array(*feed.fields)).alias("place", "value"), lit(1).alias("rows")
    )
    placeholders = create_df_from_values(
        staged.sparkSession, "place", range(len(feed.fields))
    ).withColumn("rows", lit(0))
    value_counts = (
        union_all([unpivoted, placeholders])
        .groupBy("place", "value")
        .agg(F.sum("rows").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    value = col("value")
    profile = value_counts.groupBy("place").agg(
        F.sum("rows").alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(trim(value) == "").alias("blank_rows"),
        count_rows_where(has_text(value) & (trim(value) != value)).alias("padded_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-col("rows"), value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), col("rows"))).alias("top_rows"),
    )
    name_cols = (
        lit(feed.table).alias("table_name"),
        lit(feed.fields)[col("place")].alias("column_name"),
    )
    return profile.select(*name_cols, "*").drop("place")


def profile_duplicate_listings(listings: DataFrame) -> DataFrame:
    """For each property with duplicate listings, report which columns differ and whether it is recoverable.

    A property is ``recoverable`` when its first listing lacks a city or size and a later one has both.
    """
    fields = sorted(name for name in LISTINGS.fields if name != "property_id")
    versions = (
        listings.groupBy(as_id("property_id").alias("property_id"), *fields)
        .agg(count("*").alias("copies"), F.min("stg_id").alias("stg_id"))
        .filter(isnotnull("property_id"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    is_complete = has_text("city") & has_text("size_sqm")
    return (
        versions.groupBy("property_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *(when(has_conflict(name), name) for name in fields)).alias(
                "differing_columns"
            ),
            (~min_by(is_complete, "stg_id") & bool_or(is_complete)).alias(
                "recoverable"
            ),
        )
        .filter(col("copies") > 1)
    )
