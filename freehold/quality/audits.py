"""Audits of deal amounts and timeliness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from freehold.functions.dates import month_start, utc_day
from freehold.operators.dedup import last_per_key
from freehold.operators.execution import materialize

# A stated commission passes if it is within the absolute or the relative tolerance of the expected amount.
COMMISSION_TOLERANCE = 0.01
COMMISSION_RELATIVE_TOLERANCE = 0.001


def compute_control_totals(validated_transactions: DataFrame) -> DataFrame:
    """Total the staged, loaded and rejected rows and amounts per file and currency. Unparseable prices count as 0."""
    status_filters = {
        "staged": lit(True),
        "loaded": isnull("reason"),
        "rejected": isnotnull("reason"),
    }

    def sum_price_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("sale_price_local"))), lit(0.0))

    return validated_transactions.groupBy("source_file", "currency_code").agg(
        *(
            count_if(condition).alias(f"rows_{status}")
            for status, condition in status_filters.items()
        ),
        *(
            sum_price_where(condition).alias(f"value_{status}")
            for status, condition in status_filters.items()
        ),
    )


def find_commission_mismatches(deals: DataFrame) -> DataFrame:
    """Return deals whose stated commission is missing or does not match price times percentage."""
    stated = col("commission_amount")
    expected = col("sale_price_local") * col("commission_pct") / 100
    tolerance = greatest(
        lit(COMMISSION_TOLERANCE), expected * COMMISSION_RELATIVE_TOLERANCE
    )
    finding = (
        when(stated.isNull(), "missing")
        .when(stated == 0, "zero")
        .when(stated < expected, "under")
        .otherwise("over")
    )
    return deals.filter(
        coalesce(F.abs(stated - expected) > tolerance, lit(True))
    ).select(
        "stg_id",
        "agent_id",
        "currency_code",
        stated.alias("stated_amount"),
        expected.alias("expected_amount"),
        finding.alias("finding"),
    )


def overcount_by_month(accepted_transactions: DataFrame) -> DataFrame:
    """Count and sum the facts superseded by a later version of the same transaction, per month and currency.

    The fact table keeps every version, so this measures how much the marts overstate deal count and value.
    """
    facts = materialize(
        accepted_transactions.select(
            "transaction_id",
            "load_date",
            "stg_id",
            "transaction_date",
            "currency_code",
            "sale_price_local",
        )
    )
    latest = last_per_key(
        facts.select("transaction_id", "load_date", "stg_id"),
        ["transaction_id"],
        ["load_date", "stg_id"],
    )
    is_superseded = isnull("is_current")
    return (
        facts.join(
            latest.select("stg_id", lit(True).alias("is_current")), "stg_id", "left"
        )
        .groupBy(month_start("transaction_date").alias("month_start"), "currency_code")
        .agg(
            count("*").alias("facts"),
            count_if(is_superseded).alias("superseded_facts"),
            F.sum("sale_price_local").alias("total_value"),
            F.sum(when(is_superseded, col("sale_price_local")).otherwise(0.0)).alias(
                "superseded_value"
            ),
        )
    )


def summarize_stale_conversions(
    converted_deals: DataFrame, max_age_days: int = 4
) -> DataFrame:
    """Summarize deals with a missing or stale rate per month and currency. The default age allows for a long weekend."""
    rate_age_days = datediff("transaction_date", "effective_date")
    group_cols = [
        month_start("transaction_date").alias("month_start"),
        upper("currency_code").alias("currency_code"),
    ]
    return converted_deals.groupBy(*group_cols).agg(
        count("*").alias("deals"),
        count_if(rate_age_days.isNull()).alias("unconverted_deals"),
        count_if(rate_age_days > max_age_days).alias("stale_deals"),
        F.sum(when(rate_age_days > max_age_days, col("sale_price_usd"))).alias(
            "stale_value_usd"
        ),
        F.max(rate_age_days).alias("oldest_rate_days"),
    )


def arrival_lag_days() -> Column:
    """Return the number of days from a deal's transaction date to its UTC load date."""
    return datediff(utc_day("load_date"), "transaction_date")


def lateness_by_month(deals: DataFrame) -> DataFrame:
    """Summarize arrival lag per month and country, including its exact 95th percentile.

    The percentile is computed from a histogram of whole days, so each window partition has one row per lag.
    """
    window = Window.partitionBy("month_start", "country_code")
    histogram = (
        deals.groupBy(
            month_start("transaction_date").alias("month_start"),
            "country_code",
            arrival_lag_days().alias("lag"),
        )
        .count()
        .withColumn(
            "covers_95",
            F.sum("count").over(window.orderBy("lag")) * 100
            >= F.sum("count").over(window) * 95,
        )
    )

    def count_lag_over(days: int) -> Column:
        return F.sum(when(col("lag") > days, col("count")).otherwise(0))

    return histogram.groupBy("month_start", "country_code").agg(
        F.sum("count").alias("deals"),
        count_lag_over(1).alias("over_1_day"),
        count_lag_over(7).alias("over_7_days"),
        count_lag_over(30).alias("over_30_days"),
        F.min(when(col("covers_95"), col("lag"))).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )
