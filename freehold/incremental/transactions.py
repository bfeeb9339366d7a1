"""Deduplicate redelivered and corrected transactions, and restate the affected monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from freehold.functions.dates import month_start
from freehold.operators.dedup import last_per_key
from freehold.operators.execution import materialize
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import filter_to_batch_keys
from freehold.schemas import Table
from freehold.sources.warehouse import Release
from freehold.star.records import valid_deals

CURRENT_DEALS = Table(
    "current_deals",
    {
        "transaction_id": "bigint",
        "stg_id": "bigint",
        "load_date": "timestamp",
        "property_id": "bigint",
        "agent_id": "bigint",
        "sale_price_local": "double",
        "currency_code": "string",
        "transaction_date": "date",
        "first_load_date": "timestamp",
        "deliveries": "bigint",
    },
    merge_keys=("transaction_id",),
)
MONTHLY_TOTALS = Table(
    "monthly_totals",
    {
        "month_start": "date",
        "currency_code": "string",
        "deals": "bigint",
        "total_value": "double",
        "max_price": "double",
    },
)


def merge_deals(transactions: DataFrame, release: Release) -> DataFrame:
    """Upsert a batch's deals by transaction id, keeping the row with the latest load date regardless of batch order.

    Returns the candidate versions for each id in the batch: its latest incoming row and any previously stored row.
    """
    deals = (
        valid_deals(transactions)
        .filter(isnotnull("transaction_id"))
        .withColumn("deliveries", lit(1))
    )
    versions = conform_to_schema(
        deals, CURRENT_DEALS, mapping={"first_load_date": "load_date"}
    )
    incoming_df = materialize(_get_latest_versions(versions))
    candidates_df = union_all(
        [
            filter_to_batch_keys(
                release.read(CURRENT_DEALS), incoming_df, CURRENT_DEALS.merge_keys
            ),
            incoming_df,
        ]
    )
    release.append(CURRENT_DEALS, _get_latest_versions(candidates_df))
    return candidates_df


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(
        versions,
        CURRENT_DEALS.merge_keys,
        ["load_date", "stg_id"],
        first_load_date=F.min("first_load_date"),
        deliveries=F.sum("deliveries"),
    )


def restate_months(transactions: DataFrame, release: Release) -> None:
    """Merge a batch, then recompute the totals for every month that its deals move into or out of.

    Totals are recomputed rather than adjusted by a delta because a value cannot be retracted from a maximum.
    """
    month = month_start("transaction_date")
    affected_months = [
        row[0]
        for row in merge_deals(transactions, release).select(month).distinct().collect()
    ]
    if not affected_months:
        return
    totals = (
        release.read(CURRENT_DEALS)
        # The simple date predicate is pushed down, so Parquet statistics can skip files of earlier years.
        .filter(
            (col("transaction_date") >= min(affected_months))
            & month.isin(affected_months)
        )
        .groupBy(month.alias("month_start"), "currency_code")
        .agg(
            count("*").alias("deals"),
            F.sum("sale_price_local").alias("total_value"),
            F.max("sale_price_local").alias("max_price"),
        )
    )
    release.replace_parts(
        MONTHLY_TOTALS,
        totals,
        col("month_start").cast("string"),
        {day.isoformat() for day in affected_months},
    )
