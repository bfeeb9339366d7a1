"""Streaming jobs over staged transactions. Late-arriving rows are never dropped, so no job uses a watermark."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
)

from freehold.feeds import TRANSACTIONS
from freehold.functions.dates import CALENDAR, Calendar, week_start
from freehold.operators.execution import run_in_parallel, materialize, store
from freehold.operators.frames import conform_to_schema, union_all
from freehold.quality.audits import arrival_lag_days
from freehold.schemas import (
    FACT_SALES,
    LINEAGE_COLUMNS,
    STG_TRANSACTIONS,
    Table,
    rejects_table,
)
from freehold.sources.run_log import now
from freehold.sources.warehouse import Release
from freehold.star.currency import convert_deals_to_usd
from freehold.star.fact import (
    FactLookups,
    build_fact_rows,
    resolve_dimension_keys,
    screen_transactions,
)
from freehold.star.records import valid_deals
from freehold.star.screening import get_raw_rejects
from freehold.streaming.job import StreamJob

STREAMED_FACTS = Table(
    "fact_sales_streamed",
    {"stg_id": "bigint"}
    | {
        name: dtype
        for name, dtype in FACT_SALES.columns.items()
        if name != FACT_SALES.key
    },
)
STREAMED_REJECTS = rejects_table("rejected_transactions_streamed", STG_TRANSACTIONS)
FACT_BATCH_LOG = Table(
    "fact_batch_log",
    {
        "batch_id": "bigint",
        "load_date": "timestamp",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
    },
)
DISTINCT_TRANSACTIONS = Table(
    "distinct_transactions", dict.fromkeys(TRANSACTIONS.fields, "string")
)
DAILY_USD_SALES = Table(
    "daily_usd_sales",
    {
        "transaction_date": "date",
        "country_code": "string",
        "deals": "bigint",
        "unconverted_deals": "bigint",
        "value_usd": "double",
    },
)
WEEKLY_SALES = Table(
    "weekly_sales",
    {
        "week_start": "date",
        "currency_code": "string",
        "deals": "bigint",
        "total_value": "double",
        "late_deals": "bigint",
    },
)
LATE_DEALS = Table(
    "late_deals",
    {
        **LINEAGE_COLUMNS,
        "transaction_id": "bigint",
        "transaction_date": "date",
        "currency_code": "string",
        "sale_price_local": "double",
    },
)


def load_facts(
    transactions: DataFrame, lookups: FactLookups, calendar: Calendar = CALENDAR
) -> StreamJob:
    """Build a job that loads facts using the batch load's validation rules and a static dimension snapshot."""
    lookups = lookups.stored()

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        resolved_df = resolve_dimension_keys(batch_df, lookups.for_batch(batch_df))
        validated_df = materialize(screen_transactions(resolved_df, calendar))
        run_time = now()
        counts_df = validated_df.agg(
            lit(release.batch.position).alias("batch_id"),
            count_if(isnull("reason")).alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
        )
        outputs = [
            (STREAMED_FACTS, build_fact_rows(validated_df)),
            (STREAMED_REJECTS, get_raw_rejects(validated_df)),
            (FACT_BATCH_LOG, counts_df),
        ]
        release.append_all(
            [(table, conform_to_schema(df, table, run_time)) for table, df in outputs]
        )

    return StreamJob(STREAMED_FACTS.name, transactions, load_batch)


def drop_resends(transactions: DataFrame) -> StreamJob:
    """Build a job that deduplicates transactions on all raw fields. Corrections differ in some field, so are kept.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. A row is new when its earliest and latest batch timestamps are equal.
    """
    deduplicated_df = (
        transactions.withColumn("batch_time", current_timestamp())
        .groupBy(*TRANSACTIONS.fields)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        release.append(DISTINCT_TRANSACTIONS, batch_df.filter("is_new"))

    return StreamJob(
        DISTINCT_TRANSACTIONS.name, deduplicated_df, load_batch, output_mode="update"
    )


def total_in_usd(transactions: DataFrame, rates_by_day: DataFrame) -> StreamJob:
    """Build a job that maintains USD totals per day and country, using a static snapshot of exchange rates."""
    measures_df = convert_deals_to_usd(
        valid_deals(transactions), store(rates_by_day)
    ).withColumns(
        {
            "deals": lit(1),
            "unconverted_deals": isnull("rate_to_usd"),
            "value_usd": col("sale_price_usd"),
        }
    )
    load_batch = partial(
        _upsert_totals, DAILY_USD_SALES, ["transaction_date", "country_code"]
    )
    return StreamJob(
        DAILY_USD_SALES.name,
        conform_to_schema(measures_df, DAILY_USD_SALES),
        load_batch,
    )


def total_by_week(transactions: DataFrame, allowed_lag_days: int = 30) -> StreamJob:
    """Build a job that maintains totals per week and currency, counting and storing late deals separately.

    A deal is late if it was staged more than ``allowed_lag_days`` after its transaction date. This depends
    only on the row itself; a watermark would make it depend on which other rows have arrived.
    """
    is_late = arrival_lag_days() > allowed_lag_days
    weekly_columns = {
        "week_start": week_start("transaction_date"),
        "deals": ~is_late,
        "total_value": when(is_late, 0.0).otherwise(col("sale_price_local")),
        "late_deals": is_late,
    }

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        deals_df = materialize(batch_df)
        increments_df = conform_to_schema(
            deals_df.withColumns(weekly_columns), WEEKLY_SALES
        )
        run_in_parallel(
            release.warehouse.spark,
            lambda: _upsert_totals(
                WEEKLY_SALES, ["week_start", "currency_code"], increments_df, release
            ),
            lambda: release.append(LATE_DEALS, deals_df.filter(is_late)),
        )

    return StreamJob(
        WEEKLY_SALES.name,
        conform_to_schema(valid_deals(transactions), LATE_DEALS),
        load_batch,
    )


def _upsert_totals(
    table: Table, keys: Sequence[str], increments_df: DataFrame, release: Release
) -> None:
    """Add a batch to an aggregate table's totals. The calendar bounds the table's size, so no state store is needed."""
    sum_exprs = (F.sum(name).alias(name) for name in table.columns if name not in keys)
    release.replace(
        table,
        union_all([release.read(table), increments_df]).groupBy(*keys).agg(*sum_exprs),
    )
