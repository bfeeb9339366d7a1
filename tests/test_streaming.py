"""Test streaming jobs under failures, restarts and out-of-order data."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from freehold import schemas
from freehold.crosscheck import statement
from freehold.feeds import TRANSACTIONS
from freehold.sources.tables import StagingTables, read_table
from freehold.sources.warehouse import BatchId, Warehouse
from freehold.star.build import StarSchemaBuilder
from freehold.star.currency import forward_fill_rates, deduplicate_usd_rates
from freehold.streaming import listings, transactions
from freehold.streaming.backfill import backfill
from freehold.streaming.landing import (
    build_staging_job,
    streaming_staging_table,
    read_landing_stream,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import at, to_delimited_text, frame, listing, transaction, values

TRANSACTIONS_TABLE = schemas.STG_TRANSACTIONS


class FailAfterPublish(Warehouse):
    """Warehouse that fails after publishing a batch but before Spark commits it to the checkpoint, forcing a replay."""

    def apply_once(self, batch, load):
        super().apply_once(batch, load)
        raise RuntimeError("stopped after publishing")


def fail_before_publish(job):
    def failing_load(batch_df, release):
        job.load(batch_df, release)
        raise RuntimeError("stopped before publishing")

    return replace(job, load=failing_load)


# Stream name -> (job factory, source tables, target table).
JOBS = {
    "stream_dedup_transactions": (
        transactions.drop_resends,
        [TRANSACTIONS_TABLE],
        transactions.DISTINCT_TRANSACTIONS,
    ),
    "stream_weekly_sales": (
        transactions.total_by_week,
        [TRANSACTIONS_TABLE],
        transactions.WEEKLY_SALES,
    ),
    "stream_fact_load": (
        transactions.load_facts,
        [TRANSACTIONS_TABLE],
        transactions.STREAMED_FACTS,
    ),
    "stream_usd_sales": (
        transactions.total_in_usd,
        [TRANSACTIONS_TABLE],
        transactions.DAILY_USD_SALES,
    ),
    "stream_listing_state": (
        listings.track_state,
        [schemas.LISTING_UPDATES],
        listings.LISTING_STATE,
    ),
    "stream_price_cut_alerts": (
        listings.alert_price_cuts,
        [schemas.LISTING_UPDATES],
        listings.PRICE_CUTS,
    ),
    "stream_listing_deal_match": (
        listings.match_deals,
        [schemas.STG_LISTINGS, TRANSACTIONS_TABLE],
        listings.LISTING_DEAL_PAIRS,
    ),
}


def get_static_inputs(spark, input_dir: str, job_name: str) -> list:
    if job_name == "stream_fact_load":
        return [StarSchemaBuilder(StagingTables.from_folder(spark, input_dir)).lookups]
    if job_name == "stream_usd_sales":
        return [
            forward_fill_rates(
                deduplicate_usd_rates(
                    read_table(spark, input_dir, schemas.STG_CURRENCY)
                )
            )
        ]
    return []


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_with_failures_before_and_after_publish(
    spark, messy_dir, warehouse, tmp_path, name
):
    build_job, sources, target = JOBS[name]
    is_first_batch = col("stg_id") < 1000
    is_last_batch = col("stg_id") > 2**40 + 90_000

    def append_source_rows(condition) -> None:
        for source in sources:
            read_table(spark, messy_dir, source).filter(condition).write.parquet(
                str(tmp_path / source.name), "append"
            )

    append_source_rows(is_first_batch)
    streams = (
        spark.readStream.schema(source.ddl).parquet(str(tmp_path / source.name))
        for source in sources
    )
    job = build_job(*streams, *get_static_inputs(spark, messy_dir, name))
    with pytest.raises(StreamingQueryException, match="before publishing"):
        fail_before_publish(job).catch_up(warehouse)
    assert warehouse.read(target).isEmpty()
    job.catch_up(warehouse)

    append_source_rows(~is_first_batch & ~is_last_batch)
    with pytest.raises(StreamingQueryException, match="after publishing"):
        job.catch_up(FailAfterPublish(spark, warehouse.root))

    append_source_rows(is_last_batch)
    job.catch_up(warehouse)
    assert_matches_sql(
        warehouse.read(target).drop("dwh_insert_date"), statement(name), messy_dir
    )


def test_price_cut_alerts_fail_on_out_of_order_update(spark, warehouse, tmp_path):
    history_df = frame(
        spark,
        schemas.LISTING_UPDATES,
        [listing(price_local="9"), listing(price_local="5")],
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        backfill(
            listings.alert_price_cuts,
            [history_df],
            [str(tmp_path)],
            -col("stg_id"),
            warehouse,
            deliveries=2,
        )
    assert warehouse.read(listings.PRICE_CUTS).isEmpty()


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, warehouse, tmp_path):
    warehouse.apply_once(
        BatchId(transactions.WEEKLY_SALES.name, 7), lambda release: None
    )
    history_df = frame(spark, schemas.STG_TRANSACTIONS, [transaction()])
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        backfill(
            transactions.total_by_week,
            [history_df],
            [str(tmp_path)],
            col("stg_id"),
            warehouse,
        )


def test_listing_state_is_independent_of_arrival_order(
    spark, messy_dir, warehouse, tmp_path
):
    history_df = read_table(spark, messy_dir, schemas.LISTING_UPDATES)
    backfill(
        listings.track_state,
        [history_df],
        [str(tmp_path)],
        F.hash("stg_id"),
        warehouse,
        deliveries=4,
    )
    assert_matches_sql(
        warehouse.read(listings.LISTING_STATE),
        statement("stream_listing_state"),
        messy_dir,
    )


def test_fact_stream_matches_batch_rejects_and_logs_each_micro_batch(
    spark, messy_dir, warehouse, tmp_path
):
    builder = StarSchemaBuilder(StagingTables.from_folder(spark, messy_dir))
    build_job = partial(transactions.load_facts, lookups=builder.lookups)
    backfill(
        build_job,
        [builder.staging.transactions],
        [str(tmp_path)],
        -col("stg_id"),
        warehouse,
    )
    rejected_df = builder.rows(schemas.REJECTED_TRANSACTIONS)
    assert_same_rows(warehouse.read(transactions.STREAMED_REJECTS), rejected_df)
    batch_ids, loaded_counts, rejected_counts = zip(
        *values(
            warehouse.read(transactions.FACT_BATCH_LOG),
            "batch_id",
            "rows_loaded",
            "rows_rejected",
        ),
        strict=True,
    )
    assert (batch_ids, sum(loaded_counts), sum(rejected_counts)) == (
        (0, 1, 2),
        builder.rows(schemas.FACT_SALES).count(),
        rejected_df.count(),
    )


def test_deal_is_marked_late_from_day_31(spark, warehouse, tmp_path):
    rows = [
        transaction(load_date=at("2024-04-01", microseconds=-1)),
        transaction(load_date=at("2024-04-01")),
    ]
    backfill(
        transactions.total_by_week,
        [frame(spark, schemas.STG_TRANSACTIONS, rows)],
        [str(tmp_path)],
        col("stg_id"),
        warehouse,
    )
    assert values(
        warehouse.read(transactions.WEEKLY_SALES), "deals", "total_value", "late_deals"
    ) == [(1, 200_000.0, 1)]
    assert values(warehouse.read(transactions.LATE_DEALS), "stg_id") == [2]


def test_deal_join_window_is_inclusive_with_reversed_arrival_order(
    spark, warehouse, tmp_path
):
    offsets = [(-30, -1), (-30, 0), (180, 0), (180, 1)]
    deals = [
        transaction(load_date=at("2024-06-01", days=days, microseconds=micros))
        for days, micros in offsets
    ]
    history_dfs = [
        frame(spark, schemas.STG_LISTINGS, [listing(load_date=at("2024-06-01"))]),
        frame(spark, schemas.STG_TRANSACTIONS, deals),
    ]
    source_dirs = [str(tmp_path / "listings"), str(tmp_path / "deals")]
    backfill(
        listings.match_deals,
        history_dfs,
        source_dirs,
        -unix_micros("load_date"),
        warehouse,
    )
    assert values(warehouse.read(listings.LISTING_DEAL_PAIRS), "deal_stg_id") == [2, 3]


def test_landed_files_are_staged_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    def write_and_ingest_file(file_name: str, text: str) -> None:
        (tmp_path / file_name).write_text(text)
        build_staging_job(
            read_landing_stream(spark, str(tmp_path)), TRANSACTIONS
        ).catch_up(warehouse)

    write_and_ingest_file(
        "a.csv",
        to_delimited_text(
            TRANSACTIONS, [transaction(), transaction(), transaction(agent_id="1,2")]
        ),
    )
    write_and_ingest_file("header only.csv", to_delimited_text(TRANSACTIONS, []))
    write_and_ingest_file(
        "b.csv",
        "\n"
        + to_delimited_text(TRANSACTIONS, [transaction(transaction_id="101")]).split(
            "\n"
        )[1],
    )
    staging_table = streaming_staging_table(TRANSACTIONS)
    assert values(
        warehouse.read(staging_table), "source_file", "line_no", "transaction_id"
    ) == [
        ("a.csv", 2, "100"),
        ("a.csv", 3, "100"),
        ("b.csv", 2, "101"),
    ]
    assert values(
        warehouse.read(schemas.quarantine_table(staging_table.name)),
        "source_file",
        "line_no",
        "reason",
    ) == [("a.csv", 4, "ragged")]
