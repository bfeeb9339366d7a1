"""Incremental loads produce the same tables regardless of how deliveries are split, ordered or replayed."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from freehold import schemas
from freehold.crosscheck import statement
from freehold.incremental import dollars, parking, properties, rosters, transactions
from freehold.operators.deliveries import build_delivery_filters
from freehold.sources.tables import read_table
from freehold.sources.warehouse import BatchId
from tests.compare import assert_matches_sql
from tests.rows import agent, at, frame, listing, staging, transaction, values


@pytest.mark.parametrize("deliveries", [1, 5])
def test_property_upsert_is_independent_of_batch_boundaries(
    spark, messy_dir, warehouse, deliveries
):
    warehouse.apply_once(
        BatchId("seed"),
        partial(
            properties.seed_properties,
            read_table(spark, messy_dir, schemas.STG_LISTINGS),
        ),
    )
    updates_df = read_table(spark, messy_dir, schemas.LISTING_UPDATES)
    for batch_number, condition in [
        *enumerate(build_delivery_filters(updates_df, col("stg_id"), deliveries))
    ] * 2:
        warehouse.apply_once(
            BatchId(f"delivery {batch_number}"),
            partial(properties.upsert_properties, updates_df.filter(condition)),
        )
    assert_matches_sql(
        warehouse.read(properties.CURRENT_PROPERTIES),
        statement("upsert_dim_property"),
        messy_dir,
    )


def test_upsert_advances_update_date_only_when_values_change(spark, warehouse):
    seed_rows = [listing(property_id=key, load_date=at("2025-01-01")) for key in "12"]
    warehouse.apply_once(
        BatchId("seed"),
        partial(
            properties.seed_properties, frame(spark, schemas.STG_LISTINGS, seed_rows)
        ),
    )
    updates = [
        listing(property_id="9", load_date=at("2026-01-01")),
        listing(property_id="5", load_date=at("2026-01-02")),
        listing(price_local="1", property_type=" Loft", load_date=at("2026-01-03")),
        listing(bedrooms="many", load_date=at("2026-01-04")),
        listing(property_id="2", status=None, load_date=at("2026-01-05")),
        listing(property_id="2", load_date=at("2026-01-06")),
        listing(property_id="2", load_date=at("2026-01-07")),
    ]
    warehouse.apply_once(
        BatchId("updates"),
        partial(
            properties.upsert_properties, frame(spark, schemas.LISTING_UPDATES, updates)
        ),
    )
    properties_df = warehouse.read(properties.CURRENT_PROPERTIES)
    assert values(properties_df, "property_key", "property_id", "dwh_update_date") == [
        (1, 1, at("2025-01-01")),
        (2, 2, at("2026-01-06")),
        (3, 9, at("2026-01-01")),
        (4, 5, at("2026-01-02")),
    ]
    assert values(
        warehouse.read(properties.REJECTED_UPDATES), "bedrooms", "reason"
    ) == [("many", "malformed_number")]


def test_merging_latest_roster_is_idempotent(spark, messy_dir, warehouse):
    snapshots_df = read_table(spark, messy_dir, schemas.AGENT_SNAPSHOTS)
    rosters.sync_rosters(snapshots_df, warehouse)
    version = warehouse.version
    rosters.sync_rosters(snapshots_df, warehouse)
    assert warehouse.version == version

    latest_date = rosters.list_snapshot_dates(snapshots_df)[-1]
    with warehouse.release() as release:
        rosters.merge_roster(
            snapshots_df.filter(col("snapshot_date") == latest_date),
            latest_date,
            release,
        )
    assert_matches_sql(
        warehouse.read(rosters.SYNCED_AGENTS), statement("sync_dim_agent"), messy_dir
    )


def test_transaction_merge_handles_out_of_order_and_duplicate_deliveries(
    spark, messy_dir, warehouse
):
    history_df = read_table(spark, messy_dir, schemas.STG_TRANSACTIONS)
    conditions = build_delivery_filters(history_df, F.hash("stg_id"), 4)
    for batch_number in (3, 0, 3, 2, 1, 0):
        warehouse.apply_once(
            BatchId(f"delivery {batch_number}"),
            partial(
                transactions.restate_months, history_df.filter(conditions[batch_number])
            ),
        )
    assert_matches_sql(
        warehouse.read(transactions.CURRENT_DEALS),
        statement("merge_transaction_corrections"),
        messy_dir,
    )
    assert_matches_sql(
        warehouse.read(transactions.MONTHLY_TOTALS),
        statement("monthly_totals_incremental"),
        messy_dir,
    )


def test_correction_rewrites_only_affected_months_and_drops_empty_ones(
    spark, warehouse
):
    def apply_delivery(batch_name: str, *rows: dict) -> set[str]:
        warehouse.apply_once(
            BatchId(batch_name),
            partial(
                transactions.restate_months,
                frame(spark, schemas.STG_TRANSACTIONS, rows),
            ),
        )
        return set(warehouse.folders(transactions.MONTHLY_TOTALS))

    folders_before = apply_delivery(
        "first",
        transaction(),
        transaction(transaction_id="101", transaction_date="2024-05-09"),
    )
    folders_after = apply_delivery(
        "second",
        transaction(stg_id=3, transaction_date="2024-04-02", sale_price_local="5"),
    )
    assert values(
        warehouse.read(transactions.MONTHLY_TOTALS), "month_start", "max_price"
    ) == [
        (date(2024, 4, 1), 5.0),
        (date(2024, 5, 1), 200_000.0),
    ]
    assert [folder[-10:] for folder in folders_before & folders_after] == ["2024-05-01"]


def test_deal_is_parked_until_late_arriving_listing_and_agent_are_loaded(
    spark, warehouse
):
    deliveries = [
        staging(spark, [], [transaction(load_date=at("2024-03-02"))], []),
        staging(spark, [listing(load_date=at("2024-03-05"))], [], []),
        staging(
            spark,
            [listing(load_date=at("2024-03-20"))],
            [],
            [agent(load_date=at("2024-03-09"))],
        ),
        staging(spark, [], [], [agent(load_date=at("2024-04-01"))]),
    ]
    states = []
    for batch_number, delivery in enumerate(deliveries):
        warehouse.apply_once(
            BatchId("deliveries", batch_number), partial(parking.load_or_park, delivery)
        )
        states += values(parking.build_replay_report(warehouse), "state", "days_parked")
    assert states == [
        ("parked", None),
        ("parked", None),
        ("replayed", 7),
        ("replayed", 7),
    ]


def test_single_row_merge_into_large_table_writes_one_row(spark, warehouse):
    single_row_df = frame(spark, schemas.STG_TRANSACTIONS, [transaction()])
    history_df = single_row_df.withColumn(
        "transaction_id", explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    )
    for batch_name, delivery_df in (
        ("history", history_df),
        ("correction", single_row_df.withColumn("stg_id", lit(2))),
    ):
        warehouse.apply_once(
            BatchId(batch_name), partial(transactions.merge_deals, delivery_df)
        )
    table = transactions.CURRENT_DEALS
    assert [
        warehouse.scan(table, [folder]).count() for folder in warehouse.folders(table)
    ] == [100_000, 1]
    assert values(
        warehouse.read(table).groupBy("deliveries").count(), "deliveries", "count"
    ) == [(1, 99_999), (2, 1)]


def test_new_exchange_rate_restates_only_affected_deals(spark, warehouse):
    def make_rate(
        stg_id: int, fetch_date: str, rate_to_base: float, load_date: str
    ) -> dict:
        gbp_rate = {
            "base_currency": "USD",
            "target_currency": " gbp",
            "rate_to_base": rate_to_base,
        }
        return gbp_rate | {
            "stg_id": stg_id,
            "fetch_date": date.fromisoformat(fetch_date),
            "load_date": at(load_date),
        }

    deals = [
        transaction(transaction_date=f"2024-0{month}-10") for month in (1, 2, 3, 4, 5)
    ]
    deliveries = [
        (
            deals,
            [
                make_rate(1, "2024-02-11", 0.5, "2024-02-12"),
                make_rate(2, "2024-05-10", 0.8, "2024-05-11"),
            ],
        ),
        # This rate has the same load timestamp as the deals, but arrives in the next batch.
        ([], [make_rate(3, "2024-04-01", 0.4, "2024-06-01")]),
        (
            [],
            [
                make_rate(4, "2024-01-11", 0.1, "2024-07-01"),
                make_rate(5, "2024-05-10", 1.0, "2024-07-01"),
            ],
        ),
    ]
    for batch_number, (deal_rows, rate_rows) in [*enumerate(deliveries)] * 2:
        delivery = frame(spark, schemas.STG_TRANSACTIONS, deal_rows), frame(
            spark, schemas.STG_CURRENCY, rate_rows
        )
        warehouse.apply_once(
            BatchId("deliveries", batch_number),
            partial(dollars.book_and_restate, *delivery),
        )
    table = dollars.BOOKED_DEALS
    report_df = dollars.build_restatement_report(warehouse.read(table))
    assert values(report_df, "booked_usd", "final_usd", "state", by="stg_id") == [
        (None, None, "unconverted"),
        (None, 2_000_000.0, "filled"),
        (400_000.0, 400_000.0, "unchanged"),
        (500_000.0, 500_000.0, "unchanged"),
        (250_000.0, 200_000.0, "restated"),
    ]
    assert [
        warehouse.scan(table, [folder]).count() for folder in warehouse.folders(table)
    ] == [5, 1, 2]
