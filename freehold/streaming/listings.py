"""Streaming jobs over listings.

State is kept in warehouse tables rather than Spark's state store. The state store shuffles all rows
for a key to one task, whereas a batch merge can pre-aggregate or split a skewed property key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    unix_micros,
)

from freehold.functions.dates import MICROS_PER_DAY
from freehold.operators.dedup import last_per_key
from freehold.operators.execution import run_in_parallel, materialize
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import filter_to_batch_keys, salted_join
from freehold.operators.ordered import ordered_groups
from freehold.operators.validation import filter_required
from freehold.schemas import Table
from freehold.sources.warehouse import Release
from freehold.star.records import parse_listings, valid_deals
from freehold.streaming.job import StreamJob

LISTING_STATE = Table(
    "listing_state",
    {
        "property_id": "bigint",
        "stg_id": "bigint",
        "asking_price": "double",
        "status": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "updates": "bigint",
    },
    merge_keys=("property_id",),
)
LAST_PRICES = Table(
    "last_asking_prices",
    {
        "property_id": "bigint",
        "currency_code": "string",
        "stg_id": "bigint",
        "new_price": "double",
        "cut_no": "bigint",
    },
    merge_keys=("property_id", "currency_code"),
)
PRICE_CUTS = Table(
    "price_cut_alerts",
    {
        "stg_id": "bigint",
        "property_id": "bigint",
        "currency_code": "string",
        "load_date": "timestamp",
        "previous_price": "double",
        "new_price": "double",
        "cut_no": "bigint",
    },
)
MATCH_EVENTS = Table(
    "listing_deal_events",
    {
        "is_deal": "boolean",
        "stg_id": "bigint",
        "property_id": "bigint",
        "load_micros": "bigint",
        "price": "double",
        "period": "bigint",
    },
    partition_by=("period",),
)
LISTING_DEAL_PAIRS = Table(
    "listing_deal_pairs",
    {
        "listing_stg_id": "bigint",
        "deal_stg_id": "bigint",
        "property_id": "bigint",
        "asking_price": "double",
        "deal_price": "double",
    },
)


def track_state(listings: DataFrame) -> StreamJob:
    """Build a job that upserts each property's latest asking price and status.

    An out-of-order row only affects ``updates`` and ``first_seen``.
    """

    def get_latest_state(df: DataFrame) -> DataFrame:
        aggregations = {"first_seen": F.min("first_seen"), "updates": F.sum("updates")}
        return last_per_key(
            df, LISTING_STATE.merge_keys, ["last_seen", "stg_id"], **aggregations
        )

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        incoming_df = materialize(get_latest_state(batch_df))
        existing_df = filter_to_batch_keys(
            release.read(LISTING_STATE), incoming_df, LISTING_STATE.merge_keys
        )
        release.append(
            LISTING_STATE, get_latest_state(union_all([existing_df, incoming_df]))
        )

    updates_df = parse_listings(listings).withColumn("updates", lit(1))
    column_mapping = dict.fromkeys(("first_seen", "last_seen"), "load_date")
    return StreamJob(
        LISTING_STATE.name,
        conform_to_schema(updates_df, LISTING_STATE, mapping=column_mapping),
        load_batch,
    )


def alert_price_cuts(listings: DataFrame) -> StreamJob:
    """Build a job that appends an alert when a price is below the property's previous one in the same currency.

    The last stored price must sort before the property's rows in each batch. An older row would
    invalidate alerts that were already emitted, so it fails the job with a ``ValueError``.
    """
    keys = LAST_PRICES.merge_keys
    is_price_cut = col("new_price") < col("previous_price")

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        incoming_df = materialize(batch_df)
        existing_df = filter_to_batch_keys(
            release.read(LAST_PRICES), incoming_df, keys
        ).withColumnRenamed("cut_no", "earlier_cuts")
        price_history_df = materialize(
            ordered_groups(union_all([existing_df, incoming_df]), keys, ["stg_id"])
            .previous("previous_price", col("new_price"))
            .running_sum(
                "cut_no", coalesce("earlier_cuts", is_price_cut.cast("bigint"))
            )
            .rows
        )
        for row in price_history_df.filter(
            isnotnull("earlier_cuts") & isnotnull("previous_price")
        ).take(1):
            raise ValueError(
                f"A price of property {row.property_id} came out of order, after stg_id {row.stg_id}."
            )
        run_in_parallel(
            release.warehouse.spark,
            lambda: release.append(PRICE_CUTS, price_history_df.filter(is_price_cut)),
            lambda: release.append(
                LAST_PRICES,
                last_per_key(
                    conform_to_schema(price_history_df, LAST_PRICES), keys, ["stg_id"]
                ),
            ),
        )

    valid_df = filter_required(
        parse_listings(listings), not_null=["asking_price"], not_blank=["currency_code"]
    )
    prices_df = valid_df.select(
        *keys, "stg_id", "load_date", col("asking_price").alias("new_price")
    )
    return StreamJob(PRICE_CUTS.name, prices_df, load_batch)


def match_deals(
    listings: DataFrame,
    transactions: DataFrame,
    days_before: int = 30,
    days_after: int = 180,
) -> StreamJob:
    """Build a job that joins listings to deals for the same property staged within the given window of days.

    Each pair is appended by the batch in which its second row arrives. Events never expire, so either stream
    may lag the other indefinitely; a batch reads only the stored events within the window of its time range.
    """
    before_micros = days_before * MICROS_PER_DAY
    after_micros = days_after * MICROS_PER_DAY

    def to_events(df: DataFrame, is_deal: bool, price_col: str) -> DataFrame:
        micros = unix_micros("load_date")
        events_df = df.withColumns(
            {
                "is_deal": lit(is_deal),
                "load_micros": micros,
                "period": _time_partition(micros),
            }
        )
        return conform_to_schema(
            events_df, MATCH_EVENTS, mapping={"price": price_col}
        ).filter(isnotnull("property_id"))

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        existing_df = release.read(MATCH_EVENTS)
        incoming_df = release.append(MATCH_EVENTS, batch_df)
        min_micros, max_micros = incoming_df.agg(
            F.min("load_micros"), F.max("load_micros")
        ).first()
        if min_micros is not None:
            bounds = lit(min_micros - max(before_micros, after_micros)), lit(
                max_micros + max(before_micros, after_micros)
            )
            candidates_df = existing_df.filter(
                col("period").between(*map(_time_partition, bounds))
                & col("load_micros").between(*bounds)
            )
            pair_dfs = [
                _join_listing_deal_events(
                    incoming_df,
                    union_all([candidates_df, incoming_df]),
                    before_micros,
                    after_micros,
                ),
                _join_listing_deal_events(
                    candidates_df, incoming_df, before_micros, after_micros
                ),
            ]
            release.append(LISTING_DEAL_PAIRS, union_all(pair_dfs))

    event_dfs = [
        to_events(parse_listings(listings), is_deal=False, price_col="asking_price"),
        to_events(
            valid_deals(transactions), is_deal=True, price_col="sale_price_local"
        ),
    ]
    return StreamJob(LISTING_DEAL_PAIRS.name, union_all(event_dfs), load_batch)


def _time_partition(micros: Column) -> Column:
    """Return the 180-day partition for an event timestamp in epoch microseconds."""
    return floor(micros / (180 * MICROS_PER_DAY))


def _join_listing_deal_events(
    listing_events_df: DataFrame,
    deal_events_df: DataFrame,
    before_micros: int,
    after_micros: int,
) -> DataFrame:
    """Range join listings to deals on property and time bucket. Bucketing limits the fan-out of skewed properties."""

    def time_bucket(micros: Column) -> Column:
        return floor(micros / max(before_micros + after_micros, 1))

    window_start = col("listed_at") - before_micros
    window_end = col("listed_at") + after_micros
    listings_df = (
        listing_events_df.filter(~col("is_deal"))
        .selectExpr(
            "property_id",
            "stg_id AS listing_stg_id",
            "load_micros AS listed_at",
            "price AS asking_price",
        )
        .withColumn(
            "slot",
            explode(sequence(time_bucket(window_start), time_bucket(window_end))),
        )
    )
    deals_df = (
        deal_events_df.filter("is_deal")
        .selectExpr(
            "property_id", "stg_id AS deal_stg_id", "load_micros", "price AS deal_price"
        )
        .withColumn("slot", time_bucket(col("load_micros")))
    )
    joined_df = salted_join(
        deals_df, listings_df, ["property_id", "slot"], "deal_stg_id", "listing_stg_id"
    )
    return joined_df.filter(
        col("load_micros").between(window_start, window_end)
    ).select(*LISTING_DEAL_PAIRS.columns)
