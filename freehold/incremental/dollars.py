"""Book deals in USD at the exchange rate known on arrival, and restate them when late or revised rates arrive.

A *quote* is a rate ordered by effective date and ``stg_id``. A deal uses the latest quote effective on or before
its transaction date. Each stored deal retains its quotes, so a batch only needs to check for newer ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, greatest, struct, when

from freehold.functions.dates import month_start
from freehold.operators.execution import store
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import lookup
from freehold.operators.validation import filter_without_pushdown
from freehold.schemas import Table
from freehold.sources.warehouse import Release
from freehold.star.currency import normalize_code, get_valid_rates
from freehold.star.records import valid_deals

_QUOTE_SCHEMA = "struct<effective_date: date, stg_id: bigint, rate_to_usd: double, load_date: timestamp>"

KNOWN_RATES = Table(
    "known_rates",
    {
        "currency_code": "string",
        "effective_date": "date",
        "stg_id": "bigint",
        "rate_to_usd": "double",
        "load_date": "timestamp",
    },
)
BOOKED_DEALS = Table(
    "booked_deals",
    {
        "stg_id": "bigint",
        "load_date": "timestamp",
        "transaction_date": "date",
        "currency_code": "string",
        "sale_price_local": "double",
        "booked": _QUOTE_SCHEMA,
        "booked_usd": "double",
        "final": _QUOTE_SCHEMA,
        "final_usd": "double",
    },
    merge_keys=("stg_id",),
)


def book_and_restate(
    transactions: DataFrame, staged_rates: DataFrame, release: Release
) -> None:
    """Book a batch's deals, and rewrite only the stored deals whose quotes are superseded by the batch's rates."""
    new_rates = release.append(
        KNOWN_RATES, get_valid_rates(staged_rates, ["stg_id", "load_date"])
    )
    deals = valid_deals(transactions).withColumn(
        "currency_code", normalize_code("currency_code")
    )
    upserts = [
        _update_quotes(
            conform_to_schema(deals, BOOKED_DEALS), release.read(KNOWN_RATES)
        )
    ]

    (min_effective_date,) = new_rates.agg(F.min("effective_date")).first()
    if min_effective_date:
        # This simple predicate is pushed down, so Parquet statistics can skip files of earlier deals.
        stored_deals = release.read(BOOKED_DEALS).filter(
            col("transaction_date") >= min_effective_date
        )
        requoted_deals = _update_quotes(
            stored_deals.withColumn("before", struct("booked", "final")), new_rates
        )
        upserts.append(
            filter_without_pushdown(
                requoted_deals, col("before") != struct("booked", "final")
            )
        )
    usd_amounts = {
        f"{name}_usd": col("sale_price_local") / col(f"{name}.rate_to_usd")
        for name in ("booked", "final")
    }
    release.append(BOOKED_DEALS, union_all(upserts).withColumns(usd_amounts))


def _update_quotes(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Advance ``final`` to the latest applicable quote in ``rates``, and ``booked`` to the latest known on arrival.

    The matching quote is in either the deal's transaction month or the latest earlier month with a known rate.
    Each deal therefore searches two short arrays from small lookup tables, regardless of the rate history's length.
    """
    quote = struct("effective_date", "stg_id", "rate_to_usd", "load_date")
    monthly_quotes = store(
        rates.groupBy(
            "currency_code", month_start("effective_date").alias("month")
        ).agg(
            collect_list(quote).alias("quotes"), F.min("load_date").alias("load_date")
        )
    )
    month_index = monthly_quotes.groupBy("currency_code").agg(
        collect_list(struct("month", "load_date")).alias("months")
    )
    deal_month = month_start("transaction_date")
    deals = lookup(deals, month_index, ["currency_code"])

    def get_latest_match(
        quote_col: str, array_col: str, predicate: Callable[[Column], Column]
    ) -> Column:
        known_entries = (
            F.filter(array_col, lambda entry: entry.load_date <= col("load_date"))
            if quote_col == "booked"
            else array_col
        )
        return array_max(F.filter(known_entries, predicate))

    for quote_col in ("booked", "final"):
        for month in (
            deal_month,
            get_latest_match(
                quote_col, "months", lambda entry: entry.month < deal_month
            ).month,
        ):
            candidate_quote = get_latest_match(
                quote_col,
                "quotes",
                lambda entry: entry.effective_date <= col("transaction_date"),
            )
            joined_df = lookup(
                deals.withColumn("month", month),
                monthly_quotes.drop("load_date"),
                ["currency_code", "month"],
            )
            deals = joined_df.withColumn(
                quote_col, greatest(quote_col, candidate_quote)
            ).drop("month", "quotes")
    return deals.drop("months")


def build_restatement_report(booked_deals: DataFrame) -> DataFrame:
    """Report each deal's booked and final rate and amount, and ``state``: unconverted, filled, restated or unchanged."""
    booked_rate = col("booked.rate_to_usd")
    final_rate = col("final.rate_to_usd")
    state = (
        when(final_rate.isNull(), "unconverted")
        .when(booked_rate.isNull(), "filled")
        .when(booked_rate != final_rate, "restated")
        .otherwise("unchanged")
    )
    conversion_cols = [
        booked_rate.alias("booked_rate"),
        "booked_usd",
        final_rate.alias("final_rate"),
        "final_usd",
    ]
    return booked_deals.select("stg_id", *conversion_cols, state.alias("state"))
