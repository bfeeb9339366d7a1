"""USD exchange rates and conversion of amounts at the rate effective on the transaction date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    trim,
    try_divide,
    upper,
    when,
)

from freehold.functions.dates import CALENDAR, Calendar, date_key
from freehold.functions.parsing import has_text, is_positive
from freehold.operators.dedup import last_per_key
from freehold.operators.joins import lookup
from freehold.operators.numbering import number_rows

BASE_CURRENCY = "USD"

_RATE_KEY = ["currency_code", "effective_date"]


def get_valid_rates(staged_rates: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Return each valid staged ``rate_to_usd`` (local units per USD) with its currency, date and ``extra_columns``."""
    return staged_rates.filter(
        (normalize_code("base_currency") == BASE_CURRENCY)
        & has_text("target_currency")
        & is_positive("rate_to_base")
        & isnotnull("fetch_date")
    ).select(
        *extra_columns,
        normalize_code("target_currency").alias("currency_code"),
        col("fetch_date").alias("effective_date"),
        col("rate_to_base").alias("rate_to_usd"),
    )


def deduplicate_usd_rates(
    staged_rates: DataFrame, order_by: Sequence[str] = ("stg_id",)
) -> DataFrame:
    """Return the most recently ingested valid rate for each currency and date."""
    return last_per_key(
        get_valid_rates(staged_rates, order_by), _RATE_KEY, order_by
    ).drop(*order_by)


def build_currency_dimension(rates: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Assign each USD rate a ``currency_key`` and left join its name and country from ``currency_names``."""
    return number_rows(
        rates.join(currency_names, "currency_code", "left"), _RATE_KEY, "currency_key"
    )


def forward_fill_rates(rates: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Forward-fill each rate to every ``date_key`` in the calendar until the currency's next rate.

    This turns an as-of join into an equi-join against a table that has at most one row per
    currency and calendar day, regardless of the number of deals.
    """
    next_effective_date = lead("effective_date").over(
        Window.partitionBy("currency_code").orderBy("effective_date")
    )
    intervals = rates.withColumns(
        {
            "first_day": greatest("effective_date", lit(calendar.first)),
            "last_day": least(date_sub(next_effective_date, 1), lit(calendar.last)),
        }
    )
    return (
        intervals.filter(col("first_day") <= col("last_day"))
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .select(*rates.columns, date_key("day").alias("date_key"))
    )


def with_usd_rate(
    df: DataFrame, rates_by_day: DataFrame, date_key_col: Column
) -> DataFrame:
    """Look up the rate by ``currency_code`` and date, and add ``sale_price_usd``. Both are null if no rate matches."""
    with_join_keys = df.withColumns(
        {"rate_code": normalize_code("currency_code"), "rate_day": date_key_col}
    )
    rate_lookup = rates_by_day.withColumnsRenamed(
        {"currency_code": "rate_code", "date_key": "rate_day"}
    )
    return (
        lookup(with_join_keys, rate_lookup, ["rate_code", "rate_day"])
        .drop("rate_code", "rate_day")
        .withColumn("sale_price_usd", col("sale_price_local") / col("rate_to_usd"))
    )


def convert_deals_to_usd(deals: DataFrame, rates_by_day: DataFrame) -> DataFrame:
    """Add the exchange rate and USD price to each deal."""
    return with_usd_rate(deals, rates_by_day, date_key("transaction_date"))


def convert_facts_to_usd(facts: DataFrame, rates_by_day: DataFrame) -> DataFrame:
    """Add the exchange rate, USD price and unrounded USD price per square metre (0 for size 0) to each fact row."""
    price_per_sqm = coalesce(try_divide("sale_price_usd", "size_sqm"), lit(0.0))
    converted = with_usd_rate(facts, rates_by_day, col("date_key"))
    return converted.withColumn(
        "price_per_sqm_usd", when(isnotnull("sale_price_usd"), price_per_sqm)
    )


def agent_totals_usd(converted_deals: DataFrame) -> DataFrame:
    """Aggregate deals in USD per agent id. Deals without a rate are counted but excluded from the amounts."""
    return (
        converted_deals.filter(isnotnull("agent_id"))
        .groupBy("agent_id")
        .agg(
            count("*").alias("total_deals"),
            count_if(isnull("rate_to_usd")).alias("unconverted_deals"),
            F.sum("sale_price_usd").alias("total_value_usd"),
            avg("sale_price_usd").alias("avg_deal_value_usd"),
            F.sum(col("commission_amount") / col("rate_to_usd")).alias(
                "total_commission_usd"
            ),
        )
    )


def normalize_code(col_name: str) -> Column:
    return upper(trim(col_name))
