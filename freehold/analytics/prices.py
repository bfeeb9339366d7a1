"""Price analytics: price per square metre by local market, and sale-to-asking price ratios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, unix_date, when

from freehold.functions.dates import utc_day, year_number
from freehold.functions.parsing import has_text
from freehold.operators.execution import materialize
from freehold.operators.joins import salted_lookup
from freehold.operators.ordered import asof_join
from freehold.operators.quantiles import exact_quantiles
from freehold.operators.validation import filter_required
from freehold.star.records import SALE, join_homes

MARKET_KEYS = ["city", "currency_code", "transaction_type", "year_number"]


def _add_price_per_sqm(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Join deals to homes that have a city and a size, and add ``price_per_sqm``."""
    valid_homes = filter_required(homes, not_null=["size_sqm"], not_blank=["city"])
    return join_homes(
        deals, valid_homes.select("property_id", "city", "bedrooms", "size_sqm")
    ).withColumns(
        {
            "price_per_sqm": col("sale_price_local") / col("size_sqm"),
            "year_number": year_number("transaction_date"),
        }
    )


def compute_market_percentiles(deals: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles of the price per square metre in each market."""
    unit_prices = materialize(
        _add_price_per_sqm(deals, homes).select(*MARKET_KEYS, "price_per_sqm")
    )
    percentiles = exact_quantiles(
        unit_prices, MARKET_KEYS, "price_per_sqm", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return percentiles.withColumnRenamed("observations", "deals")


def find_market_outliers(
    deals: DataFrame, homes: DataFrame, factor: float = 5, min_deals: int = 10
) -> DataFrame:
    """Find deals more than ``factor`` times above or below the exact median, in markets with ``min_deals`` or more."""
    unit_prices = materialize(
        _add_price_per_sqm(deals, homes).select("stg_id", *MARKET_KEYS, "price_per_sqm")
    )
    medians = exact_quantiles(
        unit_prices, MARKET_KEYS, "price_per_sqm", {"market_median": 0.5}
    )
    price = col("price_per_sqm")
    median = col("market_median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        salted_lookup(
            unit_prices,
            medians.filter(col("observations") >= min_deals),
            MARKET_KEYS,
            "stg_id",
            "inner",
        )
        .select("stg_id", price, median, direction.alias("direction"))
        .filter(isnotnull("direction"))
    )


def compute_trailing_benchmark(
    deals: DataFrame, homes: DataFrame, lookback_days: int = 180
) -> DataFrame:
    """Benchmark each sale against sales in the previous ``lookback_days`` with the same city, bedrooms and currency.

    Peers are pre-aggregated by day, so the rolling window holds one row per day regardless of sales volume.
    """
    peer_keys = ["city", "bedrooms", "currency_code"]
    sales = materialize(
        _add_price_per_sqm(
            deals.filter((col("transaction_type") == SALE) & has_text("currency_code")),
            homes,
        )
        .filter(isnotnull("bedrooms"))
        .select(
            "stg_id",
            *peer_keys,
            unix_date("transaction_date").alias("day"),
            "price_per_sqm",
        )
    )
    trailing_window = (
        Window.partitionBy(*peer_keys).orderBy("day").rangeBetween(-lookback_days, -1)
    )
    peer_count = F.sum("sales").over(trailing_window)
    benchmarks = (
        sales.groupBy(*peer_keys, "day")
        .agg(count("*").alias("sales"), F.sum("price_per_sqm").alias("total"))
        .select(
            *peer_keys,
            "day",
            coalesce(peer_count, lit(0)).alias("peers"),
            (F.sum("total").over(trailing_window) / peer_count).alias(
                "peer_price_per_sqm"
            ),
        )
    )
    benchmarked = salted_lookup(sales, benchmarks, [*peer_keys, "day"], "stg_id")
    return benchmarked.select("stg_id", "price_per_sqm", "peers", "peer_price_per_sqm")


def join_asking_prices(deals: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each sale to the latest asking price in the same currency staged on or before the sale date."""
    join_keys = ["property_id", "currency_code"]
    sales = deals.filter(col("transaction_type") == SALE).select(
        "stg_id",
        *join_keys,
        col("transaction_date").alias("day"),
        col("sale_price_local").alias("sale_price"),
    )
    asking_prices = filter_required(
        listings, not_null=["asking_price"], not_blank=["currency_code"]
    ).select(
        *join_keys,
        utc_day("load_date").alias("day"),
        "load_date",
        "stg_id",
        "asking_price",
    )
    return asof_join(
        sales, asking_prices, join_keys, "day", ties=["load_date", "stg_id"]
    ).select(
        "stg_id",
        "property_id",
        "sale_price",
        col("versions").alias("offers"),
        col("latest.stg_id").alias("listing_stg_id"),
        "latest.asking_price",
        (col("sale_price") / col("latest.asking_price")).alias("ratio"),
    )
