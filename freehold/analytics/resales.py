"""Post-purchase analytics: resale pairs, the repeat-sales price index and rental yields."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, ln, struct, trunc

from freehold.functions.dates import year_number
from freehold.operators.dedup import last_per_key
from freehold.operators.execution import materialize
from freehold.operators.joins import lookup
from freehold.operators.ordered import asof_join, ordered_groups
from freehold.operators.quantiles import exact_quantiles
from freehold.operators.validation import filter_required
from freehold.star.records import RENT, SALE

# Prices are only comparable within one property and currency.
_PROPERTY_KEYS = ["property_id", "currency_code"]


def _filter_by_type(deals: DataFrame, transaction_type: str) -> DataFrame:
    valid_deals = filter_required(
        deals, not_null=["property_id"], not_blank=["currency_code"]
    )
    return valid_deals.filter(col("transaction_type") == transaction_type)


def build_resale_pairs(deals: DataFrame) -> DataFrame:
    """Pair each sale with the property's previous sale, after deduplicating transactions to their latest version."""
    sale_versions = filter_required(
        _filter_by_type(deals, SALE), not_null=["transaction_id"]
    ).select(
        "transaction_id",
        "stg_id",
        *_PROPERTY_KEYS,
        col("transaction_date").alias("sale_date"),
        col("sale_price_local").alias("sale_price"),
    )
    sales = materialize(
        last_per_key(sale_versions, ["transaction_id"], ["stg_id"]).drop(
            "transaction_id"
        )
    )
    return (
        ordered_groups(sales, _PROPERTY_KEYS, ["sale_date", "stg_id"])
        .previous("before", struct("sale_date", "sale_price"))
        .rows.filter(isnotnull("before"))
        .select(
            "stg_id",
            *_PROPERTY_KEYS,
            col("before.sale_date").alias("previous_date"),
            "sale_date",
            col("before.sale_price").alias("previous_price"),
            "sale_price",
            datediff("sale_date", "before.sale_date").alias("holding_days"),
            (col("sale_price") / col("before.sale_price")).alias("price_ratio"),
        )
    )


def compute_price_index(resale_pairs: DataFrame) -> DataFrame:
    """Compute the quarterly Bailey-Muth-Nourse (1963) repeat-sales index per currency, with first quarter = 100.

    Least squares needs only the count and total log gain for each pair of quarters. Spark aggregates to
    that grain, so the solver gets a few hundred rows per currency at any data size. Quarters not
    connected to the first through resale pairs cannot be estimated and are omitted.
    """

    def fit_index(quarter_pairs: pd.DataFrame) -> pd.DataFrame:
        quarters = pd.Index(sorted({*quarter_pairs["bought"], *quarter_pairs["sold"]}))
        design_matrix = np.zeros((len(quarter_pairs), len(quarters)))
        design_matrix[
            np.arange(len(quarter_pairs)), quarters.get_indexer(quarter_pairs["sold"])
        ] = 1
        design_matrix[
            np.arange(len(quarter_pairs)), quarters.get_indexer(quarter_pairs["bought"])
        ] = -1
        normal_matrix = design_matrix.T @ (
            design_matrix * quarter_pairs[["pairs"]].to_numpy()
        )
        rhs = design_matrix.T @ quarter_pairs["log_gain"].to_numpy()

        is_connected = np.arange(len(quarters)) == 0
        for _ in quarters:
            is_connected = (normal_matrix[is_connected] != 0).any(axis=0)
        free_indices = np.flatnonzero(is_connected)[1:]
        log_levels = np.linalg.solve(
            normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
        )
        return pd.DataFrame(
            {
                "currency_code": quarter_pairs["currency_code"].iloc[0],
                "quarter_start": quarters[is_connected],
                "index_value": 100 * np.exp([0, *log_levels]),
                "pairs": normal_matrix.diagonal()[is_connected].astype("int64"),
            }
        )

    return (
        resale_pairs.groupBy(
            "currency_code",
            trunc("previous_date", "quarter").alias("bought"),
            trunc("sale_date", "quarter").alias("sold"),
        )
        .agg(
            count("*").alias("pairs"),
            F.sum(ln("sale_price") - ln("previous_price")).alias("log_gain"),
        )
        .filter(col("bought") != col("sold"))
        .groupBy("currency_code")
        .applyInPandas(
            fit_index,
            "currency_code string, quarter_start date, index_value double, pairs bigint",
        )
    )


def compute_rental_yields(deals: DataFrame) -> DataFrame:
    """Compute the exact median gross yield (annual rent / latest purchase price) per currency and year."""
    columns = ["stg_id", *_PROPERTY_KEYS, "transaction_date", "sale_price_local"]
    rentals, purchases = (
        _filter_by_type(deals, deal_type).select(*columns) for deal_type in (RENT, SALE)
    )
    yields = materialize(
        asof_join(
            rentals, purchases, _PROPERTY_KEYS, "transaction_date", ties=["stg_id"]
        ).select(
            "currency_code",
            year_number("transaction_date").alias("year_number"),
            (col("sale_price_local") / col("latest.sale_price_local")).alias(
                "gross_yield"
            ),
        )
    )
    group_keys = ["currency_code", "year_number"]
    counts = yields.groupBy(*group_keys).agg(
        count("*").alias("rentals"), count("gross_yield").alias("with_purchase")
    )
    medians = exact_quantiles(yields, group_keys, "gross_yield", {"median_yield": 0.5})
    return lookup(counts, medians.drop("observations"), group_keys)
