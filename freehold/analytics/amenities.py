"""Amenity analytics: asking-price premiums and frequent itemsets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from freehold.functions.cleaning import amenity_set
from freehold.operators.execution import materialize
from freehold.operators.joins import lookup
from freehold.operators.validation import filter_required

# Width of a magnitude band in powers of two. Each band is summed separately; doubles span fewer than 140 bands.
_BAND_DOUBLINGS = 16


def compute_amenity_premiums(homes: DataFrame) -> DataFrame:
    """Compute each amenity's frequency and the mean asking price per square metre with and without it, by currency.

    The "without" total is the currency total minus the amenity total. The subtraction is done per
    magnitude band, so that an extreme outlier cannot cause catastrophic cancellation.
    """
    price_per_sqm = col("asking_price") / col("size_sqm")
    # Also count every home under a null amenity to get the currency totals in the same pass.
    amenities_with_null = array_append(
        amenity_set("amenities"), lit(None).cast("string")
    )
    amenity_stats = materialize(
        filter_required(
            homes, not_null=["asking_price", "size_sqm"], not_blank=["currency_code"]
        )
        .select(
            "currency_code",
            price_per_sqm.alias("per_sqm"),
            explode(amenities_with_null).alias("amenity"),
        )
        .groupBy(
            "currency_code",
            "amenity",
            floor(log2(1 + col("per_sqm")) / _BAND_DOUBLINGS).alias("band"),
        )
        .agg(count("*").alias("listings"), F.sum("per_sqm").alias("total"))
        .groupBy("currency_code", "amenity")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("total").alias("total"),
            map_from_entries(
                collect_list(struct("band", struct("listings", "total")))
            ).alias("bands"),
        )
    )
    currency_totals = amenity_stats.filter(isnull("amenity")).select(
        "currency_code",
        col("listings").alias("all_listings"),
        col("bands").alias("all_bands"),
    )

    def subtract_amenity_total(
        _: Column, currency_band: Column, amenity_band: Column
    ) -> Column:
        remainder = currency_band["total"] - coalesce(amenity_band["total"], lit(0.0))
        return when(
            amenity_band["listings"] == currency_band["listings"], 0.0
        ).otherwise(remainder)

    band_remainders = map_values(
        map_zip_with("all_bands", "bands", subtract_amenity_total)
    )
    total_without = aggregate(band_remainders, lit(0.0), lambda acc, x: acc + x)
    return lookup(
        amenity_stats.filter(isnotnull("amenity")), currency_totals, ["currency_code"]
    ).select(
        "currency_code",
        "amenity",
        "listings",
        (col("listings") / col("all_listings")).alias("listing_share"),
        (col("total") / col("listings")).alias("avg_with"),
        try_divide(total_without, col("all_listings") - col("listings")).alias(
            "avg_without"
        ),
    )


def find_frequent_itemsets(homes: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Find sets of two or more amenities shared by at least ``min_support_pct`` percent of homes with amenities.

    A set must occur in at least two homes. ``lift`` is its support over the support expected under independence.
    """
    baskets = materialize(homes.select(amenity_set("amenities").alias("items"))).filter(
        size("items") > 0
    )
    basket_count = baskets.count()
    min_count = max(2, -(-basket_count * min_support_pct // 100))
    # FP-growth uses ceil(support * count) as its threshold; subtracting 0.5 guards against rounding error.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = materialize(
        FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    ).filter(col("freq") >= min_count)

    support = col("freq") / basket_count
    item_supports = itemsets.filter(size("items") == 1).select(
        get("items", 0).alias("amenity"), support.alias("own_share")
    )
    bundle_items = itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), "|").alias("bundle"),
        size("items").alias("bundle_size"),
        "freq",
        explode("items").alias("amenity"),
    )
    return (
        lookup(bundle_items, item_supports, ["amenity"])
        .groupBy("bundle", "bundle_size", "freq")
        .agg((support / product("own_share")).alias("lift"))
        .withColumnRenamed("freq", "listings")
    )
