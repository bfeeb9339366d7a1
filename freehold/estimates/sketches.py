"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from freehold.functions.dates import month_start, year_number
from freehold.functions.parsing import has_text
from freehold.schemas import Table

MONTHLY_SKETCHES = Table(
    "monthly_id_sketches",
    {
        "country_code": "string",
        "month_start": "date",
        "deals": "bigint",
        "properties": "binary",
        "agents": "binary",
    },
)

# 2**15 registers give a standard error of 0.6% in about 16 kB.
_HLL_BITS = 15

# A frequent-items sketch of n keys has an error of at most 3.5 / n of the row count. Tracking this many keys per
# possible heavy hitter keeps the error below a quarter of the minimum share. Spark tracks at most a million keys.
_TRACKED_KEYS_PER_HEAVY_HITTER = 15
_MAX_TRACKED_KEYS = 1_000_000

# Sketches are first merged into this many groups, so no task receives a sketch from every input partition.
_MERGE_GROUPS = 64


def build_monthly_sketches(deals: DataFrame) -> DataFrame:
    """Count deals and build HyperLogLog sketches of property and agent ids per country and month."""
    return (
        deals.filter(has_text("country_code"))
        .groupBy("country_code", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("deals"),
            hll_sketch_agg("property_id", _HLL_BITS).alias("properties"),
            hll_sketch_agg("agent_id", _HLL_BITS).alias("agents"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Cube deal counts and estimated distinct ids by country and year. A null grouping key means all values."""

    def estimate_distinct(col_name: str) -> Column:
        # A self-union makes the estimate independent of input order, so equal sets get equal estimates.
        merged_sketch = hll_union_agg(col_name)
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias(
            col_name
        )

    return (
        sketches.withColumn("year_number", year_number("month_start"))
        .cube("country_code", "year_number")
        .agg(
            F.sum("deals").alias("deals"),
            estimate_distinct("properties"),
            estimate_distinct("agents"),
        )
    )


def estimate_price_quantiles(deals: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 prices per currency, type and year. Each is an observed price within ``rank_error``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "sale_price_local", list(quantiles.values()), int(1 / rank_error)
    )
    return deals.groupBy(
        "currency_code",
        "transaction_type",
        year_number("transaction_date").alias("year_number"),
    ).agg(
        count("*").alias("deals"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = 0.0015
) -> DataFrame:
    """Return the values of each named key that account for an estimated ``min_share`` or more of its non-null rows.

    A single pass builds one frequent-items sketch per key, sized for ``min_share``. Only the sketches are
    shuffled, rather than every distinct value.
    """
    if min_share * _MAX_TRACKED_KEYS < _TRACKED_KEYS_PER_HEAVY_HITTER:
        raise ValueError(
            f"No sketch can find keys with a share of only {min_share}; count them exactly."
        )
    key_map = create_map(
        *(item for name, key in keys.items() for item in (lit(name), key))
    )
    max_tracked = lit(round(_TRACKED_KEYS_PER_HEAVY_HITTER / min_share))
    top_k = lit(int(2 / min_share))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.select(explode(key_map).alias("column_name", "key_id"))
        .filter(isnotnull("key_id"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col("key_id"), max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(
            "column_name", inline("top").alias("key_id", "estimated_rows"), "total_rows"
        )
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )
