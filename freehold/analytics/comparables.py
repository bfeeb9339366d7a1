"""Comparable sales for a valuation: recent sales of other homes in the same market, nearest in size.

Joining each home to every recent sale in its market would be quadratic in a large city. The search
here is exact and does a bounded amount of work per home. A *bucket* holds the sales with the same market
and integer size; within a bucket, later sales rank first.

1. Prune each bucket's daily sales to the few that could be selected for any home.
2. For each home, find the nearest buckets with a sale in its lookback window.
3. Fetch those buckets' latest sales before the listing date with an as-of join.
4. Rank the resulting candidates for each home.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from freehold.operators.dedup import top_n_per_key
from freehold.operators.execution import materialize
from freehold.operators.frames import union_all
from freehold.operators.joins import salted_lookup
from freehold.operators.ordered import asof_join
from freehold.operators.validation import filter_required
from freehold.star.records import SALE, join_homes

# Split the lookback window into equal periods so that buckets are indexed per period rather than per day.
_PERIOD_DAYS = 73
_LOOKBACK_PERIODS = 5
LOOKBACK_DAYS = _PERIOD_DAYS * _LOOKBACK_PERIODS

# Fall back to daily indexing when a market has more uncertain (not ``sure``) buckets than this in one period.
_MAX_UNSURE_SHELVES = 300

_MARKET_KEYS = ["city", "country_code", "bedrooms"]
_SIZE_BUCKET_KEYS = [*_MARKET_KEYS, "size"]


def find_comparable_sales(
    deals: DataFrame, homes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return up to ``top_n`` sales per home from the year before its listing.

    Sales are ranked by smallest size gap, then latest date, then lowest ``stg_id``.
    """
    subject_homes = materialize(
        filter_required(
            homes, not_null=["bedrooms", "size_sqm"], not_blank=["city", "country_code"]
        ).select(
            "property_id",
            *_MARKET_KEYS,
            (col("size_sqm") - col("size_sqm") % 1).alias("size"),
            unix_date("listing_date").alias("listed"),
        )
    )
    sales = materialize(_prune_daily_sales(deals, subject_homes, top_n))
    candidate_buckets = materialize(
        _find_candidate_buckets(subject_homes.filter(isnotnull("listed")), sales, top_n)
    )

    def is_candidate(sale: Column) -> Column:
        return (sale["property_id"] != col("property_id")) & (
            sale["day"] > col("day") - LOOKBACK_DAYS
        )

    candidates = (
        asof_join(
            candidate_buckets,
            _add_latest_sales(sales, top_n),
            _SIZE_BUCKET_KEYS,
            "day",
            ties=["place"],
        )
        .select(
            "property_id",
            "size_gap",
            explode(F.filter("latest.sales", is_candidate)).alias("sale"),
        )
        .select(
            "property_id", "size_gap", "sale.day", "sale.sale_stg_id", "sale.sale_price"
        )
    )
    rank_order = ["size_gap", desc("day"), "sale_stg_id"]
    ranked = top_n_per_key(
        candidates, ["property_id"], rank_order, top_n, "comparable_rank"
    )
    return ranked.select(
        "property_id", "comparable_rank", "sale_stg_id", "sale_price", "size_gap"
    )


def _prune_daily_sales(
    deals: DataFrame, subject_homes: DataFrame, top_n: int
) -> DataFrame:
    """Keep enough sales per bucket and day that ``top_n`` remain after excluding any single property."""
    sale_deals = deals.filter(col("transaction_type") == SALE).select(
        "property_id",
        unix_date("transaction_date").alias("day"),
        "stg_id",
        col("sale_price_local").alias("sale_price"),
    )
    sales = join_homes(sale_deals, subject_homes.drop("listed")).withColumnRenamed(
        "stg_id", "sale_stg_id"
    )
    top_per_property = top_n_per_key(
        sales, ["property_id", "day"], ["sale_stg_id"], top_n
    )
    return top_n_per_key(
        top_per_property, [*_SIZE_BUCKET_KEYS, "day"], ["sale_stg_id"], 2 * top_n
    ).drop("rank")


def _add_latest_sales(sales: DataFrame, top_n: int) -> DataFrame:
    """Add a ``sales`` array of the bucket's top sales as of each row, enough to exclude any single property.

    A streak is a run of consecutive sales of one property within a bucket. The array holds the last ``top_n``
    sales, plus the last ``top_n`` of each recent streak as replacements for excluded sales.
    Pruning has already limited each bucket to ``2 * top_n`` rows per calendar day.
    """
    sale = struct("property_id", "day", "sale_stg_id", "sale_price")
    bucket_window = Window.partitionBy(*_SIZE_BUCKET_KEYS)
    ordered_window = bucket_window.orderBy("day", desc("sale_stg_id"))
    is_streak_start = (
        ~lag("property_id").over(ordered_window).eqNullSafe(col("property_id"))
    )
    streaks = (
        sales.withColumns(
            {
                "place": row_number().over(ordered_window),
                "opens": is_streak_start.cast("int"),
            }
        )
        .withColumn("streak", F.sum("opens").over(ordered_window))
        .withColumn(
            "ends_streak",
            ~lead("streak", top_n).over(ordered_window).eqNullSafe(col("streak")),
        )
    )
    # Adjacent streaks belong to different properties, so at least half remain after excluding one property.
    prior_streaks_window = bucket_window.orderBy("streak").rangeBetween(
        1 - 2 * top_n, -1
    )
    latest_sales = array_union(
        collect_list(sale).over(ordered_window.rowsBetween(1 - top_n, 0)),
        collect_list(when(col("ends_streak"), sale)).over(prior_streaks_window),
    )
    return streaks.select(
        *_SIZE_BUCKET_KEYS, "day", "place", latest_sales.alias("sales")
    )


def _find_candidate_buckets(
    subject_homes: DataFrame, sales: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per home and bucket that may contain a comparable, with the last eligible ``day``.

    ``rung`` is the running count of ``sure`` buckets in size order within a market. A comparable's ``rung``
    is always within ``top_n`` of the home's. Each window partition has one row per integer size.
    """
    period_window = Window.partitionBy(*_MARKET_KEYS, "period", "only_day")
    bucket_summary = when(
        col("has_sales"), struct("size", "sure", "first_new", "last_old")
    )
    nearby_buckets = (
        _split_uncertain_periods(_summarize_buckets_by_period(subject_homes, sales))
        .withColumn("rung", count_if("sure").over(period_window.orderBy("size")))
        .withColumn(
            "nearby",
            collect_list(bucket_summary).over(
                period_window.orderBy("rung").rangeBetween(-top_n, top_n)
            ),
        )
        .withColumn("listed", explode("listed_days"))
    )

    def with_size_gap(bucket: Column) -> Column:
        return struct(
            F.abs(bucket["size"] - col("size")).alias("size_gap"),
            bucket["size"].alias("size"),
        )

    eligible_buckets = F.filter(
        "nearby", lambda bucket: _has_recent_sale(bucket, col("listed"))
    )
    # Take two extra buckets: the home's bucket may hold only its own sales, and a smaller and a larger
    # size may tie for the last gap.
    nearest_buckets = F.slice(
        sort_array(transform(eligible_buckets, with_size_gap)), 1, top_n + 2
    )
    bucket_lookup = nearby_buckets.select(
        *_SIZE_BUCKET_KEYS, "listed", nearest_buckets.alias("nearest")
    )
    joined = salted_lookup(
        subject_homes,
        bucket_lookup,
        [*_SIZE_BUCKET_KEYS, "listed"],
        "property_id",
        "inner",
    )
    return joined.select(
        "property_id",
        *_MARKET_KEYS,
        (col("listed") - 1).alias("day"),
        inline("nearest"),
    )


def _summarize_buckets_by_period(
    subject_homes: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate the homes' ``listed_days`` and the sales in lookback range for each bucket and period.

    A bucket is ``sure`` if one of its sales is in the lookback window of every day in the period. Sales in the
    current period (``first_new``) and the oldest lookback period (``last_old``) are eligible only on some days.
    """

    def to_period(day_col: str) -> Column:
        return floor(col(day_col) / _PERIOD_DAYS)

    age = col("age")
    exploded_sales = sales.withColumn(
        "age", explode(sequence(lit(0), lit(_LOOKBACK_PERIODS)))
    )
    events = [
        exploded_sales.select(
            *_SIZE_BUCKET_KEYS, (to_period("day") + age).alias("period"), age, "day"
        ),
        subject_homes.select(
            *_SIZE_BUCKET_KEYS, to_period("listed").alias("period"), "listed"
        ),
    ]
    return (
        union_all(events)
        .groupBy(*_SIZE_BUCKET_KEYS, "period")
        .agg(
            collect_set("listed").alias("listed_days"),
            (count(age) > 0).alias("has_sales"),
            (count_if(age.between(1, _LOOKBACK_PERIODS - 1)) > 0).alias("sure"),
            F.min(when(age == 0, col("day"))).alias("first_new"),
            F.max(when(age == _LOOKBACK_PERIODS, col("day"))).alias("last_old"),
        )
    )


def _split_uncertain_periods(buckets: DataFrame) -> DataFrame:
    """Explode periods with too many uncertain buckets by ``only_day``, so each bucket is either ``sure`` or empty.

    Each size collects all nearby uncertain buckets, which would otherwise be quadratic in a market's first weeks.
    """
    uncertain_count = count_if(col("has_sales") & ~col("sure")).over(
        Window.partitionBy(*_MARKET_KEYS, "period")
    )
    first_day = col("period") * _PERIOD_DAYS
    day = col("only_day")
    days = when(
        col("unsure") > _MAX_UNSURE_SHELVES,
        sequence(first_day, first_day + _PERIOD_DAYS - 1),
    )
    is_eligible = _has_recent_sale(
        struct("sure", "first_new", "last_old"), day
    ).eqNullSafe(True)
    daily_columns = {
        "sure": is_eligible,
        "has_sales": when(day.isNull(), col("has_sales")).otherwise(is_eligible),
        "listed_days": F.filter(
            "listed_days", lambda listing_day: day.isNull() | (listing_day == day)
        ),
    }
    return (
        buckets.withColumn("unsure", uncertain_count)
        .withColumn("only_day", explode_outer(days))
        .withColumns(daily_columns)
    )


def _has_recent_sale(bucket: Column, listing_day: Column) -> Column:
    return (
        bucket["sure"]
        | (bucket["first_new"] < listing_day)
        | (bucket["last_old"] >= listing_day - LOOKBACK_DAYS)
    )
