"""Listing inventory analytics: open listing counts and time on market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    product,
    when,
)

from freehold.functions.dates import CALENDAR, Calendar, month_start
from freehold.operators.execution import materialize
from freehold.operators.series import fill_missing_months
from freehold.star.records import with_closing_date


def compute_monthly_inventory(
    deals: DataFrame, homes: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count new, closed and open listings per location and month, through the latest month with any event."""
    location_keys = ["city", "country_code"]
    events = create_map(
        lit("listed"),
        month_start("listing_date"),
        lit("closed"),
        month_start("closed_on"),
    )
    monthly = materialize(
        with_closing_date(homes.filter(calendar.contains("listing_date")), deals)
        .select(*location_keys, explode(events).alias("event", "month_start"))
        .filter(isnotnull("month_start"))
        .groupBy(*location_keys, "month_start")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("listed", "closed")
            )
        )
    )
    cumulative_window = Window.partitionBy(*location_keys).orderBy("month_start")
    gap_filled = fill_missing_months(
        monthly, location_keys, through=monthly.select(F.max("month_start")).scalar()
    )
    return gap_filled.withColumn(
        "open_at_end", F.sum(col("listed") - col("closed")).over(cumulative_window)
    )


def compute_survival_by_country(
    deals: DataFrame, homes: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listings per country, at each duration where a listing closed.

    Listings without a deal are right-censored at the latest listing or transaction date in the data.
    Listings are pre-aggregated by duration, so each country's window partition holds one row per day.
    """
    listing_intervals = materialize(
        with_closing_date(homes.filter(calendar.contains("listing_date")), deals)
        .groupBy("country_code", "listing_date", "closed_on")
        .count()
    )
    censor_date = greatest(
        deals.select(F.max("transaction_date")).scalar(),
        listing_intervals.select(F.max("listing_date")).scalar(),
    )
    country_window = Window.partitionBy("country_code")
    return (
        listing_intervals.withColumn(
            "duration_days",
            datediff(coalesce("closed_on", censor_date), "listing_date"),
        )
        .groupBy("country_code", "duration_days")
        .agg(
            F.sum("count").alias("ended"),
            F.sum(when(isnotnull("closed_on"), col("count"))).alias("closed"),
        )
        .withColumn(
            "at_risk",
            F.sum("ended").over(country_window.orderBy(desc("duration_days"))),
        )
        .filter(isnotnull("closed"))
        .select(
            "country_code",
            "duration_days",
            "at_risk",
            "closed",
            product(1 - col("closed") / col("at_risk"))
            .over(country_window.orderBy("duration_days"))
            .alias("survival"),
        )
    )
