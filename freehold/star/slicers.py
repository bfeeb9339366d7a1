"""Dashboard totals for every combination of the region, year and property type slicers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count_if,
    create_map,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from freehold.functions.dates import date_of_key, year_number

SLICERS = ("region", "year_number", "property_type")

# Every subset of the three slicers is a prefix of one of these sort orders.
_SLICER_ROTATIONS = [
    SLICERS[offset:] + SLICERS[:offset] for offset in range(len(SLICERS))
]


def build_slicer_cube(converted_facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for every grouping set of the slicers.

    ``slice_level`` is the grouping id, with one bit set per rolled-up slicer.

    The facts must include ``property_type``. Each fact row is exploded into two dimension members: its
    property and its agent. Flagging one row per member in every cube cell turns distinct counts into
    sums, so the cube expands only the finest-grain aggregates, never the fact or member rows.
    """
    member_ids = create_map(lit(True), "property_id", lit(False), "agent_id")
    is_property = col("is_property")
    measures = {
        "facts": lit(1),
        "value": col("sale_price_usd"),
        "days": col("days_on_market"),
    }
    member_totals = (
        converted_facts.join(locations.select("location_key", "region"), "location_key")
        .select(
            "region",
            year_number(date_of_key("date_key")).alias("year_number"),
            "property_type",
            "sale_price_usd",
            "days_on_market",
            explode(member_ids).alias("is_property", "member"),
        )
        .groupBy(*SLICERS, "is_property", "member")
        .agg(
            *(
                F.sum(when(is_property, value)).alias(name)
                for name, value in measures.items()
            )
        )
    )
    levels = range(2 ** len(SLICERS))
    base_aggregates = (
        _flag_first_per_level(member_totals)
        .groupBy(*SLICERS, "is_property")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            array(*(count_if(f"first_at_{level}") for level in levels)).alias("firsts"),
        )
    )
    grouping_columns = {
        name: when(bit_get("slice_level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(SLICERS))
    }
    cube = base_aggregates.select(
        "*", posexplode("firsts").alias("slice_level", "members")
    ).withColumns(grouping_columns)
    return cube.groupBy("slice_level", *SLICERS).agg(
        F.sum("facts").alias("total_transactions"),
        zeroifnull(F.sum(when(is_property, col("members")))).alias("properties"),
        zeroifnull(F.sum(when(~is_property, col("members")))).alias("agents"),
        F.sum("value").alias("total_value_usd"),
        (F.sum("days") / F.sum("facts")).alias("mean_days_on_market"),
    )


def _flag_first_per_level(member_totals: DataFrame) -> DataFrame:
    """Add ``first_at_<level>`` flags, true for exactly one row per member in each cube cell at that level.

    A member has at most one row per finest-grain cell, so window partitions stay small even for the busiest agent.
    """
    flags = {"first_at_0": lit(True)}
    for order_by in _SLICER_ROTATIONS:
        window = Window.partitionBy("member", "is_property").orderBy(*order_by)
        is_first = row_number().over(window) == 1
        level = 2 ** len(SLICERS) - 1
        for name in order_by:
            flags.setdefault(f"first_at_{level}", is_first)
            is_first |= ~col(name).eqNullSafe(lag(name).over(window))
            level -= 2 ** SLICERS[::-1].index(name)
    return member_totals.withColumns(flags)
