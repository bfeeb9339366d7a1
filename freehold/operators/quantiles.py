"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    log2,
    rint,
    signum,
    when,
)

from freehold.operators.execution import materialize
from freehold.operators.joins import lookup
from freehold.operators.ordered import ordered_groups

_BINS_PER_DOUBLING = 32

# Makes log2 of every non-zero double's magnitude positive, so that signed bins sort in value order.
_EXPONENT_BIAS = 1100


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``observations`` (its non-null count) and one quantile column per fraction.

    A quantile lies at position ``fraction * (observations - 1)`` of the sorted values and is linearly
    interpolated between the adjacent values. A histogram first finds the narrow bins that contain those
    positions; only their distinct values are then shuffled and sorted. ``df`` is evaluated twice.
    """
    binned_df = df.filter(isnotnull(value_col)).select(
        *keys, value_col, _log_bin(col(value_col)).alias("bin")
    )
    positions = {
        name: (col("observations") - 1) * fraction
        for name, fraction in fractions.items()
    }
    required_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    # This window stays small because the range of a double limits the number of bins per group.
    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned_df.groupBy(*keys, "bin")
        .count()
        .withColumn("observations", F.sum("count").over(group_window))
        .withColumn("end", F.sum("count").over(group_window.orderBy("bin")))
        .filter(reduce(or_, map(_contains_position, required_positions)))
        .select(
            *keys, "bin", "observations", (col("end") - col("count")).alias("bin_start")
        )
    )
    candidates_df = (
        lookup(binned_df, target_bins, [*keys, "bin"], "inner")
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    ranked_df = (
        ordered_groups(materialize(candidates_df), [*keys, "bin"], [value_col])
        .running_sum("end_in_bin", col("count"))
        .rows.withColumn("end", col("bin_start") + col("end_in_bin"))
    )
    return ranked_df.groupBy(*keys, "observations").agg(
        *(
            _interpolate(col(value_col), position).alias(name)
            for name, position in positions.items()
        )
    )


def _log_bin(value: Column) -> Column:
    magnitude = (log2(F.abs(value)) + _EXPONENT_BIAS) * _BINS_PER_DOUBLING
    return coalesce(signum(value) * rint(magnitude), lit(0.0))


def _contains_position(position: Column) -> Column:
    """Return whether the 0-based ``position`` falls in the interval ``[end - count, end)``."""
    return (position >= col("end") - col("count")) & (position < col("end"))


def _interpolate(value: Column, position: Column) -> Column:
    lower = F.max(when(_contains_position(floor(position)), value))
    upper = F.max(when(_contains_position(ceil(position)), value))
    return when(lower == upper, lower).otherwise(
        lower + (position - floor(position)) * (upper - lower)
    )
