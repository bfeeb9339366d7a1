"""Skew-resistant running totals, lag/lead and as-of joins over ordered groups of any size.

A window function sorts each group in a single task. That is the cheapest plan for small groups, so it
is used unless a check detects skew. Skewed data is range-partitioned into even, contiguous slices, the
window runs within each slice, and one summary row per slice carries a group's state across slice
boundaries. Both plans give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from freehold.operators.execution import (
    materialize,
    get_shuffle_partitions,
    get_slice_count,
    get_small_task_rows,
)
from freehold.operators.frames import union_all
from freehold.operators.joins import lookup

_MAX_SKEW_FACTOR = 2


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (including null keys), sorted ascending by ``order``, which must have no ties.

    ``df`` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    if not _is_skewed(df, keys):
        return OrderedGroups(df, keys, order, cut_groups=None)
    ranged_df = df.repartitionByRange(get_slice_count(df.sparkSession), *keys, *order)
    sliced_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
    # A group that spans a slice boundary is always the first group of the next slice.
    first_groups = sliced_df.groupBy("_slice").agg(F.min(struct(*keys)).alias("group"))
    return OrderedGroups(
        sliced_df,
        keys,
        order,
        cut_groups=materialize(first_groups.select("group.*").distinct()),
    )


def _is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a shuffle on ``keys`` would make one partition much larger than the average."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    small_task_rows = get_small_task_rows(df.sparkSession)
    partition_sizes = [
        row["count"]
        for row in df.groupBy(pmod(F.hash(*keys), lit(num_partitions)))
        .count()
        .collect()
    ]
    return max(partition_sizes, default=0) > max(
        small_task_rows, _MAX_SKEW_FACTOR * sum(partition_sizes) / num_partitions
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups, created by ``ordered_groups``. Chained operations share one shuffle."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut_groups: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice")

    def filter(self, condition: Column) -> OrderedGroups:
        """Keep only the rows that match ``condition`` for subsequent operations."""
        return replace(self, frame=self.frame.filter(condition))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value`` within the group, including the current row. Nulls count as 0."""
        return self._add(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.sum(value),
            across=lambda window: F.sum("_summary").over(_preceding_rows_frame(window)),
            combine=lambda local, carried: coalesce(local, lit(0))
            + coalesce(carried, lit(0)),
        )

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` from the group's preceding rows. A struct of nulls is itself non-null."""
        return self._add(
            name,
            within=lambda window: last(value, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            summary=max_by(value, when(value.isNotNull(), struct(*self.order))),
            across=lambda window: last("_summary", ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            combine=coalesce,
        )

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, or null for the group's last row. ``value`` itself must never be null."""
        return self._add(
            name,
            within=lambda window: lead(value).over(window),
            summary=min_by(value, struct(*self.order)),
            across=lambda window: lead("_summary").over(window),
            combine=coalesce,
        )

    def _add(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column that combines the result ``within`` a slice with the result ``across`` other slices' summaries."""
        if self.cut_groups is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self,
                frame=self.frame.withColumn(
                    name, combine(within(group_window), lit(None))
                ),
            )

        # Both broadcast tables hold at most two rows per slice, regardless of the data size.
        slice_keys = [*self.keys, "_slice"]
        carried_df = (
            lookup(self.frame, broadcast(self.cut_groups), self.keys, "left_semi")
            .groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys,
                across(Window.partitionBy(*self.keys).orderBy("_slice")).alias(
                    "_carried"
                ),
            )
        )
        local_df = self.frame.withColumn(
            "_own", within(Window.partitionBy(*slice_keys).orderBy(*self.order))
        )
        combined_df = lookup(local_df, broadcast(carried_df), slice_keys).withColumn(
            name, combine(col("_own"), col("_carried"))
        )
        return replace(self, frame=combined_df.drop("_own", "_carried"))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    on: str,
    ties: Sequence[str],
) -> DataFrame:
    """Join each row to the latest version with the same ``keys`` whose ``on`` is at or before the row's.

    Among versions with equal ``on``, the one with the highest ``ties`` values is used. The result has the
    columns of ``df``, the struct ``latest`` with the version's columns (null if none matches), and
    ``versions``, the number of versions up to that point. Both sides are unioned into one timeline, so
    the cost is linear even when a key has many rows and many versions.
    """
    version_cols = [name for name in versions_df.columns if name not in keys]
    value_cols = [name for name in df.columns if name not in (*keys, on)]
    timeline_df = union_all(
        [
            versions_df.select(
                *keys,
                on,
                struct(*ties).alias("_ties"),
                struct(*version_cols).alias("_version"),
            ),
            # Rows sort after versions with the same ``on``. The hash spreads tied rows evenly across slices.
            df.withColumn("_spread", xxhash64(on, *value_cols)),
        ]
    )
    is_version = isnull("_spread")
    return (
        ordered_groups(timeline_df, keys, [on, "_spread", "_ties"])
        .previous("latest", col("_version"))
        .running_sum("versions", is_version.cast("bigint"))
        .rows.filter(~is_version)
        .select(*df.columns, "latest", "versions")
    )
