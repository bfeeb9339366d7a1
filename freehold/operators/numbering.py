"""Consecutive row numbers for surrogate keys and arrival order, without a single-partition sort.

Rows are range-partitioned, sorted and checkpointed, which fixes each row's index within its partition.
Offsetting that index by the sizes of the preceding partitions gives numbers that are independent of the
input partitioning. Only one count per partition is collected. The result is durable and cheap to reread.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    when,
)

from freehold.operators.execution import (
    materialize,
    get_shuffle_partitions,
    get_small_task_rows,
)

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def next_number(rows: DataFrame, name: str) -> int:
    """Return the maximum of column ``name`` plus one, or 1 if it has no values."""
    return (rows.agg(F.max(name)).first()[0] or 0) + 1


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add the bigint column ``name`` with consecutive numbers from ``start``. ``order`` must have no ties."""
    return _assign_row_numbers(
        rows.repartitionByRange(*order).sortWithinPartitions(*order),
        lit(True),
        name,
        start,
    )


def number_accepted_rows(
    rows: DataFrame,
    validate_fn: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    name: str,
    start: int = 1,
    bounds: Sequence[int] | None = None,
) -> DataFrame:
    """Validate the rows and number the accepted ones from ``start``. Rejected rows are kept with a null number.

    ``validate_fn`` must work row by row and add a rejection ``reason``, null for accepted rows. It runs
    after the shuffle because range partitioning evaluates its input twice and validation is the expensive
    step. If ``bounds`` holds the ``range_bounds`` of the first ``order`` column, the input is also
    evaluated only once.
    """
    validated_df = validate_fn(
        rows.repartitionByRange(*order)
        if bounds is None
        else _repartition_by_bounds(rows, order[0], bounds)
    )
    return _number_validated_rows(validated_df, order, name, start)


def number_rows_with_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    lookup_fn: Callable[[DataFrame], DataFrame],
    validate_fn: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    name: str,
    bounds: Sequence[int],
    start: int = 1,
) -> DataFrame:
    """Like ``number_accepted_rows``, for wide rows that first need lookups on the derived join ``keys``.

    The full rows are shuffled once, into range partitions. Only the keys and the first ``order`` column go
    through the joins in ``lookup_fn``, which must keep every row and add the same values for equal keys.
    """
    if not bounds:
        return number_accepted_rows(
            lookup_fn(rows.withColumns(keys)), validate_fn, order, name, start, bounds
        )
    num_ranges = len(bounds) + 1
    join_keys = [order[0], *keys]
    ranged_df = _with_range_id(rows, order[0], bounds)
    lookup_df = lookup_fn(
        ranged_df.withColumns(keys).select(*join_keys, "_range")
    ).repartitionById(num_ranges, "_range")
    dedup_rank = F.row_number().over(
        Window.partitionBy(*join_keys, "_range").orderBy("_range")
    )
    aliases = {key: f"_found_{key}" for key in (*join_keys, "_range")}
    lookup_df = (
        lookup_df.withColumn("_copy", dedup_rank)
        .filter("_copy = 1")
        .drop("_copy")
        .withColumnsRenamed(aliases)
    )

    join_condition = [col(key).eqNullSafe(col(aliases[key])) for key in join_keys]
    join_condition.append(col("_range") == col(aliases["_range"]))
    joined_df = (
        ranged_df.repartitionById(num_ranges, "_range")
        .withColumns(keys)
        .join(lookup_df.hint("merge"), join_condition, "left")
    )
    # Both sides are co-partitioned, so the join needs no shuffle. A shuffle would make the row numbers wrong.
    in_range = isnull(
        assert_true(spark_partition_id() == col("_range"), "A row has left its range.")
    )
    return _number_validated_rows(
        validate_fn(joined_df.filter(in_range).drop("_range", *aliases.values())),
        order,
        name,
        start,
    )


def range_bounds(rows: DataFrame, name: str) -> list[int]:
    """Return bounds that split an integer column into roughly equal ranges, at most one per shuffle partition."""
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fractions = expr(
        f"array({', '.join(f'{i / num_partitions}D' for i in range(num_partitions))})"
    )
    count, quantiles = rows.agg(
        F.count(name), percentile_approx(name, fractions, 10 * num_partitions)
    ).first()
    num_ranges = min(
        num_partitions, math.ceil(count / max(get_small_task_rows(spark), 1))
    )
    return sorted(
        {quantiles[i * num_partitions // num_ranges] for i in range(1, num_ranges)}
    )


def _repartition_by_bounds(
    rows: DataFrame, name: str, bounds: Sequence[int]
) -> DataFrame:
    """Range-partition the rows on column ``name`` using precomputed ``bounds``."""
    return (
        _with_range_id(rows, name, bounds)
        .repartitionById(len(bounds) + 1, "_range")
        .drop("_range")
    )


def _with_range_id(rows: DataFrame, name: str, bounds: Sequence[int]) -> DataFrame:
    """Add each row's ``_range`` id, found by binary search over ``bounds``."""
    bounds_array = _literal_array(bounds)
    range_id = col("_range")
    rows = rows.withColumn("_range", lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        is_above_bound = get(bounds_array, range_id + step - 1) < col(name)
        rows = rows.withColumn(
            "_range", when(is_above_bound, range_id + step).otherwise(range_id)
        )
    return rows


def _literal_array(numbers: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _number_validated_rows(
    validated_df: DataFrame, order: Sequence[str], name: str, start: int
) -> DataFrame:
    return _assign_row_numbers(
        validated_df.sortWithinPartitions(isnotnull("reason"), *order),
        isnull("reason"),
        name,
        start,
    )


def _assign_row_numbers(
    sorted_df: DataFrame, condition: Column, name: str, start: int
) -> DataFrame:
    """Number the rows that match ``condition``. They must come first within each sorted range partition."""
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")

    partition_counts = dict(
        indexed_df.filter(condition).groupBy(partition_id).count().collect()
    )
    partition_sizes = (
        partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))
    )
    partition_offsets = _literal_array(accumulate(partition_sizes, initial=start))
    row_number = get(partition_offsets, partition_id) + col(name).bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return indexed_df.withColumn(name, when(condition, row_number))
