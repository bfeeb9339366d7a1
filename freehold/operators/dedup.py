"""Deduplication and top-N selection per key.

Every operator here reduces each input partition before the shuffle, so even a hot key holding a third
of all rows sends only a few rows per partition to its final task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from freehold.functions.parsing import ColumnOrName

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each key, with their 1-based rank in ``rank_col``.

    Spark rewrites a row-number filter into a per-key limit on every input partition (the partial
    ``WindowGroupLimit`` in the plan). An ``n`` too large for that optimization raises ``ValueError``
    instead of running with skew.
    """
    if n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        raise ValueError(
            f"Raise {_GROUP_LIMIT_SETTING} to {n}, or all rows of a key would meet in one task."
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each key. ``order`` must have no ties."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregations: Column,
) -> DataFrame:
    """Return the last row of each key, with ``aggregations`` over all its rows. ``order`` must have no ties."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order))
    agg_exprs = {name: last_row[name] for name in value_cols} | aggregations
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], row_id: str
) -> DataFrame:
    """Add an ``is_first`` flag that is true for the row with the lowest ``row_id`` of each key.

    The join key is the unique row id rather than ``keys``, so the join cannot be skewed.
    """
    first_ids = (
        rows.groupBy(*keys)
        .agg(F.min(row_id).alias(row_id))
        .select(row_id, lit(True).alias("is_first"))
    )
    return rows.join(first_ids, row_id, "left").withColumn(
        "is_first", isnotnull("is_first")
    )
