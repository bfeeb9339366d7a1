"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, coalesce, col, explode, lead, when

from freehold.functions.dates import month_sequence


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], through: Column | None = None
) -> DataFrame:
    """Add a row for each missing ``month_start`` in each series, with 0 in every measure column.

    A series runs from its first month to its last, or to ``through`` if given. Each row is exploded to
    fill the gap after it, which avoids a join to a calendar table.
    """
    month = col("month_start")
    next_month = lead(month).over(Window.partitionBy(*keys).orderBy(month))
    gap_end = coalesce(
        add_months(next_month, -1), month if through is None else through
    )
    measure_cols = [
        name for name in monthly_df.columns if name not in (*keys, "month_start")
    ]
    return (
        monthly_df.withColumn("gap_end", gap_end)
        .withColumn("filled", explode(month_sequence(month, "gap_end")))
        .select(
            *keys,
            col("filled").alias("month_start"),
            *(
                when(col("filled") == month, col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )
