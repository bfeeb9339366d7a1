"""Split a table's history into consecutive deliveries (batches) to backfill an incremental or streaming job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

BACKFILL_DELIVERIES = 3


def build_delivery_filters(
    df: DataFrame, split_col: Column, num_deliveries: int = BACKFILL_DELIVERIES
) -> list[Column]:
    """Return filters that split a non-null numeric ``split_col`` into ranges with roughly equal row counts.

    Every possible value matches exactly one filter, so the filters can also be applied to other tables.
    """
    if num_deliveries < 2:
        return [lit(True)]
    (bounds,) = df.select(
        percentile_approx(
            split_col, [i / num_deliveries for i in range(1, num_deliveries)], 100
        )
    ).first()
    above_bounds = [
        lit(True),
        *(split_col > bound for bound in sorted(set(bounds or []))),
        lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]
