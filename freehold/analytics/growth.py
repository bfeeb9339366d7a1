"""Gap-filled monthly sales time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, try_divide

from freehold.functions.dates import month_start
from freehold.operators.series import fill_missing_months

_SERIES_KEYS = ["currency_code", "transaction_type"]


def compute_monthly_growth(deals: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and a trailing 12-month total for each series.

    A series covers every month from its first deal to its last.
    """
    monthly = deals.groupBy(
        *_SERIES_KEYS, month_start("transaction_date").alias("month_start")
    ).agg(count("*").alias("deals"), F.sum("sale_price_local").alias("total_value"))
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month_start")

    def growth_ratio(lag_months: int) -> Column:
        return try_divide(
            "total_value", lag("total_value", lag_months).over(series_window)
        )

    return fill_missing_months(monthly, _SERIES_KEYS).withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "trailing_12_value": F.sum("total_value").over(
                series_window.rowsBetween(-11, 0)
            ),
        }
    )
