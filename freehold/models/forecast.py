"""Forecast a year of monthly deal counts per country using a damped trend and shared multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from freehold.functions.dates import month_start
from freehold.functions.parsing import has_text
from freehold.operators.execution import materialize
from freehold.operators.series import fill_missing_months

# Minimum number of months with deals per country, and the number of recent months used to fit the trend.
MIN_ACTIVE_MONTHS = 24
TREND_MONTHS = 24

# Candidate damping factors (the fraction of the slope retained each forecast month), in order of preference.
DAMPING_CANDIDATES = (0.9, 0.8, 0.95, 0.98, 0.5)


def forecast_year(deals: DataFrame, year: int = 2025) -> DataFrame:
    """Return actual and forecast deal counts per country and month of ``year``, fitting on earlier years only."""
    monthly_counts = materialize(
        deals.filter(has_text("country_code") & (F.year("transaction_date") <= year))
        .groupBy("country_code", month_start("transaction_date").alias("month_start"))
        .agg(count("*").alias("actual_deals"))
    )
    forecast = _damped_trend_forecast(
        select_best_damping(monthly_counts, year - 1)
    ).alias("forecast_deals")
    return _fit_trend_and_seasonality(monthly_counts, year).select(
        "country_code", "month_start", "actual_deals", forecast
    )


def select_best_damping(monthly_counts: DataFrame, year: int) -> float:
    """Return the damping factor with the lowest absolute error in a backtest on ``year``."""
    error_exprs = (
        F.round(F.sum(F.abs(_damped_trend_forecast(damping) - col("actual_deals"))), 6)
        for damping in DAMPING_CANDIDATES
    )
    total_errors = dict(
        zip(
            DAMPING_CANDIDATES,
            _fit_trend_and_seasonality(monthly_counts, year).agg(*error_exprs).first(),
            strict=True,
        )
    )
    return min(DAMPING_CANDIDATES, key=lambda damping: total_errors[damping] or 0.0)


def _damped_trend_forecast(damping: float) -> Column:
    damped_steps = damping * (1 - F.pow(lit(damping), "step")) / (1 - damping)
    return greatest(
        (col("level") + col("slope") * damped_steps) * col("season"), lit(0.0)
    )


def _fit_trend_and_seasonality(monthly_counts: DataFrame, year: int) -> DataFrame:
    """Return the months of ``year`` with the ``season`` index and per-country ``level`` and ``slope`` fitted on prior years."""
    # Step 0 is the last training month; steps 1 to 12 are the forecast horizon.
    step = col("step")
    in_history = col("step") <= 0
    country_window = Window.partitionBy("country_code")
    series = materialize(
        fill_missing_months(
            monthly_counts.filter(F.year("month_start") <= year),
            ["country_code"],
            through=lit(date(year, 12, 1)),
        )
        .withColumns(
            {
                "step": (F.year("month_start") - year) * 12 + month("month_start"),
                "month": month("month_start"),
            }
        )
        .withColumn(
            "active_months",
            count_if(in_history & (col("actual_deals") > 0)).over(country_window),
        )
        .filter(col("active_months") >= MIN_ACTIVE_MONTHS)
    )
    deseasonalized = when(
        in_history & (step > -TREND_MONTHS), try_divide("actual_deals", "season")
    )
    trend_columns = {
        "level": regr_intercept(deseasonalized, step).over(country_window),
        "slope": regr_slope(deseasonalized, step).over(country_window),
    }
    # Broadcast the seasonal indices, which have at most twelve rows.
    seasonal_series = series.join(
        broadcast(_compute_seasonal_indices(series.filter(in_history))), "month", "left"
    )
    return (
        seasonal_series.fillna({"season": 1.0})
        .withColumns(trend_columns)
        .filter(~in_history)
    )


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio of deals to the centred 12-month moving average, pooled across countries."""
    month_window = Window.partitionBy("country_code").orderBy("step")
    rolling_sum_2x12 = sum(
        F.sum("actual_deals").over(month_window.rowsBetween(start, start + 11))
        for start in (-6, -5)
    )
    return (
        history.withColumns(
            {
                "average": rolling_sum_2x12 / 24,
                "span": count("*").over(month_window.rowsBetween(-6, 6)),
            }
        )
        .filter(col("span") == 13)
        .groupBy("month")
        .agg(try_divide(F.sum("actual_deals"), F.sum("average")).alias("season"))
    )
