"""Queries that train and apply models on a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from freehold.models import homes
from freehold.models.forecast import forecast_year
from freehold.models.segments import segment_homes
from freehold.star.records import read_deals, read_homes


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each sale from the home's attributes, holding out 20% of the properties."""
    return homes.predict_home_prices(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def quick_deal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a new listing is sold or let within 90 days, holding out the last year."""
    return homes.predict_quick_deal_probability(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def impute_missing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the floor area of every home. The warehouse drops homes without one, along with their deals."""
    return homes.estimate_sizes(read_homes(spark, data_dir))


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes into six segments by size, room counts and age."""
    return segment_homes(read_homes(spark, data_dir))


def monthly_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 2025 monthly deal counts per country from earlier years, alongside the actual counts."""
    return forecast_year(read_deals(spark, data_dir))
