"""Market analytics queries over a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from freehold.analytics import agents, amenities, prices, resales, stock
from freehold.analytics.comparables import find_comparable_sales
from freehold.analytics.growth import compute_monthly_growth
from freehold.schemas import STG_AGENTS, STG_LISTINGS
from freehold.sources.tables import read_table
from freehold.star.records import (
    deduplicate_agents,
    read_deals,
    read_homes,
    parse_listings,
)


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_agents(read_table(spark, data_dir, STG_AGENTS))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly sales with month-over-month and year-over-year growth and a trailing 12-month total."""
    return compute_monthly_growth(read_deals(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and spread of the price per square metre by city and year."""
    return prices.compute_market_percentiles(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose price per square metre is far enough from the market median to suggest a data entry error."""
    return prices.find_market_outliers(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def trailing_market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's price per square metre compared with similar homes sold in the previous 180 days."""
    return prices.compute_trailing_benchmark(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def sale_to_asking_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of each sale price to the asking price as of the sale date."""
    listings = parse_listings(read_table(spark, data_dir, STG_LISTINGS))
    return prices.join_asking_prices(read_deals(spark, data_dir), listings)


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each home, the three recent sales in its market that are nearest in size."""
    return find_comparable_sales(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale paired with the property's previous sale, with the holding period and price ratio."""
    return resales.build_resale_pairs(read_deals(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarterly price index per currency from repeat sales, unaffected by the mix of homes sold."""
    return resales.compute_price_index(repeat_sales(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median gross rental yields, based on each rented property's latest purchase price."""
    return resales.compute_rental_yields(read_deals(spark, data_dir))


def active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, closed and still open listings for each city at every month end."""
    return stock.compute_monthly_inventory(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def time_to_deal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve of time on market by country, treating open listings as right-censored."""
    return stock.compute_survival_by_country(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten agents with the most deals in each country and year."""
    return agents.rank_top_agents(
        read_deals(spark, data_dir), _read_roster(spark, data_dir)
    )


def agent_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's year-to-date commission and rolling 90-day deal count as of each deal."""
    return agents.compute_commission_statements(read_deals(spark, data_dir))


def agency_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's share of deals by country and year, with market concentration."""
    return agents.compute_agency_shares(
        read_deals(spark, data_dir), _read_roster(spark, data_dir)
    )


def agent_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent PageRank scores in the graph of referrals from listing agents to closing agents."""
    return agents.compute_referral_scores(
        read_deals(spark, data_dir), read_homes(spark, data_dir)
    )


def amenity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amenity's frequency, and the mean asking price per square metre with and without it."""
    return amenities.compute_amenity_premiums(read_homes(spark, data_dir))


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sets of amenities that are often offered together."""
    return amenities.find_frequent_itemsets(read_homes(spark, data_dir))
