"""Entity resolution queries over a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from freehold.matching.cities import suggest_spellings
from freehold.matching.dwellings import resolve_dwellings, find_relisting_pairs
from freehold.matching.people import resolve_agent_identities
from freehold.schemas import STG_AGENTS, STG_LISTINGS
from freehold.sources.tables import read_table
from freehold.star.records import read_homes


def city_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each rare city spelling."""
    return suggest_spellings(read_table(spark, data_dir, STG_LISTINGS))


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings that appear to be the same dwelling under two property ids."""
    return find_relisting_pairs(read_homes(spark, data_dir))


def dwelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each property a dwelling id by clustering relistings transitively, so each dwelling is counted once."""
    return resolve_dwellings(read_homes(spark, data_dir))


def agent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each agent id to a person id using shared phone numbers and email addresses."""
    return resolve_agent_identities(read_table(spark, data_dir, STG_AGENTS))
