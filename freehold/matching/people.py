"""Resolve agent ids that belong to the same person using shared phone numbers and email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    length,
    regexp_replace,
    when,
)

from freehold.functions.cleaning import fold
from freehold.functions.parsing import as_id
from freehold.operators.graphs import connected_components
from freehold.operators.joins import salted_lookup

MIN_PHONE_DIGITS = 7


def resolve_agent_identities(
    agents: DataFrame, max_ids_per_contact: int = 10
) -> DataFrame:
    """Return each agent id's ``person_id`` (the lowest id connected through shared contacts) and ``person_size``.

    A contact shared by more than ``max_ids_per_contact`` ids is treated as an office contact and ignored.
    """
    valid_agents = agents.select(
        as_id("agent_id").alias("node"), "phone", "email"
    ).filter(isnotnull("node"))
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    email = fold("email")
    contacts = array(
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
        when(email.contains("@"), email),
    )
    agent_contacts = (
        valid_agents.select("node", explode(contacts).alias("contact"))
        .filter(isnotnull("contact"))
        .distinct()
    )
    personal_contacts = (
        agent_contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("node").alias("first_holder"))
        .filter(col("holders").between(2, max_ids_per_contact))
    )
    shared_contacts = salted_lookup(
        agent_contacts, personal_contacts, ["contact"], "node", "inner"
    )
    edges = shared_contacts.select(
        col("node").alias("a"), col("first_holder").alias("b")
    )
    components = connected_components(valid_agents.select("node").distinct(), edges)
    return components.toDF("agent_id", "person_id", "person_size")
