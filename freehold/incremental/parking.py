"""Late-arriving dimensions: park deals that precede their listing or agent, and replay them once both exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, greatest, isnotnull, when

from freehold.functions.dates import utc_day
from freehold.operators.execution import run_in_parallel, materialize
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import find_hot_keys, lookup, filter_to_batch_keys
from freehold.schemas import Table
from freehold.sources.tables import StagingTables
from freehold.sources.warehouse import Release, Warehouse
from freehold.star.records import valid_deals, with_parsed_id

KNOWN_PROPERTIES = Table(
    "known_properties",
    {"property_id": "bigint", "known_since": "date"},
    key="property_id",
)
KNOWN_AGENTS = Table(
    "known_agents", {"agent_id": "bigint", "known_since": "date"}, key="agent_id"
)
PARKED_DEALS = Table(
    "parked_deals",
    {
        "stg_id": "bigint",
        "transaction_id": "bigint",
        "property_id": "bigint",
        "agent_id": "bigint",
        "sale_price_local": "double",
        "currency_code": "string",
        "transaction_date": "date",
        "arrived_on": "date",
    },
)
LOADED_DEALS = Table("loaded_deals", {**PARKED_DEALS.columns, "loaded_on": "date"})


def load_or_park(delivery: StagingTables, release: Release) -> None:
    """Load new and previously parked deals whose property and agent are known, and park the rest.

    Batches must be applied in arrival order. ``loaded_on`` is the date on which a deal became
    loadable, so it does not depend on how many days a batch covers.
    """
    spark = release.warehouse.spark
    new_deals = conform_to_schema(
        valid_deals(delivery.transactions).withColumn(
            "arrived_on", utc_day("load_date")
        ),
        PARKED_DEALS,
    )
    pending_deals, properties, agents = run_in_parallel(
        spark,
        lambda: materialize(union_all([release.read(PARKED_DEALS), new_deals])),
        lambda: _register_new_ids(
            delivery.listings, KNOWN_PROPERTIES, release
        ).withColumnRenamed("known_since", "listed_on"),
        lambda: _register_new_ids(
            delivery.agents, KNOWN_AGENTS, release
        ).withColumnRenamed("known_since", "rostered_on"),
    )
    joined_df = pending_deals
    for known_ids, join_keys in ((properties, ["property_id"]), (agents, ["agent_id"])):
        joined_df = lookup(
            joined_df,
            filter_to_batch_keys(known_ids, pending_deals, join_keys),
            join_keys,
            hot=find_hot_keys(pending_deals, join_keys, "stg_id"),
        )
    enriched_deals = materialize(
        joined_df.withColumn(
            "loaded_on", greatest("arrived_on", "listed_on", "rostered_on")
        )
    )
    is_loadable = isnotnull("listed_on") & isnotnull("rostered_on")
    run_in_parallel(
        spark,
        lambda: release.append(LOADED_DEALS, enriched_deals.filter(is_loadable)),
        lambda: release.replace(PARKED_DEALS, enriched_deals.filter(~is_loadable)),
    )


def _register_new_ids(
    staged_df: DataFrame, id_table: Table, release: Release
) -> DataFrame:
    """Append previously unseen ids to ``id_table`` and return all known ids."""
    batch_ids = (
        with_parsed_id(staged_df, id_table.key)
        .groupBy(id_table.key)
        .agg(F.min(utc_day("load_date")).alias("known_since"))
    )
    existing_ids = filter_to_batch_keys(
        release.read(id_table), batch_ids, [id_table.key]
    )
    release.append(id_table, batch_ids.join(existing_ids, id_table.key, "left_anti"))
    return release.read(id_table)


def build_replay_report(warehouse: Warehouse) -> DataFrame:
    """Report how many days each deal was parked, and its ``state``: direct, replayed or parked."""
    days_parked = datediff("loaded_on", "arrived_on")
    state = (
        when(days_parked == 0, "direct")
        .when(days_parked > 0, "replayed")
        .otherwise("parked")
    )
    return union_all(
        [warehouse.read(LOADED_DEALS), warehouse.read(PARKED_DEALS)]
    ).select(
        "stg_id",
        "arrived_on",
        "loaded_on",
        days_parked.alias("days_parked"),
        state.alias("state"),
    )
