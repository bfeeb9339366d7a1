"""Incremental loads into the stored star schema. Existing keys, insert dates and facts never change.

Each load writes only new and changed rows, checks the constraints, and publishes all its tables in one release.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lit, nvl2, struct

from freehold import schemas
from freehold.operators.dedup import first_per_key
from freehold.operators.execution import run_in_parallel, materialize
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import filter_to_batch_keys, salted_lookup
from freehold.operators.numbering import next_number, number_rows, range_bounds
from freehold.operators.upsert import Type1Dimension
from freehold.operators.validation import accepted
from freehold.plans.staging import load_feeds
from freehold.plans.stored_star import check_star, storable_facts, stored_calendar
from freehold.plans.views import follow_release, publish_views
from freehold.schemas import (
    DIM_AGENT,
    DIM_LOCATION,
    DIM_PROPERTY,
    FACT_SALES,
    STORED_FACT,
    Table,
)
from freehold.sources.run_log import logged_run
from freehold.sources.tables import StagingTables
from freehold.sources.warehouse import BatchId, Release, Warehouse
from freehold.star import dimensions
from freehold.star.fact import (
    FactLookups,
    build_fact_rows,
    hot_references,
    number_transactions,
)
from freehold.star.records import with_parsed_id
from freehold.star.screening import get_raw_rejects

_PROPERTY_DIMENSION = Type1Dimension(
    DIM_PROPERTY.key, "property_id", dimensions.PROPERTY_ATTRIBUTES
)
_AGENT_DIMENSION = Type1Dimension(
    DIM_AGENT.key, "agent_id", dimensions.AGENT_ATTRIBUTES
)


def load_increment(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    batch_name: str,
    *listing_updates: DataFrame
) -> int:
    """Stage a nightly batch, upsert the dimensions, append the facts and return the number of new facts.

    Staged ``listing_updates`` are applied before the landed listings. A valid listing overwrites its
    property, and a valid roster record overwrites its agent's first row; new ids are inserted. The
    load is idempotent: a ``batch_name`` that has already been loaded is skipped.
    """
    with logged_run(warehouse, "load_increment", FACT_SALES.name) as run:
        if warehouse.position(batch_name) < 0:
            load_feeds(lines, warehouse, run_time)
            staged = StagingTables.from_reader(warehouse.read)
            listings = _union_in_arrival_order(*listing_updates, staged.listings)
            agents = _union_in_arrival_order(staged.agents)
            with warehouse.release(BatchId(batch_name)) as release:
                _merge_dimensions(listings, agents, release, run_time)
                validated, fact_count = _append_facts(
                    staged.transactions,
                    _read_property_lookup(release),
                    release,
                    run_time,
                )
                release.append(
                    schemas.REJECTED_TRANSACTIONS, get_raw_rejects(validated)
                )
            run.rows_loaded = fact_count
        publish_views(warehouse)
    return run.rows_loaded


def recover_sales(
    warehouse: Warehouse, run_time: datetime, listings: DataFrame, *updates: DataFrame
) -> DataFrame:
    """Backfill properties missing from the dimension and reprocess all quarantined transactions.

    Each property is backfilled from its earliest valid row among the staged ``listings`` that the star was
    built from and later ``updates``. Transactions that now pass move to the fact table; the rest stay in
    quarantine with their new reason. Returns each retried row with its old and new reason and its new fact, if any.
    """
    with logged_run(warehouse, "recover_sales", FACT_SALES.name) as run:
        with warehouse.release() as release:
            properties = _repair_properties(
                _union_in_arrival_order(listings, *updates), release, run_time
            )
            quarantined = release.read(schemas.REJECTED_TRANSACTIONS).withColumnRenamed(
                "reason", "old_reason"
            )
            retried, fact_count = _append_facts(
                quarantined, properties, release, run_time
            )
            release.replace(schemas.REJECTED_TRANSACTIONS, get_raw_rejects(retried))
        run.rows_loaded = fact_count
        follow_release(warehouse)
    passed = build_fact_rows(retried).select(
        "stg_id",
        "old_reason",
        "fact_id",
        "property_key",
        "days_on_market",
        "price_per_sqm_local",
    )
    failed = retried.filter(isnotnull("reason")).select(
        "stg_id", "old_reason", col("reason").alias("new_reason")
    )
    return union_all([failed, passed])


def _union_in_arrival_order(*batches: DataFrame) -> DataFrame:
    """Union the batches and add an ``arrival`` column that sorts by batch, then by ``stg_id``."""
    return union_all(
        batch.withColumn("arrival", struct(lit(batch_index).alias("turn"), "stg_id"))
        for batch_index, batch in enumerate(batches)
    )


def _merge_dimensions(
    listings: DataFrame, agents: DataFrame, release: Release, run_time: datetime
) -> None:
    def upsert(
        validated: DataFrame,
        dimension: Type1Dimension,
        table: Table,
        rejects_table: Table,
    ) -> None:
        validated = materialize(validated)
        existing = release.read(table)
        release.append(rejects_table, get_raw_rejects(validated))
        changes = materialize(
            dimension.net_changes(accepted(validated), "arrival", lit(run_time))
        )
        natural_key = [dimension.natural_key]
        matched = first_per_key(
            materialize(filter_to_batch_keys(existing, changes, natural_key)),
            natural_key,
            [table.key],
        )
        release.append(
            table, dimension.merge(matched, changes, dimension.next_key(existing))
        )

    validated_listings = dimensions.screen_listings(
        dimensions.parse_listing_ids(listings)
    )
    validated_agents = dimensions.screen_agents(dimensions.parse_agent_ids(agents))
    run_in_parallel(
        release.warehouse.spark,
        partial(
            upsert,
            validated_listings,
            _PROPERTY_DIMENSION,
            DIM_PROPERTY,
            schemas.REJECTED_LISTINGS,
        ),
        partial(
            upsert,
            validated_agents,
            _AGENT_DIMENSION,
            DIM_AGENT,
            schemas.REJECTED_AGENTS,
        ),
        partial(_insert_new_locations, listings, release, run_time),
    )


def _insert_new_locations(
    listings: DataFrame, release: Release, run_time: datetime
) -> None:
    incoming = dimensions.locations(listings, "arrival")
    existing = release.read(DIM_LOCATION)
    _insert_dimension_rows(
        incoming.join(existing, ["city", "country_code"], "left_anti"),
        DIM_LOCATION,
        release,
        run_time,
    )


def _insert_dimension_rows(
    rows: DataFrame,
    table: Table,
    release: Release,
    run_time: datetime,
    order: str = "arrival",
) -> None:
    keyed = number_rows(
        rows, [order], table.key, next_number(release.read(table), table.key)
    )
    release.append(table, conform_to_schema(keyed, table, run_time))


def _read_property_lookup(release: Release) -> DataFrame:
    """Build the fact table's property lookup from the stored dimension plus the ids of rejected listings."""
    existing = release.read(DIM_PROPERTY).select(
        "property_id",
        "property_key",
        "city",
        "size_sqm",
        col("listing_date").alias("listed_on"),
    )
    rejected_listings = with_parsed_id(
        release.read(schemas.REJECTED_LISTINGS).filter("reason != 'duplicate'"),
        "property_id",
    )
    return union_all([existing, rejected_listings.select("property_id")])


def _repair_properties(
    listings: DataFrame, release: Release, run_time: datetime
) -> DataFrame:
    """Insert missing properties and their locations, and return the property lookup for quarantined transactions.

    A previously loaded or backfilled property came from its earliest valid row, so reading the listing date
    from that row gives the original value and keeps recovery idempotent. Most properties are already loaded
    and have no quarantined transactions; their listings cannot affect the result and are not revalidated.
    """
    existing_ids = release.read(DIM_PROPERTY).select("property_id")
    quarantined_ids = (
        with_parsed_id(release.read(schemas.REJECTED_TRANSACTIONS), "property_id")
        .select("property_id")
        .distinct()
    )
    unaffected_ids = existing_ids.join(quarantined_ids, "property_id", "left_anti")
    candidates = salted_lookup(
        dimensions.parse_listing_ids(listings),
        unaffected_ids,
        ["property_id"],
        "stg_id",
        "left_anti",
    )
    validated = dimensions.screen_listings(candidates)
    earliest = materialize(
        first_per_key(accepted(validated).drop("raw"), ["property_id"], ["arrival"])
    )
    missing_properties = materialize(
        earliest.join(existing_ids, "property_id", "left_anti")
    )
    run_in_parallel(
        release.warehouse.spark,
        partial(
            _insert_dimension_rows,
            missing_properties,
            DIM_PROPERTY,
            release,
            run_time,
            order="property_id",
        ),
        partial(_insert_new_locations, missing_properties, release, run_time),
    )
    original_dates = earliest.select("property_id", struct("listed_on").alias("origin"))
    property_lookup = _read_property_lookup(release).join(
        original_dates, "property_id", "left"
    )
    return property_lookup.withColumn(
        "listed_on", nvl2("origin", "origin.listed_on", "listed_on")
    ).drop("origin")


def _append_facts(
    transactions: DataFrame, properties: DataFrame, release: Release, run_time: datetime
) -> tuple[DataFrame, int]:
    """Append a batch's facts and check constraints. Return the validated transactions and the new fact count."""
    agents = (
        release.read(DIM_AGENT)
        .groupBy("agent_id")
        .agg(F.min("agent_key").alias("agent_key"))
    )
    locations = release.read(DIM_LOCATION).select(
        "city", "country_code", "location_key"
    )
    batch_lookups = FactLookups(properties, agents, locations).for_batch(transactions)
    batch_properties, calendar, hot_keys, bounds, next_fact_id = run_in_parallel(
        release.warehouse.spark,
        partial(materialize, batch_lookups.properties),
        partial(stored_calendar, release),
        partial(hot_references, transactions),
        partial(range_bounds, transactions, "stg_id"),
        partial(next_number, release.read(STORED_FACT), "fact_id"),
    )
    deduplicated = first_per_key(
        batch_properties, ["property_id"], [asc_nulls_last("property_key")]
    )
    lookups = batch_lookups._replace(
        properties=deduplicated.withColumn("is_listed", lit(True))
    )

    validated = number_transactions(
        transactions, lookups, calendar, hot_keys, bounds, ["load_date"], next_fact_id
    )
    facts = storable_facts(
        conform_to_schema(build_fact_rows(validated), FACT_SALES, run_time),
        release,
        calendar,
    )
    return (
        validated,
        check_star(release, release.append(STORED_FACT, facts)).rows[FACT_SALES.name],
    )
