"""Incremental listing loads: an SCD Type 1 property dimension and an SCD Type 2 price and status history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from freehold.operators.execution import run_in_parallel, materialize
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.joins import filter_to_batch_keys
from freehold.operators.numbering import number_accepted_rows
from freehold.operators.ordered import ordered_groups
from freehold.operators.upsert import Type1Dimension
from freehold.operators.validation import accepted
from freehold.schemas import DIM_PROPERTY, LISTING_UPDATES, Table, rejects_table
from freehold.sources.warehouse import Release
from freehold.star.dimensions import (
    PROPERTY_ATTRIBUTES,
    parse_listing_ids,
    flag_first_listings,
    screen_listings,
)
from freehold.star.records import parse_listings
from freehold.star.screening import get_raw_rejects

CURRENT_PROPERTIES = Table(
    "dim_property_current",
    {
        name: dtype
        for name, dtype in DIM_PROPERTY.columns.items()
        if name != "is_active"
    },
    merge_keys=("property_id",),
)
REJECTED_UPDATES = rejects_table("rejected_listing_updates", LISTING_UPDATES)
LISTING_HISTORY = Table(
    "listing_history",
    {
        "property_id": "bigint",
        "version_no": "int",
        "asking_price": "double",
        "status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
)

_DIMENSION = Type1Dimension("property_key", "property_id", PROPERTY_ATTRIBUTES)


def seed_properties(listings: DataFrame, release: Release) -> None:
    """Populate the empty dimension as a full load would, using each listing's load date for both audit columns."""
    keyed_listings = number_accepted_rows(
        flag_first_listings(listings),
        screen_listings,
        ["property_id", "stg_id"],
        "property_key",
    )
    audit_dates = dict.fromkeys((_DIMENSION.inserted, _DIMENSION.updated), "load_date")
    release.replace(
        CURRENT_PROPERTIES,
        conform_to_schema(
            accepted(keyed_listings), CURRENT_PROPERTIES, mapping=audit_dates
        ),
    )


def upsert_properties(updates: DataFrame, release: Release) -> None:
    """Upsert a batch of full listing records in ``stg_id`` order. Invalid records only go to the rejects table."""
    dim_df = release.read(CURRENT_PROPERTIES)
    validated_df = materialize(screen_listings(parse_listing_ids(updates)))
    changes, next_key, _ = run_in_parallel(
        updates.sparkSession,
        lambda: materialize(
            _DIMENSION.net_changes(accepted(validated_df), "stg_id", col("load_date"))
        ),
        lambda: _DIMENSION.next_key(dim_df),
        lambda: release.append(REJECTED_UPDATES, get_raw_rejects(validated_df)),
    )
    affected_df = filter_to_batch_keys(dim_df, changes, ["property_id"])
    release.append(CURRENT_PROPERTIES, _DIMENSION.merge(affected_df, changes, next_key))


def build_listing_versions(*listing_dfs: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with a new version for each change to a property's asking price or status.

    Rows are ordered by load date, then by their DataFrame's position in ``listing_dfs``, then by ``stg_id``.
    """
    listings = union_all(
        parse_listings(df).withColumn("table_no", lit(table_no))
        for table_no, df in enumerate(listing_dfs)
    )
    tracked_attrs = struct("asking_price", "status")
    order_cols = ["load_date", "table_no", "stg_id"]
    return (
        ordered_groups(
            listings.select("property_id", *order_cols, "asking_price", "status"),
            ["property_id"],
            order_cols,
        )
        .previous("before", tracked_attrs)
        .filter(~tracked_attrs.eqNullSafe(col("before")))
        .running_sum("version_no", lit(1))
        .following("valid_to", col("load_date"))
        .rows.withColumns(
            {"valid_from": col("load_date"), "is_current": isnull("valid_to")}
        )
        .select(*LISTING_HISTORY.columns)
    )
