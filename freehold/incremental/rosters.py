"""Sync the agent dimension with full roster snapshots, and derive a change feed from them."""

from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_element_at,
    when,
)

from freehold.feeds import AGENTS
from freehold.functions.cleaning import clean_flag, clean_phone
from freehold.operators.execution import run_in_parallel, materialize
from freehold.operators.frames import union_all
from freehold.operators.upsert import Type1Dimension
from freehold.schemas import Table
from freehold.sources.warehouse import BatchId, Release, Warehouse
from freehold.star.records import deduplicate_agents

SYNCED_AGENTS = Table(
    "dim_agent_synced",
    {
        "agent_key": "bigint",
        "agent_id": "bigint",
        "agent_name": "string",
        "agency": "string",
        "phone": "string",
        "email": "string",
        "active": "boolean",
        "in_roster": "boolean",
        "inserted_on": "date",
        "updated_on": "date",
    },
    merge_keys=("agent_id",),
)

_DIMENSION = Type1Dimension(
    "agent_key",
    "agent_id",
    ("agent_name", "agency", "phone", "email", "active", "in_roster"),
    "inserted_on",
    "updated_on",
)


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    )


def sync_rosters(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Merge every snapshot newer than the last one merged, in date order."""
    for day in list_snapshot_dates(snapshots):
        roster = snapshots.filter(col("snapshot_date") == day)
        warehouse.apply_once(
            BatchId(SYNCED_AGENTS.name, day.toordinal()),
            partial(merge_roster, roster, day),
        )


def merge_roster(roster: DataFrame, day: date, release: Release) -> None:
    """Merge one full roster snapshot into the dimension. Absent agents are soft-deleted via ``in_roster``."""
    dim_df = release.read(SYNCED_AGENTS)
    present_agents = deduplicate_agents(roster).withColumns(
        {
            "phone": clean_phone("phone"),
            "active": clean_flag("active"),
            "in_roster": lit(True),
        }
    )
    absent_agents = dim_df.join(present_agents, "agent_id", "left_anti").withColumn(
        "in_roster", lit(False)
    )
    changes = union_all(
        _DIMENSION.changes(df, "agent_id", lit(day))
        for df in (present_agents, absent_agents)
    )
    changes, next_key = run_in_parallel(
        roster.sparkSession,
        partial(materialize, changes),
        partial(_DIMENSION.next_key, dim_df),
    )
    release.append(SYNCED_AGENTS, _DIMENSION.merge(dim_df, changes, next_key))


def diff_roster_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, comparing raw field values."""
    fields = sorted(name for name in AGENTS.fields if name != "agent_id")
    next_date_map = create_map(
        *(lit(day) for pair in pairwise(list_snapshot_dates(snapshots)) for day in pair)
    )
    next_snapshot_date = try_element_at(
        next_date_map.cast("map<date, date>"), "snapshot_date"
    )

    # Each record is emitted twice: as the new state for its own snapshot and as the old state for the next.
    record = struct(*fields)
    is_old = col("age") == 1
    diff_df = (
        deduplicate_agents(snapshots, "snapshot_date")
        .select(
            "agent_id",
            *fields,
            posexplode(array("snapshot_date", next_snapshot_date)).alias(
                "age", "snapshot_date"
            ),
        )
        .filter(isnotnull("snapshot_date"))
        .groupBy("snapshot_date", "agent_id")
        .agg(
            F.max(when(is_old, record)).alias("old"),
            F.max(when(~is_old, record)).alias("new"),
        )
        .filter(~col("old").eqNullSafe(col("new")))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_fields = (
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in fields
    )
    return diff_df.select(
        "snapshot_date",
        "agent_id",
        change_type.alias("change_type"),
        when(change_type == "update", concat_ws(",", *changed_fields)).alias(
            "changed_columns"
        ),
    )
