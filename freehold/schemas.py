"""Explicit schemas and constraints for the input, staging and star tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS, Feed

# Audit columns default to the run timestamp when the loaded rows do not provide them.
AUDIT_COLUMNS = ("load_date", "dwh_insert_date", "dwh_update_date")

# Lineage columns record when a staged row was loaded and from which source file.
LINEAGE_COLUMNS = {
    "stg_id": "bigint",
    "load_date": "timestamp",
    "source_file": "string",
}


@dataclass(frozen=True)
class Table:
    """A table definition: columns and Spark types, constraints that Parquet cannot enforce, and storage layout.

    Foreign keys must be non-null unless listed in ``optional_keys``. If ``merge_keys`` is set,
    appends are upserts: a new row replaces the existing row with the same keys.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    optional_keys: tuple[str, ...] = ()
    merge_keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def _string_columns(feed: Feed) -> dict[str, str]:
    return dict.fromkeys(feed.fields, "string")


def staging_table(feed: Feed) -> Table:
    """Define the staging table that stores a feed's raw fields as strings."""
    return Table(
        feed.table,
        LINEAGE_COLUMNS | _string_columns(feed),
        key="stg_id",
        required=("load_date", "source_file"),
    )


def quarantine_table(staging_name: str) -> Table:
    """Define the quarantine table for lines that could not be loaded into the named staging table."""
    columns = {
        "source_file": "string",
        "line_no": "bigint",
        "line_text": "string",
        "reason": "string",
    }
    return Table(f"{staging_name}_quarantine", {"load_date": "timestamp"} | columns)


def rejects_table(name: str, source: Table) -> Table:
    """Define a table that stores rejected ``source`` rows unchanged, with the rejection reason."""
    return Table(name, {**source.columns, "reason": "string"})


STG_LISTINGS = staging_table(LISTINGS)
STG_TRANSACTIONS = staging_table(TRANSACTIONS)
STG_AGENTS = staging_table(AGENTS)

REJECTED_LISTINGS = rejects_table("rejected_listings", STG_LISTINGS)
REJECTED_TRANSACTIONS = rejects_table("rejected_transactions", STG_TRANSACTIONS)
REJECTED_AGENTS = rejects_table("rejected_agents", STG_AGENTS)

_RATE_COLUMNS = {
    "base_currency": "string",
    "target_currency": "string",
    "rate_to_base": "double",
    "fetch_date": "date",
}
STG_CURRENCY = Table("stg_currency", LINEAGE_COLUMNS | _RATE_COLUMNS, key="stg_id")
STG_RATES = Table(
    "stg_rates",
    {"payload_id": "bigint", "fetched_at": "timestamp", "load_date": "timestamp"}
    | _RATE_COLUMNS,
)
STG_ROSTERS = Table(
    "stg_rosters",
    {"file_name": "string", "line_no": "bigint", "load_date": "timestamp"}
    | _string_columns(AGENTS),
)

LISTING_UPDATES = Table("listing_updates", STG_LISTINGS.columns, key="stg_id")
AGENT_SNAPSHOTS = Table(
    "agent_snapshots",
    {"stg_id": "bigint", "snapshot_date": "date"} | _string_columns(AGENTS),
    key="stg_id",
)
LANDED_LINES = Table(
    "landed_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "landed_at": "timestamp",
        "line_text": "string",
    },
)
ROSTER_FILES = Table(
    "roster_files",
    {
        "file_name": "string",
        "charset": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
)
RATE_PAYLOADS = Table(
    "rate_payloads",
    {"payload_id": "bigint", "fetched_at": "timestamp", "body": "string"},
)
CURRENCY_NAMES = Table(
    "currency_names",
    {"currency_code": "string", "currency_name": "string", "country_name": "string"},
    key="currency_code",
)

LOAD_LOG = Table(
    "load_log",
    {
        "log_id": "bigint",
        "package_name": "string",
        "table_name": "string",
        "run_start": "timestamp",
        "run_end": "timestamp",
        "rows_loaded": "bigint",
        "status": "string",
        "error_message": "string",
    },
    key="log_id",
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_week": "smallint",
        "day_name": "string",
        "day_of_month": "smallint",
        "day_of_year": "smallint",
        "week_of_year": "smallint",
        "month_number": "smallint",
        "month_name": "string",
        "quarter_number": "smallint",
        "quarter_name": "string",
        "year_number": "smallint",
        "is_weekend": "boolean",
        "is_weekday": "boolean",
    },
    key="date_key",
    required=("full_date",),
)

DIM_PROPERTY = Table(
    "dim_property",
    {
        "property_key": "bigint",
        "property_id": "bigint",
        "property_type": "string",
        "city": "string",
        "country_code": "string",
        "size_sqm": "double",
        "bedrooms": "smallint",
        "bathrooms": "smallint",
        "floor_number": "smallint",
        "year_built": "smallint",
        "amenities": "string",
        "listing_date": "date",
        "status": "string",
        "dwh_insert_date": "timestamp",
        "dwh_update_date": "timestamp",
        "is_active": "boolean",
    },
    key="property_key",
    required=("property_id", "property_type", "city", "country_code"),
    defaults={"is_active": True},
    merge_keys=("property_key",),
)

DIM_AGENT = Table(
    "dim_agent",
    {
        "agent_key": "bigint",
        "agent_id": "bigint",
        "agent_name": "string",
        "agency": "string",
        "specialization": "string",
        "country": "string",
        "phone": "string",
        "email": "string",
        "hire_date": "date",
        "active": "boolean",
        "experience_years": "smallint",
        "dwh_insert_date": "timestamp",
        "dwh_update_date": "timestamp",
    },
    key="agent_key",
    required=("agent_id", "agent_name", "active"),
    defaults={"active": True},
    merge_keys=("agent_key",),
)

DIM_LOCATION = Table(
    "dim_location",
    {
        "location_key": "bigint",
        "city": "string",
        "country_code": "string",
        "country_name": "string",
        "region": "string",
        "dwh_insert_date": "timestamp",
    },
    key="location_key",
    required=("city", "country_code"),
)

DIM_CURRENCY = Table(
    "dim_currency",
    {
        "currency_key": "bigint",
        "currency_code": "string",
        "currency_name": "string",
        "country_name": "string",
        "rate_to_usd": "double",
        "effective_date": "date",
        "dwh_insert_date": "timestamp",
    },
    key="currency_key",
    required=("currency_code", "rate_to_usd", "effective_date"),
)

FACT_SALES = Table(
    "fact_sales",
    {
        "fact_id": "bigint",
        "property_key": "bigint",
        "agent_key": "bigint",
        "date_key": "int",
        "listing_date_key": "int",
        "location_key": "bigint",
        "property_id": "bigint",
        "transaction_id": "bigint",
        "agent_id": "bigint",
        "sale_price_local": "double",
        "commission_pct": "double",
        "commission_amount": "double",
        "days_on_market": "int",
        "size_sqm": "double",
        "price_per_sqm_local": "double",
        "transaction_type": "string",
        "payment_method": "string",
        "buyer_nationality": "string",
        "country_code": "string",
        "currency_code": "string",
        "dwh_insert_date": "timestamp",
    },
    key="fact_id",
    required=("property_id", "transaction_id", "agent_id"),
    foreign_keys={
        "property_key": DIM_PROPERTY,
        "agent_key": DIM_AGENT,
        "date_key": DIM_DATE,
        "listing_date_key": DIM_DATE,
        "location_key": DIM_LOCATION,
    },
)

USD_COLUMNS = {
    "currency_key": "bigint",
    "effective_date": "date",
    "rate_to_usd": "double",
    "sale_price_usd": "double",
    "price_per_sqm_usd": "double",
}

# Partition columns of the stored fact table, mapped to the columns they are derived from.
MARKET_PARTITION_COLUMNS = {
    "country_folder": "country_code",
    "type_folder": "transaction_type",
}

# The stored fact table adds USD amounts where a rate is known, and is partitioned and sorted for selective reads.
STORED_FACT = replace(
    FACT_SALES,
    columns={
        **FACT_SALES.columns,
        **USD_COLUMNS,
        **dict.fromkeys(MARKET_PARTITION_COLUMNS, "string"),
    },
    foreign_keys={**FACT_SALES.foreign_keys, "currency_key": DIM_CURRENCY},
    optional_keys=("currency_key",),
    partition_by=tuple(MARKET_PARTITION_COLUMNS),
    sort_by=("date_key", "property_key", "agent_key", "fact_id"),
)

DIMENSIONS = (DIM_DATE, DIM_PROPERTY, DIM_AGENT, DIM_LOCATION)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
PUBLISHED_TABLES = (*DIMENSIONS, DIM_CURRENCY, STORED_FACT)
REJECT_TABLES = (REJECTED_LISTINGS, REJECTED_AGENTS, REJECTED_TRANSACTIONS)
