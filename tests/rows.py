"""Builders for small input tables. All people, places and contact details are fictional."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from freehold import schemas
from freehold.feeds import Feed
from freehold.schemas import Table
from freehold.sources.tables import StagingTables

RUN_TIME = datetime(2026, 7, 1, 2, tzinfo=UTC)

INPUT_TABLES = (
    schemas.STG_LISTINGS,
    schemas.STG_TRANSACTIONS,
    schemas.STG_AGENTS,
    schemas.STG_CURRENCY,
    schemas.LISTING_UPDATES,
    schemas.AGENT_SNAPSHOTS,
    schemas.LANDED_LINES,
    schemas.ROSTER_FILES,
    schemas.RATE_PAYLOADS,
    schemas.CURRENCY_NAMES,
    schemas.LOAD_LOG,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def at(iso_date: str, **offset: float) -> datetime:
    """Return midnight UTC on an ISO date, offset by any ``timedelta`` keyword arguments."""
    return datetime.fromisoformat(iso_date).replace(tzinfo=UTC) + timedelta(**offset)


def listing(**overrides: object) -> dict:
    return {
        "property_id": "1",
        "property_type": "Loft",
        "city": "Eastwick",
        "country_code": "UK",
        "currency_code": "GBP",
        "price_local": "210000",
        "size_sqm": "80",
        "bedrooms": "2",
        "bathrooms": "1",
        "floor_number": "3",
        "year_built": "1999",
        "amenities": "Lift|Patio",
        "listing_date": "2024-01-10",
        "status": "Available",
        "agent_id": "7",
    } | overrides


def transaction(**overrides: object) -> dict:
    return {
        "transaction_id": "100",
        "property_id": "1",
        "agent_id": "7",
        "transaction_type": "Sale",
        "sale_price_local": "200000",
        "currency_code": "GBP",
        "commission_pct": "2",
        "commission_amount": "4000",
        "transaction_date": "2024-03-01",
        "buyer_nationality": "Ruritanian",
        "payment_method": "Cheque",
        "country_code": "UK",
    } | overrides


def agent(**overrides: object) -> dict:
    return {
        "agent_id": "7",
        "agent_name": "Sam Sample",
        "agency": "Sample Homes",
        "specialization": "Lettings",
        "country": "UK",
        "phone": "+999 000 0007",
        "email": "sam@homes.example",
        "hire_date": "2015-06-01",
        "active": "Y",
        "experience_years": "9",
    } | overrides


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Missing lineage gets defaults, with ``stg_id`` in row order."""
    default_lineage = {"load_date": at("2024-06-01"), "source_file": "delivery.csv"}
    records = [
        {"stg_id": stg_id} | default_lineage | row
        for stg_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def staging(
    spark: SparkSession,
    listings: Iterable[dict] = (listing(),),
    transactions: Iterable[dict] = (transaction(),),
    agents: Iterable[dict] = (agent(),),
) -> StagingTables:
    return StagingTables(
        frame(spark, schemas.STG_LISTINGS, listings),
        frame(spark, schemas.STG_TRANSACTIONS, transactions),
        frame(spark, schemas.STG_AGENTS, agents),
    )


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows.get(table.name, ())), folder / f"{table.name}.parquet"
        )
    return str(folder)


def to_delimited_text(
    feed: Feed, rows: Iterable[dict], line_terminator: str = "\n"
) -> str:
    """Serialize rows in the feed's delimited format, with a header line."""
    lines = [feed.fields, *([row[name] or "" for name in feed.fields] for row in rows)]
    return "".join(feed.separator.join(fields) + line_terminator for fields in lines)


def values(rows: DataFrame, *column_names: str, by: str | None = None) -> list:
    """Collect the given columns, sorted by ``by`` or, by default, by the columns themselves.

    Returns scalars for a single column and tuples otherwise. Timestamps are returned in UTC.
    """
    table = rows.orderBy(by or list(column_names)).select(*column_names).toArrow()
    columns = [column.to_pylist() for column in table.columns]
    return columns[0] if len(column_names) == 1 else list(zip(*columns, strict=True))
