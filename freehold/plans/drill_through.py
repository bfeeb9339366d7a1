"""Drill-through queries that read the deals behind a dashboard selection from the published star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from freehold.functions.dates import date_key
from freehold.operators.frames import union_all
from freehold.plans.layout import IN_OWN_FOLDERS
from freehold.schemas import STORED_FACT
from freehold.sources.warehouse import Warehouse
from freehold.star.marts import DASHBOARD_COLUMNS, Mart

_REQUESTED_DEALS = Mart(
    "requested_deals",
    facts_per_row="1",
    query=f"SELECT request, {DASHBOARD_COLUMNS} FROM {{described_sales}} JOIN {{dim_date}} USING (date_key)",
)


@dataclass(frozen=True)
class FactFilter:
    """Fact table filter that ANDs all given criteria. Strings match exactly, and ``days`` is an inclusive range."""

    country_code: str | None = None
    transaction_type: str | None = None
    agent_id: int | None = None
    property_id: int | None = None
    days: tuple[date, date] | None = None

    def condition(self) -> Column:
        """Build the predicate. Country and transaction type prune partitions; the rest is pushed down to Parquet."""
        predicate = expr(IN_OWN_FOLDERS)
        for name in ("country_code", "transaction_type", "agent_id", "property_id"):
            if (value := getattr(self, name)) is not None:
                predicate &= col(name) == value
        if self.days:
            predicate &= col("date_key").between(
                *(date_key(lit(day)) for day in self.days)
            )
        return predicate


def drill_through(
    warehouse: Warehouse, requests: Mapping[str, FactFilter]
) -> DataFrame:
    """Return the dashboard rows matching each filter, tagged with its ``request`` name, all from one release.

    Each request scans only its own part of the fact table, and all share one scan of the dimensions.
    """
    tables = warehouse.read_all()
    filtered_facts = union_all(
        tables[STORED_FACT.name]
        .filter(fact_filter.condition())
        .withColumn("request", lit(name))
        for name, fact_filter in requests.items()
    )
    return _REQUESTED_DEALS.from_star(tables | {STORED_FACT.name: filtered_facts})
