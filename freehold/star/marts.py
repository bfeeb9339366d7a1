"""The six reporting marts. Each is defined by one SQL query, used for both its view and its DataFrame.

Amounts are in local currency and are not converted. ``avg_days_on_market`` is a whole number of
days, truncated toward zero.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from freehold.operators.execution import get_slice_count
from freehold.operators.joins import find_hot_keys_per_lookup
from freehold.schemas import (
    DIM_AGENT,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PROPERTY,
    FACT_SALES,
    STAR_TABLES,
    Table,
)
from freehold.sources.tables import StagingTables
from freehold.star.build import StarSchemaBuilder
from freehold.star.dimensions import AGENT_ATTRIBUTES

LOCATION_DETAILS = ("city", "country_name", "region")
PROPERTY_DETAILS = ("property_type", "bedrooms", "bathrooms", "year_built", "status")
AGENT_DETAILS = ("agent_name", "agency", "specialization")

_SALES_SOURCES = (FACT_SALES.name, "located_sales", "property_sales", "described_sales")


@dataclass(frozen=True)
class Mart:
    """A SQL template over the placeholders defined by ``build_mart_sources``.

    ``facts_per_row`` is a SQL expression for the number of fact rows that each mart row represents.
    """

    name: str
    facts_per_row: str
    query: str

    def from_star(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the mart from star schema tables keyed by name, as returned by ``Warehouse.read_all``."""
        facts = tables[FACT_SALES.name]
        placeholders = {table.name: f"{{{table.name}}}" for table in STAR_TABLES}
        return facts.sparkSession.sql(
            self.query.format_map(build_mart_sources(placeholders, facts)), **tables
        )

    def from_staging(self, staging: StagingTables) -> DataFrame:
        """Build the mart directly from staging. The fact lookups supply dimension attributes, avoiding a second join."""
        dense_key_tables = [FACT_SALES] if FACT_SALES.key in self.query else []
        query_tokens = re.findall(r"\w+", self.query)
        attributes = [
            name
            for name in LOCATION_DETAILS + PROPERTY_DETAILS + AGENT_ATTRIBUTES
            if name in query_tokens
        ]
        builder = StarSchemaBuilder(staging, dense=dense_key_tables, carry=attributes)
        tables = dict.fromkeys(_SALES_SOURCES, builder.facts) | {
            DIM_AGENT.name: builder.lookups.agents
        }
        if DIM_DATE.name in query_tokens:
            tables[DIM_DATE.name] = builder.rows(DIM_DATE)
        return builder.spark.sql(self.query, **tables)


def build_mart_sources(
    table_names: Mapping[str, str], facts: DataFrame
) -> dict[str, str]:
    """Return the SQL for each mart placeholder, given the table names of a stored star schema.

    Besides the tables themselves, ``located_sales`` is the fact table with location attributes,
    ``property_sales`` adds property attributes, and ``described_sales`` also adds agent attributes. Hot
    property and agent keys in ``facts`` are salted in the SQL itself, so queries from any client avoid join skew.
    """
    num_salts = get_slice_count(facts.sparkSession)
    join_keys = [[DIM_PROPERTY.key], [DIM_AGENT.key]]
    hot_hashes = {
        hot_keys.keys[0]: hot_keys.hashes
        for hot_keys in find_hot_keys_per_lookup(facts, join_keys, FACT_SALES.key)
    }

    def join_dimension(
        sales_sql: str, dimension: Table, attributes: Sequence[str]
    ) -> str:
        key = dimension.key
        dim_sql = table_names[dimension.name]
        condition = f"sale.{key} = member.{key}"
        if hot_hashes.get(key):
            in_hot_hashes = f"IN ({', '.join(map(str, sorted(hot_hashes[key])))})"
            dim_sql = f"(SELECT *, explode(sequence(0, if(hash({key}) {in_hot_hashes}, {num_salts - 1}, 0))) salt FROM {dim_sql})"
            condition += f" AND member.salt = if(hash(sale.{key}) {in_hot_hashes}, pmod(hash(fact_id), {num_salts}), 0)"
        return f"(SELECT sale.*, {', '.join(attributes)} FROM {sales_sql} AS sale JOIN {dim_sql} AS member ON {condition})"

    fact_table = table_names[FACT_SALES.name]
    with_property = join_dimension(fact_table, DIM_PROPERTY, PROPERTY_DETAILS)
    with_property_and_agent = join_dimension(with_property, DIM_AGENT, AGENT_DETAILS)
    return {
        **table_names,
        "located_sales": join_dimension(fact_table, DIM_LOCATION, LOCATION_DETAILS),
        "property_sales": join_dimension(with_property, DIM_LOCATION, LOCATION_DETAILS),
        "described_sales": join_dimension(
            with_property_and_agent, DIM_LOCATION, LOCATION_DETAILS
        ),
    }


SALES_BY_LOCATION = Mart(
    "mart_sales_by_location",
    facts_per_row="total_transactions",
    query="""
    SELECT city, country_name, region, transaction_type,
           count(*) AS total_transactions,
           avg(sale_price_local) AS avg_price,
           min(sale_price_local) AS min_price,
           max(sale_price_local) AS max_price,
           avg(size_sqm) AS avg_size_sqm,
           avg(price_per_sqm_local) AS avg_price_per_sqm,
           int(sum(days_on_market) div count(*)) AS avg_days_on_market
    FROM {located_sales}
    GROUP BY ALL
    """,
)

SALES_BY_PROPERTY_TYPE = Mart(
    "mart_sales_by_property_type",
    facts_per_row="total_transactions",
    query="""
    SELECT property_type, country_name, transaction_type,
           count(*) AS total_transactions,
           avg(sale_price_local) AS avg_price,
           avg(size_sqm) AS avg_size_sqm,
           avg(price_per_sqm_local) AS avg_price_per_sqm,
           avg(bedrooms) AS avg_bedrooms,
           int(sum(days_on_market) div count(*)) AS avg_days_on_market,
           sum(commission_amount) AS total_commission
    FROM {property_sales}
    GROUP BY ALL
    """,
)

AGENT_PERFORMANCE = Mart(
    "mart_agent_performance",
    facts_per_row="total_deals",
    # All fact rows for an agent id share one surrogate key, so they can be aggregated before the join.
    # This reduces a hot key, such as a catch-all account, to a single row.
    query="""
    WITH totals AS (
        SELECT agent_key,
               count(*) AS total_deals,
               sum(sale_price_local) AS total_sales_value,
               avg(sale_price_local) AS avg_deal_value,
               sum(commission_amount) AS total_commission_earned,
               avg(commission_pct) AS avg_commission_pct,
               int(sum(days_on_market) div count(*)) AS avg_days_on_market,
               count_if(transaction_type = 'Sale') AS total_sales,
               count_if(transaction_type = 'Rent') AS total_rentals
        FROM {fact_sales}
        GROUP BY agent_key
    )
    SELECT agent_id, agent_name, agency, specialization, country, experience_years,
           total_deals, total_sales_value, avg_deal_value, total_commission_earned,
           avg_commission_pct, avg_days_on_market, total_sales, total_rentals
    FROM totals
    JOIN {dim_agent} USING (agent_key)
    """,
)

MONTHLY_TRENDS = Mart(
    "mart_monthly_trends",
    facts_per_row="total_transactions",
    query="""
    SELECT year_number, month_number, month_name, quarter_name, country_name, region, transaction_type,
           count(*) AS total_transactions,
           avg(sale_price_local) AS avg_price,
           sum(sale_price_local) AS total_sales_value,
           sum(commission_amount) AS total_commission,
           int(sum(days_on_market) div count(*)) AS avg_days_on_market,
           avg(size_sqm) AS avg_size_sqm
    FROM {located_sales}
    JOIN {dim_date} USING (date_key)
    GROUP BY ALL
    """,
)

BUYER_ANALYSIS = Mart(
    "mart_buyer_analysis",
    facts_per_row="total_transactions",
    query="""
    SELECT buyer_nationality, payment_method, country_name, region, property_type, transaction_type,
           count(*) AS total_transactions,
           avg(sale_price_local) AS avg_price,
           sum(sale_price_local) AS total_value,
           int(sum(days_on_market) div count(*)) AS avg_days_on_market
    FROM {property_sales}
    WHERE trim(buyer_nationality) <> ''
    GROUP BY ALL
    """,
)

DASHBOARD_COLUMNS = """
    fact_id, transaction_id, transaction_type, payment_method, buyer_nationality,
    property_id, property_type, bedrooms, bathrooms, size_sqm, year_built, status,
    city, country_code, country_name, region,
    agent_name, agency, specialization,
    full_date AS transaction_date, year_number, month_name, quarter_name, is_weekend,
    sale_price_local, commission_pct, commission_amount, days_on_market, price_per_sqm_local, currency_code
"""

FULL_DASHBOARD = Mart(
    "mart_full_dashboard",
    facts_per_row="1",
    query=f"SELECT {DASHBOARD_COLUMNS} FROM {{described_sales}} JOIN {{dim_date}} USING (date_key)",
)

MARTS = (
    SALES_BY_LOCATION,
    SALES_BY_PROPERTY_TYPE,
    AGENT_PERFORMANCE,
    MONTHLY_TRENDS,
    BUYER_ANALYSIS,
    FULL_DASHBOARD,
)
