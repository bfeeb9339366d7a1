"""Build the star schema and its reject tables as DataFrames from the staging tables."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from freehold import schemas
from freehold.functions.dates import CALENDAR, Calendar
from freehold.operators.dedup import first_per_key
from freehold.operators.execution import run_in_parallel
from freehold.operators.frames import conform_to_schema
from freehold.operators.numbering import number_accepted_rows, number_rows, range_bounds
from freehold.operators.validation import accepted
from freehold.schemas import (
    DIM_AGENT,
    DIM_LOCATION,
    DIM_PROPERTY,
    FACT_SALES,
    STAR_TABLES,
    Table,
)
from freehold.sources.run_log import now
from freehold.sources.tables import StagingTables
from freehold.star import dimensions
from freehold.star.fact import (
    FactLookups,
    build_fact_rows,
    resolve_dimension_keys,
    hot_references,
    number_transactions,
    screen_transactions,
)
from freehold.star.screening import get_raw_rejects


class StarSchemaBuilder:
    """Builds each star schema table lazily, reusing intermediate results across tables.

    Tables in ``dense`` get consecutive surrogate keys starting at 1, which requires a sort. The others
    use the source row's ``stg_id``, which is also unique and free to compute, so it is the better choice
    for reports that do not expose the key. ``carry`` lists dimension attributes to include in
    ``facts`` during the lookups, so reports do not have to join those dimensions again.
    """

    def __init__(
        self,
        staging: StagingTables,
        run_time: datetime | None = None,
        calendar: Calendar = CALENDAR,
        dense: Collection[Table] = STAR_TABLES,
        carry: Sequence[str] = (),
    ):
        self.spark = staging.listings.sparkSession
        self.staging = staging
        self.run_time = run_time or now()
        self.calendar = calendar
        self.dense = dense
        self.carry = carry

    def rows(self, table: Table) -> DataFrame:
        """Build a star table or one of the three reject tables, with audit timestamps and defaults applied."""
        builders = {
            schemas.DIM_DATE.name: lambda: dimensions.build_date_dimension(
                self.spark, self.calendar
            ),
            schemas.DIM_PROPERTY.name: lambda: accepted(self.first_listings),
            schemas.DIM_AGENT.name: lambda: accepted(self.agents),
            schemas.DIM_LOCATION.name: lambda: self.locations,
            schemas.FACT_SALES.name: lambda: self.facts,
            schemas.REJECTED_LISTINGS.name: lambda: get_raw_rejects(self.listings),
            schemas.REJECTED_AGENTS.name: lambda: get_raw_rejects(self.agents),
            schemas.REJECTED_TRANSACTIONS.name: lambda: get_raw_rejects(
                self.transactions
            ),
        }
        return conform_to_schema(
            builders[table.name](),
            table,
            self.run_time,
            keep_nulls=table not in schemas.DIMENSIONS,
        )

    @cached_property
    def listings(self) -> DataFrame:
        """Validated listings; accepted rows have a ``property_key``."""
        flagged_df = dimensions.flag_first_listings(self.staging.listings)
        return self._keyed(
            DIM_PROPERTY,
            flagged_df,
            dimensions.screen_listings,
            ["property_id", "stg_id"],
        )

    @cached_property
    def first_listings(self) -> DataFrame:
        """Each property's first listing, validated. Duplicates are skipped unless dense keys materialize them anyway."""
        if DIM_PROPERTY in self.dense:
            return self.listings.filter("is_first")
        deduplicated_df = dimensions.deduplicate_listings(self.staging.listings)
        return _with_key_from_stg_id(
            dimensions.screen_listings(deduplicated_df), DIM_PROPERTY
        )

    @cached_property
    def agents(self) -> DataFrame:
        """Validated agent rows; accepted rows have an ``agent_key``."""
        flagged_df = dimensions.flag_first_agent_rows(self.staging.agents)
        return self._keyed(
            DIM_AGENT, flagged_df, dimensions.screen_agents, ["agent_id", "stg_id"]
        )

    @cached_property
    def usable_agents(self) -> DataFrame:
        """Agent rows eligible for lookups. Duplicates never rank first, so only dense keys need them flagged."""
        if DIM_AGENT in self.dense:
            return accepted(self.agents)
        validated_df = dimensions.screen_agents(
            dimensions.parse_agent_ids(self.staging.agents)
        )
        return accepted(_with_key_from_stg_id(validated_df, DIM_AGENT))

    @cached_property
    def locations(self) -> DataFrame:
        """Locations with their ``location_key``."""
        locations_df = dimensions.locations(self.staging.listings)
        if DIM_LOCATION in self.dense:
            return number_rows(locations_df, ["city", "country_code"], DIM_LOCATION.key)
        return locations_df.withColumn(DIM_LOCATION.key, col("stg_id"))

    @cached_property
    def lookups(self) -> FactLookups:
        """The three dimension lookups, built in parallel and pruned to the columns that the fact table needs."""
        listings_df, agents_df, locations_df = run_in_parallel(
            self.spark,
            lambda: self.first_listings,
            lambda: self.usable_agents,
            lambda: self.locations,
        )
        properties_df = self._with_carried(
            listings_df, "property_id", "property_key", "city", "size_sqm", "listed_on"
        )
        return FactLookups(
            properties=properties_df.withColumn("is_listed", lit(True)),
            agents=first_per_key(
                self._with_carried(agents_df, "agent_id", "agent_key"),
                ["agent_id"],
                ["agent_key"],
            ),
            locations=self._with_carried(
                locations_df, "city", "country_code", "location_key"
            ),
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """Validated transactions; accepted rows have a ``fact_id``."""
        staged_df = self.staging.transactions
        lookups, hot_keys, bounds = run_in_parallel(
            self.spark,
            lambda: self.lookups,
            lambda: hot_references(staged_df),
            lambda: (
                range_bounds(staged_df, "stg_id") if FACT_SALES in self.dense else None
            ),
        )
        if FACT_SALES in self.dense:
            return number_transactions(
                staged_df, lookups, self.calendar, hot_keys, bounds
            )
        return _with_key_from_stg_id(
            screen_transactions(
                resolve_dimension_keys(staged_df, lookups, hot_keys), self.calendar
            ),
            FACT_SALES,
        )

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows without audit columns, plus the dimension attributes listed in ``carry``."""
        fact_columns = (
            name for name in FACT_SALES.columns if name not in schemas.AUDIT_COLUMNS
        )
        return build_fact_rows(self.transactions).select(*fact_columns, *self.carry)

    def _with_carried(
        self, dimension_df: DataFrame, *required_columns: str
    ) -> DataFrame:
        return dimension_df.select(
            *(
                name
                for name in dimension_df.columns
                if name in (*required_columns, *self.carry)
            )
        )

    def _keyed(
        self,
        table: Table,
        df: DataFrame,
        validate_fn: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
    ) -> DataFrame:
        if table in self.dense:
            return number_accepted_rows(df, validate_fn, order, table.key)
        return _with_key_from_stg_id(validate_fn(df), table)


def _with_key_from_stg_id(validated_df: DataFrame, table: Table) -> DataFrame:
    return validated_df.withColumn(table.key, when(isnull("reason"), col("stg_id")))
