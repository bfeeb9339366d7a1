"""Read input tables stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS, Feed
from freehold.schemas import STG_AGENTS, STG_LISTINGS, STG_TRANSACTIONS, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


@dataclass(frozen=True)
class StagingTables:
    """The three staging tables that the star schema is built from."""

    listings: DataFrame
    transactions: DataFrame
    agents: DataFrame

    @classmethod
    def from_reader(cls, read_fn: Callable[[Table], DataFrame]) -> StagingTables:
        return cls(
            read_fn(STG_LISTINGS), read_fn(STG_TRANSACTIONS), read_fn(STG_AGENTS)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> StagingTables:
        return cls.from_reader(partial(read_table, spark, data_dir))

    def by_feed(self) -> list[tuple[Feed, DataFrame]]:
        return [
            (LISTINGS, self.listings),
            (TRANSACTIONS, self.transactions),
            (AGENTS, self.agents),
        ]
