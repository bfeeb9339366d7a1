"""Upserts for Type 1 slowly changing dimensions: attributes are overwritten, surrogate keys never change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from freehold.operators.dedup import last_per_key
from freehold.operators.numbering import next_number, number_rows
from freehold.operators.ordered import ordered_groups


@dataclass(frozen=True)
class Type1Dimension:
    """The key, attribute and audit columns of an SCD Type 1 dimension, with its upsert logic.

    A *change set* has one row per natural key with the attributes to store, both audit timestamps,
    ``arrival`` (the order in which new members get surrogate keys) and ``revised`` (whether the row
    combines several differing updates).
    """

    surrogate_key: str
    natural_key: str
    attributes: tuple[str, ...]
    inserted: str = "dwh_insert_date"
    updated: str = "dwh_update_date"

    def next_key(self, dimension_df: DataFrame) -> int:
        return next_number(dimension_df, self.surrogate_key)

    def changes(
        self, updates_df: DataFrame, arrival_col: str, audit_time: Column
    ) -> DataFrame:
        """Build a change set from updates that are already deduplicated by natural key."""
        return updates_df.select(
            self.natural_key,
            *self.attributes,
            audit_time.alias(self.inserted),
            audit_time.alias(self.updated),
            col(arrival_col).alias("arrival"),
            lit(False).alias("revised"),
        )

    def net_changes(
        self, updates_df: DataFrame, arrival_col: str, audit_time: Column
    ) -> DataFrame:
        """Build a change set equivalent to applying the updates one at a time in ``arrival_col`` order."""
        attribute_struct = struct(*self.attributes)
        changed_df = (
            ordered_groups(
                self.changes(updates_df, arrival_col, audit_time),
                [self.natural_key],
                ["arrival"],
            )
            .previous("before", attribute_struct)
            .rows.filter(~attribute_struct.eqNullSafe(col("before")))
            .drop("before")
        )
        aggregations = {
            self.inserted: min_by(self.inserted, "arrival"),
            "arrival": F.min("arrival"),
            "revised": count("*") > 1,
        }
        return last_per_key(changed_df, [self.natural_key], ["arrival"], **aggregations)

    def merge(
        self, dimension_df: DataFrame, changes_df: DataFrame, next_key: int
    ) -> DataFrame:
        """Return the dimension rows to insert or update. Unchanged rows are omitted, as they need no write."""
        unmatched_df = changes_df.join(dimension_df, self.natural_key, "left_anti")
        inserted_df = number_rows(
            unmatched_df, ["arrival"], self.surrogate_key, next_key
        )

        update_cols = [*self.attributes, self.updated]
        incoming_df = changes_df.select(
            self.natural_key, struct(*update_cols).alias("new"), "revised"
        )
        has_changed = struct(*self.attributes) != struct(
            *(f"new.{name}" for name in self.attributes)
        )
        updated_df = (
            dimension_df.join(incoming_df, self.natural_key)
            .filter(col("revised") | has_changed)
            .withColumns({name: col(f"new.{name}") for name in update_cols})
        )
        output_cols = [
            self.surrogate_key,
            self.natural_key,
            self.inserted,
            *update_cols,
        ]
        return updated_df.select(*output_cols).unionByName(
            inserted_df.select(*output_cols)
        )
