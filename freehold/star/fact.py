"""The sales fact table: one row per valid staged transaction that matches all of its dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from freehold.feeds import TRANSACTIONS
from freehold.functions.dates import Calendar, date_key
from freehold.functions.measures import days_on_market, price_per_area
from freehold.functions.parsing import as_id
from freehold.operators.execution import run_in_parallel, store
from freehold.operators.joins import (
    HotKeys,
    find_hot_keys_per_lookup,
    lookup,
    filter_to_batch_keys,
)
from freehold.operators.numbering import number_rows_with_lookup
from freehold.operators.validation import accepted
from freehold.star.records import TRANSACTION_PARSERS
from freehold.star.screening import with_reject_reason, nest_raw_fields

_NATURAL_KEYS = ("property_id", "agent_id", "country_code")


class FactLookups(NamedTuple):
    """Dimension lookup tables for the fact table, each with one row per natural key.

    ``properties`` also includes properties whose first listing was rejected, with a null surrogate key,
    so that their transactions can be distinguished from those of a property that was never listed.
    """

    properties: DataFrame
    agents: DataFrame
    locations: DataFrame

    def stored(self) -> FactLookups:
        """Materialize the lookups for reuse across batches."""
        return FactLookups(
            *run_in_parallel(
                self.properties.sparkSession, *(partial(store, df) for df in self)
            )
        )

    def for_batch(self, transactions: DataFrame) -> FactLookups:
        """Filter the property lookup to the ids in a small batch, to avoid shuffling the other properties."""
        batch_keys = transactions.select(as_id("property_id").alias("property_id"))
        return self._replace(
            properties=filter_to_batch_keys(
                self.properties, batch_keys, ["property_id"]
            )
        )


def hot_references(transactions: DataFrame) -> list[HotKeys]:
    """Find the hot property and agent ids: those with too many staged transactions for a single task."""
    key_columns = ("property_id", "agent_id")
    ids = transactions.select(
        "stg_id", *(as_id(name).alias(name) for name in key_columns)
    )
    return find_hot_keys_per_lookup(ids, [[name] for name in key_columns], "stg_id")


def resolve_dimension_keys(
    transactions: DataFrame, lookups: FactLookups, hot: list[HotKeys] | None = None
) -> DataFrame:
    """Look up each staged transaction's dimensions by natural key. Other fields stay raw to keep the joins narrow."""
    keyed = nest_raw_fields(transactions, TRANSACTIONS).withColumns(
        _parse_natural_keys()
    )
    return _join_dimensions(keyed, lookups, hot or hot_references(transactions))


def number_transactions(
    transactions: DataFrame,
    lookups: FactLookups,
    calendar: Calendar,
    hot: list[HotKeys],
    bounds: Sequence[int],
    tiebreakers: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Resolve dimension keys, validate the transactions, and assign accepted rows a ``fact_id`` from ``start``.

    Rows are ordered by ``stg_id``, then by ``tiebreakers``. ``bounds`` holds the range partition bounds of
    ``stg_id``. The raw fields are shuffled only once, no matter how many dimensions are too large to broadcast.
    """
    lookup_fn = partial(_join_dimensions, lookups=lookups, hot=hot)
    validate_fn = partial(screen_transactions, calendar=calendar)
    nested = nest_raw_fields(transactions, TRANSACTIONS)
    order_by = ["stg_id", *tiebreakers]
    return number_rows_with_lookup(
        nested,
        _parse_natural_keys(),
        lookup_fn,
        validate_fn,
        order_by,
        "fact_id",
        bounds,
        start,
    )


def _parse_natural_keys() -> dict[str, Column]:
    return {name: TRANSACTION_PARSERS[name](f"raw.{name}") for name in _NATURAL_KEYS}


def _join_dimensions(
    keyed: DataFrame, lookups: FactLookups, hot: list[HotKeys]
) -> DataFrame:
    hot_properties, hot_agents = hot
    with_property = lookup(
        keyed, lookups.properties, ["property_id"], hot=hot_properties
    )
    with_agent = lookup(with_property, lookups.agents, ["agent_id"], hot=hot_agents)
    return lookup(with_agent, lookups.locations, ["city", "country_code"])


def screen_transactions(found: DataFrame, calendar: Calendar) -> DataFrame:
    """Parse the non-key fields of rows from ``resolve_dimension_keys`` and set ``reason`` to the first failed rule."""
    typed = found.withColumns(
        {
            name: parser(f"raw.{name}")
            for name, parser in TRANSACTION_PARSERS.items()
            if name not in _NATURAL_KEYS
        }
    )
    rules = {
        "missing_id": isnotnull("transaction_id") & isnotnull("property_id"),
        "orphan": col("is_listed"),
        "invalid_price": col("sale_price_local") > 0,
        "invalid_commission": col("commission_pct") > 0,
        "invalid_date": isnotnull("transaction_date"),
        "rejected_property": isnotnull("property_key"),
        "unknown_agent": isnotnull("agent_key"),
        "date_out_of_range": calendar.contains("transaction_date"),
        "unknown_location": isnotnull("location_key"),
        "bad_listing_date": calendar.contains("listed_on"),
    }
    return with_reject_reason(typed, rules)


def build_fact_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted transactions with date keys and measures. The source commission is not recalculated."""
    return accepted(validated).withColumns(
        {
            "date_key": date_key("transaction_date"),
            "listing_date_key": date_key("listed_on"),
            "days_on_market": days_on_market("listed_on", "transaction_date"),
            "price_per_sqm_local": price_per_area("sale_price_local", "size_sqm"),
        }
    )
