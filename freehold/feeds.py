"""File layouts for the warehouse's three delimited source feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

# Maximum field length in a delimited file, regardless of the staging column's width.
FILE_FIELD_WIDTH = 50


@dataclass(frozen=True)
class Feed:
    """A delimited file layout: string fields in file order, each with its staging column width in characters."""

    name: str
    separator: str
    widths: Mapping[str, int]

    @property
    def fields(self) -> list[str]:
        return list(self.widths)

    @property
    def table(self) -> str:
        """The name of the feed's target staging table."""
        return f"stg_{self.name}"


LISTINGS = Feed(
    name="listings",
    separator=",",
    widths={
        "property_id": 20,
        "property_type": 50,
        "city": 100,
        "country_code": 10,
        "currency_code": 10,
        "price_local": 30,
        "size_sqm": 20,
        "bedrooms": 10,
        "bathrooms": 10,
        "floor_number": 10,
        "year_built": 10,
        "amenities": 500,
        "listing_date": 30,
        "status": 30,
        "agent_id": 20,
    },
)

TRANSACTIONS = Feed(
    name="transactions",
    separator=",",
    widths={
        "transaction_id": 20,
        "property_id": 20,
        "agent_id": 20,
        "transaction_type": 20,
        "sale_price_local": 30,
        "currency_code": 10,
        "commission_pct": 20,
        "commission_amount": 30,
        "transaction_date": 30,
        "buyer_nationality": 100,
        "payment_method": 50,
        "country_code": 10,
    },
)

AGENTS = Feed(
    name="agents",
    separator="|",
    widths={
        "agent_id": 20,
        "agent_name": 200,
        "agency": 200,
        "specialization": 100,
        "country": 10,
        "phone": 50,
        "email": 200,
        "hire_date": 30,
        "active": 10,
        "experience_years": 10,
    },
)

FEEDS = (LISTINGS, TRANSACTIONS, AGENTS)
