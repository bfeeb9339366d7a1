"""Fact table measures derived from prices, sizes and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    lit,
    signum,
    try_divide,
    when,
)

from freehold.functions.parsing import ColumnOrName, column

# At or above this many cents, a double has no fractional part to round.
_WHOLE_CENTS_THRESHOLD = 2.0**52

# Conservative bound on the relative error of dividing two doubles parsed from text.
_QUOTIENT_ERROR = 1e-14


def days_on_market(listing_date: ColumnOrName, deal_date: ColumnOrName) -> Column:
    """Return the days from listing to deal, which is negative if the deal predates its listing."""
    return datediff(deal_date, listing_date)


def price_per_area(price: ColumnOrName, area: ColumnOrName) -> Column:
    """Divide price by area, rounding half away from zero to two decimals. Return 0 if the area is 0 or null.

    Double arithmetic handles nearly every row. Only quotients within floating-point error of half a cent
    (2.01 / 2 is 1.00499... in binary) fall back to an exact decimal comparison, which is much slower.
    """
    price, area = column(price), column(area)
    quotient = try_divide(price, area)
    cents = F.abs(quotient) * 100
    whole_cents = floor(cents)
    tie_offset = cents - whole_cents - 0.5

    tie_half_cents = (whole_cents.cast("double") * 2 + 1).try_cast("decimal(16,0)")
    exact_round_up = F.abs(price).try_cast(
        "decimal(30,14)"
    ) * 200 >= tie_half_cents * F.abs(area).try_cast("decimal(21,14)")
    round_up = coalesce(
        when(F.abs(tie_offset) <= cents * _QUOTIENT_ERROR, exact_round_up),
        tie_offset >= 0,
    )

    signed_cents = signum(quotient).cast("bigint") * (
        whole_cents + round_up.cast("bigint")
    )
    return when(cents < _WHOLE_CENTS_THRESHOLD, signed_cents / 100).otherwise(
        coalesce(quotient, lit(0.0))
    )
