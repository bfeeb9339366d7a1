"""Cleaning rules that standardize values across source systems."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    create_map,
    isnull,
    lit,
    lower,
    sort_array,
    split,
    trim,
    try_element_at,
    upper,
    when,
)

from freehold.functions.parsing import ColumnOrName, as_positional_date, column

# Known misspellings, in uppercase, mapped to their canonical values.
PROPERTY_TYPE_FIXES = {
    "APARTMNT": "Apartment",
    "VLLA": "Villa",
    "AVAILBLE": "Apartment",
}
STATUS_FIXES = {"SOLD": "Sold", "AVAILBLE": "Available"}
PAYMENT_METHOD_FIXES = {"BANK TRANSFER": "Bank Transfer", "INSTALMENT": "Installment"}

# Uppercase flag values that parse as true.
TRUE_FLAGS = ("Y", "YES", "1", "TRUE")

# Placeholder that source systems use for a missing phone number.
NO_PHONE = "N/A"

# Dimension defaults for a missing date and for a country outside the markets below.
UNKNOWN_DATE = date(1900, 1, 1)
UNKNOWN_PLACE = "Unknown"

# Supported markets as (country code, name, sales region).
COUNTRIES = (
    ("US", "United States", "North America"),
    ("UK", "United Kingdom", "Europe"),
    ("UAE", "UAE", "Middle East"),
    ("SA", "Saudi Arabia", "Middle East"),
    ("EG", "Egypt", "Middle East"),
)


def _map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, column(key))


def recode(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Trim the text and replace it if it matches an uppercase key of ``replacements``, ignoring case."""
    trimmed = trim(text)
    return coalesce(_map_lookup(upper(trimmed), replacements), trimmed)


def clean_property_type(text: ColumnOrName) -> Column:
    return recode(text, PROPERTY_TYPE_FIXES)


def clean_status(text: ColumnOrName) -> Column:
    return recode(text, STATUS_FIXES)


def clean_payment_method(text: ColumnOrName) -> Column:
    return recode(text, PAYMENT_METHOD_FIXES)


def clean_flag(text: ColumnOrName) -> Column:
    """Return true for null or any of ``TRUE_FLAGS`` (ignoring case and padding), and false otherwise."""
    return isnull(text) | upper(trim(text)).isin(*TRUE_FLAGS)


def clean_phone(text: ColumnOrName) -> Column:
    """Return the phone number unchanged, or an empty string if it is null or ``NO_PHONE``."""
    return when(trim(text) != NO_PHONE, column(text)).otherwise("")


def clean_dimension_date(text: ColumnOrName) -> Column:
    """Parse a positional date, returning ``UNKNOWN_DATE`` for null input and null for malformed input."""
    return when(isnull(text), lit(UNKNOWN_DATE)).otherwise(as_positional_date(text))


def truncate_code(text: ColumnOrName, width: int) -> Column:
    """Trim a code and truncate it to the fixed width of its column."""
    return trim(text).substr(1, width)


def country_name(code: ColumnOrName) -> Column:
    """Look up the country name by exact country code, defaulting to ``UNKNOWN_PLACE``."""
    return coalesce(
        _map_lookup(code, {key: name for key, name, _ in COUNTRIES}), lit(UNKNOWN_PLACE)
    )


def region(code: ColumnOrName) -> Column:
    """Look up the sales region by exact country code, defaulting to ``UNKNOWN_PLACE``."""
    return coalesce(
        _map_lookup(code, {key: region_name for key, _, region_name in COUNTRIES}),
        lit(UNKNOWN_PLACE),
    )


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparisons that ignore case and padding."""
    return lower(trim(text))


def amenity_set(text: ColumnOrName) -> Column:
    """Split a pipe-delimited list into sorted, distinct, non-empty lowercase entries. Null gives an empty array."""
    entries = split(fold(coalesce(text, lit(""))), r" *+\| *+")
    return sort_array(array_distinct(array_remove(entries, "")))
