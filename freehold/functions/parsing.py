"""Parse raw staging strings into typed values. Malformed input parses as null.

Spark's casts are too permissive for a warehouse (they accept ``NaN``, ``1d`` and a bare year as a date),
so each cast is guarded by a regex. Only the space character counts as padding.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    replace,
    shiftright,
    trim,
    when,
)

ColumnOrName = Column | str

_ID_PATTERN = r"\A *[0-9]{1,18} *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2} *\z"
_POSITIONAL_DATE_PATTERN = r"(?s)\A(?!0000)[0-9]{4}.[0-9]{2}.[0-9]{2}"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only spaces. Never returns null."""
    return ~has_text(text)


def has_text(text: ColumnOrName) -> Column:
    """Return true if the text contains a non-space character. Never returns null."""
    return isnotnull(text) & (trim(text) != "")


def as_id(text: ColumnOrName) -> Column:
    """Parse 1 to 18 digits as a bigint, so that ``007`` and ``7`` are the same id."""
    text = column(text)
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def as_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_smallint(text: ColumnOrName) -> Column:
    """Parse an integer from -32768 to 32767 as a smallint."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("smallint"))


def as_tinyint(text: ColumnOrName) -> Column:
    """Parse an integer from 0 to 255, returned as a smallint because Spark's byte type is signed."""
    value = as_smallint(text)
    return when(shiftright(value, 8) == 0, value)


def as_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    text = column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def as_positive_number(text: ColumnOrName) -> Column:
    """Parse a finite number greater than zero as a double."""
    text = column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_positive(value), value)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for a finite double greater than zero. Spark orders NaN above infinity, so NaN is excluded too."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def as_date(text: ColumnOrName) -> Column:
    """Parse a year-first date separated by dashes or slashes, such as ``2024/1/5``. No other text is allowed."""
    text = column(text)
    return when(
        text.rlike(_DATE_PATTERN), replace(text, lit("/"), lit("-")).try_cast("date")
    )


def as_positional_date(text: ColumnOrName) -> Column:
    """Parse a date from character positions 1-4, 6-7 and 9-10, ignoring separators and trailing text."""
    text = column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(6, 2), text.substr(9, 2))
    return when(text.rlike(_POSITIONAL_DATE_PATTERN), iso_date.try_cast("date"))


def is_malformed(text: ColumnOrName, value: ColumnOrName) -> Column:
    """Return true if non-null ``text`` parsed to a null ``value``, meaning a strict conversion would fail."""
    return isnotnull(text) & isnull(value)
