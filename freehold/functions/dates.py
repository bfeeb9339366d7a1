"""The warehouse calendar and date attribute expressions, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    sequence,
    trunc,
    unix_micros,
    year,
)

from freehold.functions.parsing import ColumnOrName, column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_SUNDAY, _SATURDAY = 1, 7


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that fact rows may reference."""

    first: date
    last: date

    def contains(self, day: ColumnOrName) -> Column:
        return column(day).between(self.first, self.last)


CALENDAR = Calendar(date(2020, 1, 1), date(2026, 12, 31))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_of_key(key: ColumnOrName) -> Column:
    """Convert an integer yyyymmdd key to a date."""
    key = column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def year_number(day: ColumnOrName) -> Column:
    return year(day).cast("smallint")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - _SUNDAY)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the numeric date parts, keyed by column name. Sunday is day 1 of the week."""
    extractors = {
        "day_of_week": dayofweek,
        "day_of_month": dayofmonth,
        "day_of_year": dayofyear,
        "month_number": month,
        "quarter_number": quarter,
        "year_number": year,
    }
    return {name: extract(day).cast("smallint") for name, extract in extractors.items()}


def calendar_names(day: ColumnOrName) -> dict[str, Column]:
    """Return the English weekday, month and quarter names, keyed by column name."""
    return {
        "day_name": date_format(day, "EEEE"),
        "month_name": date_format(day, "MMMM"),
        "quarter_name": date_format(day, "QQQ"),
    }


def week_of_year(day: ColumnOrName) -> Column:
    """Return the week number. Unlike ISO weeks, weeks start on Sunday and 1 January is always in week 1."""
    days_since_first_week = datediff(day, week_start(trunc(day, "year")))
    return (floor(days_since_first_week / 7) + 1).cast("smallint")


def weekend_flags(day: ColumnOrName) -> dict[str, Column]:
    """Return weekend and weekday flags, treating Saturday and Sunday as the weekend in every market."""
    is_weekend = dayofweek(day).isin(_SATURDAY, _SUNDAY)
    return {"is_weekend": is_weekend, "is_weekday": ~is_weekend}
