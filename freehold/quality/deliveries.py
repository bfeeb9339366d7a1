"""File- and batch-level checks for problems that row-level validation cannot detect."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    replace,
    sequence,
    signum,
    sort_array,
    split,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from freehold.feeds import Feed
from freehold.functions.cleaning import fold
from freehold.functions.dates import utc_day
from freehold.functions.parsing import is_blank
from freehold.operators.execution import materialize
from freehold.sources.delimited import HEADER_LINE

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_MIN_HISTORY_DAYS = 7
# Floor on the standard deviation, as a fraction, so that a very stable history does not flag normal variation.
_MIN_SPREAD = 0.02
_DAILY_LOAD_THRESHOLD = 0.9


def validate_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compare each file's header with the feed's declared fields, ignoring case and padding.

    Staging reads fields by position, so swapped columns in a source file would otherwise go unnoticed.
    The ``verdict`` is as_declared, reordered, different or absent.
    """
    header = F.max(
        when(col("line_no") == HEADER_LINE, replace("line_text", lit(_BYTE_ORDER_MARK)))
    )
    files = (
        lines.filter(col("feed") == feed.name)
        .groupBy("feed", "file_name")
        .agg(header.alias("header"))
    )

    actual_fields = transform(
        split(coalesce("header", lit("")), re.escape(feed.separator)), fold
    )
    expected_fields = lit(feed.fields)
    verdict = (
        when(is_blank("header"), "absent")
        .when(actual_fields == expected_fields, "as_declared")
        .when(sort_array(actual_fields) == sort_array(expected_fields), "reordered")
        .otherwise("different")
    )
    return files.select(
        "feed",
        "file_name",
        verdict.alias("verdict"),
        array_join(array_except(expected_fields, actual_fields), ",").alias(
            "missing_fields"
        ),
    )


def score_load_anomalies(
    validated: DataFrame, history_days: int = 28, threshold: float = 4
) -> DataFrame:
    """Score each table's daily row and reject counts, from its first load on, against the preceding ``history_days``.

    The scores are z-scores, so they are independent of data volume: one for the square root of the daily
    row count and one for the daily reject rate. A day is ``unusual`` if its volume score exceeds
    ``threshold`` in either direction, if its reject score is above ``threshold``, or if it has no rows
    although nearly every preceding day did. The window has one row per day.
    """
    daily_counts = materialize(
        validated.groupBy("table_name", utc_day("load_date").alias("loaded_on")).agg(
            count("*").alias("rows_staged"), count("reason").alias("rows_rejected")
        )
    )
    next_load = lead("loaded_on").over(
        Window.partitionBy("table_name").orderBy("loaded_on")
    )
    gap_end = coalesce(
        date_sub(next_load, 1), daily_counts.agg(F.max("loaded_on")).scalar()
    )
    load_flag = (col("load_day") == col("loaded_on")).cast("bigint")
    gap_filled = (
        daily_counts.withColumn("gap_end", gap_end)
        .withColumn("load_day", explode(sequence("loaded_on", "gap_end")))
        .select(
            "table_name",
            "load_day",
            *((load_flag * col(name)).alias(name) for name in daily_counts.columns[2:])
        )
    )

    history_window = (
        Window.partitionBy("table_name")
        .orderBy("load_day")
        .rowsBetween(-history_days, -1)
    )
    has_history = count("*").over(history_window) >= _MIN_HISTORY_DAYS

    def z_score(value: Column, min_stddev: Column) -> Column:
        stddev = greatest(stddev_pop(value).over(history_window), min_stddev)
        return when(
            has_history, try_divide(value - avg(value).over(history_window), stddev)
        )

    volume = sqrt("rows_staged")
    reject_rate = try_divide("rows_rejected", "rows_staged")
    scores = {
        "volume_score": z_score(volume, _MIN_SPREAD * avg(volume).over(history_window)),
        "reject_score": z_score(reject_rate, lit(_MIN_SPREAD)),
    }
    is_missing_load = (
        has_history
        & (col("rows_staged") == 0)
        & (avg(signum("rows_staged")).over(history_window) >= _DAILY_LOAD_THRESHOLD)
    )
    is_anomaly = is_missing_load | (
        F.round(greatest(F.abs("volume_score"), "reject_score"), 6) > threshold
    )
    return gap_filled.withColumns(scores).withColumn(
        "unusual", is_anomaly.eqNullSafe(True)
    )
