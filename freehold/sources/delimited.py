"""Read unquoted delimited files from a landing folder as numbered lines, and parse the lines into fields.

Spark's CSV reader pads or truncates lines with the wrong field count and provides no line numbers. Staging must
quarantine such lines and preserve arrival order, so files are read as text and split using the feed's layout.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from freehold.feeds import FEEDS, FILE_FIELD_WIDTH, Feed
from freehold.functions.charsets import UTF_8, decode_leniently
from freehold.operators.execution import materialize
from freehold.operators.joins import lookup
from freehold.sources.files import Folder

HEADER_LINE = 1


def read_landing_folder(
    spark: SparkSession, folder: str, charset: str = UTF_8
) -> DataFrame:
    """Read all files in a folder as numbered lines, with ``feed`` derived from the file name (null if no match)."""
    return number_lines(scan_lines(spark.read, folder, charset)).withColumn(
        "feed", feed_from_file_name()
    )


def feed_from_file_name() -> Column:
    """Extract the first feed name found in the base name of ``file_name``."""
    base_name = lower(substring_index("file_name", "/", -1))
    return regexp_substr(base_name, lit("|".join(feed.name for feed in FEEDS)))


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, charset: str = UTF_8
) -> DataFrame:
    """Read LF- or CRLF-terminated lines with their file and block metadata, in batch or streaming mode.

    ``file_name`` is the path relative to ``folder``, so same-named files in different subfolders stay distinct.
    """
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    path_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{Folder(text_df.sparkSession, folder).depth}}}/(.+)"
    relative_path = regexp_extract("_metadata.file_path", path_pattern, 1)
    return text_df.select(
        "_metadata.file_path",
        # The metadata path is URL-encoded. Escape literal plus signs so they are not decoded as spaces.
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        "_metadata.file_block_start",
        col("_metadata.file_modification_time").alias("landed_at"),
        regexp_replace(
            decode_leniently(col("value").cast("binary"), charset), r"\r\z", ""
        ).alias("line_text"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to the output of ``scan_lines``, which must not have been shuffled.

    A large file is read as many blocks in parallel. A line's number is its position in its block plus
    the line count of all preceding blocks, so only one row per block needs to be sorted.
    """
    indexed_df = materialize(
        scanned_df.withColumn("place", monotonically_increasing_id())
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*block_keys, (cumulative_lines - col("last_place")).alias("shift"))
    )
    return lookup(indexed_df, offsets_df, block_keys).select(
        "file_name",
        (col("place") + col("shift")).alias("line_no"),
        "landed_at",
        "line_text",
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header and empty lines."""
    return lines.filter((col("line_no") != HEADER_LINE) & (col("line_text") != ""))


def screen_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate a feed's data lines, setting ``reason`` to ``ragged`` or ``too_wide`` if a line cannot be staged."""
    separator = re.escape(feed.separator)
    pattern = separator.join(
        f"[^{separator}]{{0,{min(width, FILE_FIELD_WIDTH)}}}+"
        for width in feed.widths.values()
    )
    reason = when(has_expected_field_count(feed), "too_wide").otherwise("ragged")
    return filter_data_lines(lines).withColumn(
        "reason", when(~col("line_text").rlike(rf"\A{pattern}\z"), reason)
    )


def has_expected_field_count(feed: Feed) -> Column:
    """Check whether ``line_text`` has exactly the number of fields that the feed defines."""
    return size(_values(feed)) == len(feed.fields)


def split_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``line_text`` with one string column per feed field. Empty fields become null; others are unchanged."""
    fields = {
        name: nullif(get("_values", index), lit(""))
        for index, name in enumerate(feed.fields)
    }
    return (
        lines.withColumn("_values", _values(feed))
        .withColumns(fields)
        .drop("_values", "line_text")
    )


def _values(feed: Feed) -> Column:
    return split("line_text", re.escape(feed.separator))
