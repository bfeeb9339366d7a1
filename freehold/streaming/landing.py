"""Incrementally stage delimited files as they land, instead of running a nightly full reload."""

from pyspark.sql import DataFrame, SparkSession

from freehold.feeds import Feed
from freehold.functions.charsets import UTF_8
from freehold.operators.frames import conform_to_schema
from freehold.operators.validation import accepted, rejected
from freehold.schemas import Table, quarantine_table
from freehold.sources.delimited import (
    feed_from_file_name,
    number_lines,
    scan_lines,
    screen_lines,
    split_fields,
)
from freehold.sources.run_log import now
from freehold.sources.warehouse import Release
from freehold.streaming.job import StreamJob


def streaming_staging_table(feed: Feed) -> Table:
    """Return the staging table that a feed's stream appends to. Source file and line number identify a row."""
    lineage_columns = {
        "load_date": "timestamp",
        "source_file": "string",
        "line_no": "bigint",
    }
    return Table(
        f"{feed.table}_streamed", lineage_columns | dict.fromkeys(feed.fields, "string")
    )


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    charset: str = UTF_8,
    feed: Feed | None = None,
) -> DataFrame:
    """Stream the lines of files in ``landing_dir``, optionally only from files whose name matches ``feed``.

    Producers must finish writing a file before moving it into the directory.
    """
    lines_df = scan_lines(spark.readStream, landing_dir, charset)
    return lines_df.filter(feed_from_file_name() == feed.name) if feed else lines_df


def build_staging_job(lines_df: DataFrame, feed: Feed) -> StreamJob:
    """Build a job that appends valid lines from ``read_landing_stream`` to staging and quarantines the rest."""
    staging_table = streaming_staging_table(feed)

    def load_batch(batch_df: DataFrame, release: Release) -> None:
        run_time = now()
        validated_df = screen_lines(number_lines(batch_df), feed).withColumnRenamed(
            "file_name", "source_file"
        )
        outputs = [
            (staging_table, split_fields(accepted(validated_df), feed)),
            (quarantine_table(staging_table.name), rejected(validated_df)),
        ]
        release.append_all(
            [(table, conform_to_schema(df, table, run_time)) for table, df in outputs]
        )

    return StreamJob(staging_table.name, lines_df, load_batch)
