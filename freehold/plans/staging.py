"""Load landed files into string-typed staging tables and quarantine invalid records."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from freehold import schemas
from freehold.feeds import FEEDS, Feed
from freehold.operators.execution import run_in_parallel
from freehold.operators.frames import conform_to_schema, union_all
from freehold.operators.numbering import number_accepted_rows
from freehold.operators.validation import accepted, rejected
from freehold.schemas import Table, quarantine_table, staging_table
from freehold.sources.delimited import screen_lines, split_fields
from freehold.sources.rates import screen_payloads
from freehold.sources.rosters import validate_rosters
from freehold.sources.run_log import logged_run
from freehold.sources.warehouse import Release, Warehouse

UNASSIGNED_QUARANTINE = quarantine_table("unassigned_files")
ROSTER_QUARANTINE = quarantine_table(schemas.STG_ROSTERS.name)
REJECTED_PAYLOADS = schemas.rejects_table("rejected_payloads", schemas.RATE_PAYLOADS)


def load_feeds(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> int:
    """Overwrite the feeds' staging and quarantine tables in one release, and return the staged row count.

    ``lines`` has ``feed``, ``file_name``, ``line_no`` and ``line_text``, as returned by ``read_landing_folder``.
    Lines from files that match no feed go to a separate quarantine table.
    """
    warehouse.ensure(schemas.LOAD_LOG, *map(staging_table, feeds))
    with logged_run(warehouse, "load_staging") as run:
        with warehouse.release() as release:
            *staged_dfs, _ = run_in_parallel(
                warehouse.spark,
                *(
                    partial(stage_feed, lines, feed, release, run_time)
                    for feed in feeds
                ),
                lambda: release.replace(
                    UNASSIGNED_QUARANTINE, _build_unassigned_quarantine(lines, run_time)
                ),
            )
        run.rows_loaded = union_all(df.select("stg_id") for df in staged_dfs).count()
    return run.rows_loaded


def _build_unassigned_quarantine(lines: DataFrame, run_time: datetime) -> DataFrame:
    unassigned = lines.filter(
        ~col("feed").isin([feed.name for feed in FEEDS]).eqNullSafe(True)
    )
    quarantined = unassigned.withColumn("reason", lit("unknown_feed"))
    return conform_to_schema(
        quarantined,
        UNASSIGNED_QUARANTINE,
        run_time,
        mapping={"source_file": "file_name"},
    )


def number_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate one feed's lines and assign the accepted ones a sequential ``stg_id`` by file name and line number."""
    feed_lines = lines.filter(col("feed") == feed.name).select(
        "file_name", "line_no", "line_text"
    )
    numbered = number_accepted_rows(
        feed_lines, partial(screen_lines, feed=feed), ["file_name", "line_no"], "stg_id"
    )
    return numbered.withColumnRenamed("file_name", "source_file")


def stage_feed(
    lines: DataFrame, feed: Feed, release: Release, run_time: datetime
) -> DataFrame:
    """Overwrite one feed's staging and quarantine tables, and return the staged rows."""
    numbered = number_feed_lines(lines, feed)
    return _replace_staging_tables(
        release,
        run_time,
        (staging_table(feed), split_fields(accepted(numbered), feed)),
        (quarantine_table(feed.table), rejected(numbered)),
    )


def stage_rosters(files: DataFrame, release: Release, run_time: datetime) -> DataFrame:
    """Overwrite the staged branch rosters, quarantining undecodable files and lines with the wrong field count."""
    valid_rows, rejects = validate_rosters(files)
    quarantined = rejects.withColumnRenamed("file_name", "source_file")
    return _replace_staging_tables(
        release,
        run_time,
        (schemas.STG_ROSTERS, valid_rows),
        (ROSTER_QUARANTINE, quarantined),
    )


def stage_rate_payloads(
    payloads: DataFrame, release: Release, run_time: datetime
) -> DataFrame:
    """Overwrite the staged exchange rates and the rejected payloads table."""
    rates, rejects = screen_payloads(payloads)
    return _replace_staging_tables(
        release, run_time, (schemas.STG_RATES, rates), (REJECTED_PAYLOADS, rejects)
    )


def _replace_staging_tables(
    release: Release,
    run_time: datetime,
    staged: tuple[Table, DataFrame],
    quarantined: tuple[Table, DataFrame],
) -> DataFrame:
    stored = release.replace_all(
        [
            (table, conform_to_schema(df, table, run_time))
            for table, df in (staged, quarantined)
        ]
    )
    return stored[staged[0].name]


def read_quarantine(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Read the quarantined lines of all feeds."""
    return _union_feed_tables(
        warehouse, {feed.name: quarantine_table(feed.table) for feed in feeds}
    )


def build_file_report(
    lines: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count staged and quarantined lines per landed file, including header-only files."""
    landed = lines.filter(col("feed").isin([feed.name for feed in feeds])).select(
        "feed", "file_name"
    )
    staged = _union_feed_tables(
        warehouse, {feed.name: staging_table(feed) for feed in feeds}
    )
    stored = union_all([staged, read_quarantine(warehouse, feeds)]).withColumnRenamed(
        "source_file", "file_name"
    )
    return (
        union_all([landed, stored])
        .groupBy("feed", "file_name")
        .agg(
            count("stg_id").alias("rows_staged"),
            *(
                count_if(col("reason") == reason).alias(f"rows_{reason}")
                for reason in ("ragged", "too_wide")
            ),
        )
    )


def _union_feed_tables(warehouse: Warehouse, tables: dict[str, Table]) -> DataFrame:
    return union_all(
        warehouse.read(table).select(lit(feed_name).alias("feed"), "*")
        for feed_name, table in tables.items()
    )
