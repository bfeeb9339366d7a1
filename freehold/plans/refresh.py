"""Daily full refresh: stage the landed files, load the star schema and publish the marts."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame

from freehold.feeds import FEEDS, Feed
from freehold.functions.dates import CALENDAR, Calendar
from freehold.plans.rates_load import RateSources
from freehold.plans.staging import load_feeds
from freehold.plans.star_load import (
    DIMENSIONS_WRITTEN,
    Progress,
    ignore_progress,
    load_star,
)
from freehold.plans.views import publish_views
from freehold.schemas import FACT_SALES
from freehold.sources.catalog import is_attached
from freehold.sources.run_log import logged_run
from freehold.sources.tables import StagingTables
from freehold.sources.warehouse import Warehouse

FILES_STAGED = "files staged"
VIEWS_PUBLISHED = "views published"


class MissingFeedError(FileNotFoundError):
    """Raised when a required feed has no file, since a full refresh would empty its tables."""


class SimulatedFailure(Exception):
    """Failure injected during a recovery drill."""


def refresh(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    calendar: Calendar = CALENDAR,
    strict: bool = False,
    required_feeds: Sequence[Feed] = FEEDS,
    progress: Progress = ignore_progress,
    rates: RateSources | None = None,
) -> int:
    """Run the full refresh and return the number of facts.

    The job stops at the first failed step. Each step fully overwrites its tables, so rerunning after
    a failure or a success is idempotent apart from audit timestamps and the log. A feed without a
    file would empty its tables, so it fails the job unless it is left out of ``required_feeds``.
    New ``rates`` are published in the same release as the star schema.
    """
    with logged_run(warehouse, "refresh") as run:
        _require_feeds(lines, required_feeds)
        load_feeds(lines, warehouse, run_time)
        progress(FILES_STAGED)
        load_stats = load_star(
            StagingTables.from_reader(warehouse.read),
            warehouse,
            run_time,
            calendar,
            strict,
            progress,
            rates,
        )
        run.rows_loaded = load_stats.rows[FACT_SALES.name]
        if not is_attached(warehouse):
            publish_views(warehouse)
        progress(VIEWS_PUBLISHED)
    return run.rows_loaded


def _require_feeds(lines: DataFrame, feeds: Sequence[Feed]) -> None:
    names = [feed.name for feed in feeds]
    landed = {
        row.feed
        for row in lines.select("feed")
        .filter(lines.feed.isin(names))
        .distinct()
        .collect()
    }
    if missing := [name for name in names if name not in landed]:
        raise MissingFeedError(f"No file has landed for {' and '.join(missing)}.")


def run_recovery_drill(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    stop_after: str = DIMENSIONS_WRITTEN,
    required_feeds: Sequence[Feed] = FEEDS,
) -> int:
    """Fail a refresh after the given step and rerun it to verify that a deployment recovers without intervention."""

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise SimulatedFailure(f"stopped on purpose after '{step}'")

    with suppress(SimulatedFailure):
        refresh(
            lines,
            warehouse,
            run_time,
            required_feeds=required_feeds,
            progress=inject_failure,
        )
    return refresh(lines, warehouse, run_time, required_feeds=required_feeds)
