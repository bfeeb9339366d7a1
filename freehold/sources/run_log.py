"""Append-only load log, with one row written when a run starts and another when it ends."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from freehold.operators.frames import create_single_row_df
from freehold.schemas import LOAD_LOG
from freehold.sources.warehouse import Warehouse

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def now() -> datetime:
    return datetime.now(UTC)


@dataclass
class JobRun:
    """A single run of a job. The job sets ``rows_loaded`` after committing its rows."""

    job: str
    table: str
    started: datetime = field(default_factory=now)
    rows_loaded: int = 0


@contextmanager
def logged_run(
    warehouse: Warehouse, job_name: str, table_name: str = "ALL"
) -> Iterator[JobRun]:
    """Log RUNNING on entry and SUCCESS on exit. If the block raises, log FAILED with the error and re-raise."""
    run = JobRun(job_name, table_name)
    _append_log_entry(warehouse, run, status=RUNNING)
    try:
        yield run
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        _append_log_entry(
            warehouse,
            run,
            status=FAILED,
            run_end=now(),
            rows_loaded=run.rows_loaded,
            error_message=message,
        )
        raise
    _append_log_entry(
        warehouse, run, status=SUCCESS, run_end=now(), rows_loaded=run.rows_loaded
    )


def _append_log_entry(
    warehouse: Warehouse, run: JobRun, **status_fields: object
) -> None:
    entry_df = create_single_row_df(
        warehouse.spark,
        log_id=warehouse.version + 1,
        package_name=run.job,
        table_name=run.table,
        run_start=run.started,
        **status_fields,
    )
    with warehouse.release() as release:
        release.append(LOAD_LOG, entry_df)
