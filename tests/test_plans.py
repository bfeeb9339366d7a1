"""Operational behavior of the batch jobs: reruns, failures, restarts, views and storage layout."""

import json
import os
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from freehold import schemas
from freehold.crosscheck import statement
from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS
from freehold.operators.execution import SMALL_TASK_SETTING
from freehold.plans import queries
from freehold.plans.refresh import refresh
from freehold.plans.staging import UNASSIGNED_QUARANTINE, load_feeds
from freehold.quality.runs import summarize_runs
from freehold.sources.delimited import read_landing_folder
from freehold.sources.tables import read_table
from freehold.sources.warehouse import Warehouse
from freehold.star.build import StarSchemaBuilder
from freehold.star.marts import FULL_DASHBOARD, MARTS, SALES_BY_LOCATION
from tests.compare import assert_matches_sql
from tests.rows import (
    RUN_TIME,
    agent,
    at,
    to_delimited_text,
    frame,
    listing,
    staging,
    transaction,
    values,
)


def create_landed_lines_df(
    spark, transactions, listings=(listing(),), agents=(agent(),)
):
    feed_rows = [(LISTINGS, listings), (AGENTS, agents), (TRANSACTIONS, transactions)]
    lines = (
        {
            "feed": feed.name,
            "file_name": f"{feed.name}.csv",
            "line_no": line_no,
            "line_text": line_text,
        }
        for feed, rows in feed_rows
        for line_no, line_text in enumerate(
            to_delimited_text(feed, rows).split("\n"), start=1
        )
    )
    return frame(spark, schemas.LANDED_LINES, lines)


def collect_warehouse_tables(warehouse: Warehouse) -> dict[str, list]:
    tables = warehouse.read_all()
    del tables[schemas.LOAD_LOG.name]
    return {name: values(df, *df.columns) for name, df in tables.items()}


def get_job_outcomes(warehouse: Warehouse, job_name: str) -> list[tuple]:
    runs_df = summarize_runs(warehouse.read(schemas.LOAD_LOG)).filter(
        col("package_name") == job_name
    )
    return values(runs_df, "outcome", "rows_loaded", by="log_id")


def corrupt_unmatched_fact_files(
    root: Path, column_name: str, value: str | None
) -> None:
    for path in (root / "fact_sales").rglob("*.parquet"):
        if value not in pq.ParquetFile(path).read()[column_name].to_pylist():
            path.write_bytes(b"corrupted for the test: reading this file fails")


@pytest.fixture(scope="module")
def messy_lines(spark, messy_dir):
    return read_table(spark, messy_dir, schemas.LANDED_LINES)


@pytest.fixture(scope="module")
def undisturbed(spark, messy_lines):
    warehouse = Warehouse.scratch(spark)
    refresh(messy_lines, warehouse, RUN_TIME)
    return collect_warehouse_tables(warehouse)


def test_staging_is_idempotent_and_quarantines_with_line_numbers(spark, warehouse):
    lines_df = create_landed_lines_df(
        spark, [transaction(), transaction(payment_method="a,b"), transaction()]
    )
    assert [load_feeds(lines_df, warehouse, RUN_TIME) for _ in range(2)] == [4, 4]
    assert values(warehouse.read(schemas.STG_TRANSACTIONS), "stg_id", "load_date") == [
        (1, RUN_TIME),
        (2, RUN_TIME),
    ]
    quarantine_df = warehouse.read(schemas.quarantine_table(TRANSACTIONS.table))
    assert values(quarantine_df, "source_file", "line_no", "reason") == [
        ("transactions.csv", 3, "ragged")
    ]
    assert get_job_outcomes(warehouse, "load_staging") == [
        ("SUCCESS", 4),
        ("SUCCESS", 4),
    ]


def test_every_staged_row_is_loaded_or_rejected(undisturbed):
    for feed, target_table in (
        ("listings", "dim_property"),
        ("agents", "dim_agent"),
        ("transactions", "fact_sales"),
    ):
        assert undisturbed[target_table] and undisturbed[f"rejected_{feed}"]
        assert len(undisturbed[f"stg_{feed}"]) == len(undisturbed[target_table]) + len(
            undisturbed[f"rejected_{feed}"]
        )


def test_missing_required_file_fails_refresh_before_truncating_tables(spark, warehouse):
    lines_df = create_landed_lines_df(spark, []).filter(col("feed") != AGENTS.name)
    with pytest.raises(FileNotFoundError, match="agents"):
        refresh(lines_df, warehouse, RUN_TIME)
    assert warehouse.table_names() == ["load_log"] and get_job_outcomes(
        warehouse, "refresh"
    ) == [("FAILED", 0)]


def test_misnamed_file_fails_refresh_and_is_quarantined_by_staging(
    spark, warehouse, tmp_path
):
    refresh(create_landed_lines_df(spark, [transaction()]), warehouse, RUN_TIME)
    tables_before = collect_warehouse_tables(warehouse)
    files = {
        "listings.csv": (LISTINGS, [listing()]),
        "agents.txt": (AGENTS, [agent()]),
        "txns.csv": (TRANSACTIONS, []),
    }
    for file_name, content in files.items():
        (tmp_path / file_name).write_text(to_delimited_text(*content))
    lines_df = read_landing_folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="transactions"):
        refresh(lines_df, warehouse, RUN_TIME)
    assert collect_warehouse_tables(warehouse) == tables_before and get_job_outcomes(
        warehouse, "refresh"
    ) == [("SUCCESS", 1), ("FAILED", 0)]
    load_feeds(lines_df, warehouse, RUN_TIME)
    assert values(warehouse.read(UNASSIGNED_QUARANTINE), "source_file", "reason") == [
        ("txns.csv", "unknown_feed")
    ]


def test_load_log_has_expected_counts_and_increasing_timestamps(spark, messy_dir):
    log_df = queries.load_log(spark, messy_dir)
    counts_df = log_df.select("package_name", "table_name", "status", "rows_loaded")
    assert_matches_sql(counts_df, statement("logged_counts"), messy_dir)
    timestamps = [
        run_end or run_start
        for run_start, run_end in values(log_df, "run_start", "run_end", by="log_id")
    ]
    assert timestamps == sorted(set(timestamps))


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record the DataFrames that are checkpointed during the test."""
    dataframe_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return checkpointed_dfs


def test_fact_id_assignment_shuffles_raw_transaction_columns_once(
    spark, as_if_large, configure, checkpointed
):
    configure(SMALL_TASK_SETTING, 10)
    configure("spark.sql.adaptive.enabled", False)
    deals = [
        transaction(stg_id=key // 2, property_id=str(1 + key % 2 * 8))
        for key in range(60)
    ]
    deals += [deals[10], transaction(stg_id=None), transaction(stg_id=7, agent_id=None)]
    validated_df = StarSchemaBuilder(staging(spark, transactions=deals)).transactions
    expected_stg_ids = [None, *sorted([5, *range(30)])]
    assert values(validated_df.filter("reason IS NULL"), "fact_id", "stg_id") == list(
        enumerate(expected_stg_ids, start=1)
    )
    rejected_rows = values(
        validated_df.filter("reason IS NOT NULL").select("reason", "raw.*"),
        "reason",
        "property_id",
    )
    assert rejected_rows == [("orphan", "9")] * 30 + [("unknown_agent", "1")]

    plan = spark._jvm.PythonSQLUtils.explainString(
        checkpointed[-1]._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\braw#", plan)) == 1
