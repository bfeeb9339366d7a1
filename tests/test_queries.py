"""Test every registered query against its DuckDB reference SQL, on empty tables, and for plan scalability.

Small queries spend most of their time in single-threaded planning, so each test's fixture runs the checks
concurrently and each parametrized case reports its own result.
"""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from freehold.crosscheck import has_statement, statement
from freehold.operators.execution import materialize
from freehold.registry import discover_queries
from tests.compare import assert_matches_sql
from tests.settings import LARGE_DATA_CONF, settings

QUERIES = discover_queries()

# Expected row counts for reports that always return a fixed set of rows.
FIXED_ROW_COUNTS = {
    "check_foreign_keys": 6,
    "check_keys_not_null": 10,
    "dim_date": 2557,
    "load_log": 6,
    "staging_profile": 37,
}

# Operators that scale poorly: Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)

# Every top-N-per-key window must apply a partial group limit before its shuffle.
RANKING_WINDOW_PATTERN = re.compile(r"Window \[row_number\(\).* AS \w*rank#")
PARTIAL_GROUP_LIMIT_PATTERN = re.compile(r"WindowGroupLimit .*Partial")


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not UNSCALABLE_PLAN_PATTERN.findall(plan)
    assert len(RANKING_WINDOW_PATTERN.findall(plan)) <= len(
        PARTIAL_GROUP_LIMIT_PATTERN.findall(plan)
    )
    return df


@pytest.fixture(scope="module", autouse=True)
def check_intermediate_plans(spark):
    """Assert that every intermediate DataFrame a query checkpoints or writes also has a scalable plan."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_write = dataframe_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_class,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        patch.setattr(
            dataframe_class,
            "write",
            property(lambda df: original_write(assert_scalable_plan(df))),
        )
        yield


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` for the query of every selected test that uses the calling fixture."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in query_names}


def check_query(spark, name: str, input_dir: str) -> None:
    result_df = assert_scalable_plan(QUERIES[name](spark, input_dir))
    if has_statement(name):
        assert_matches_sql(result_df, statement(name), input_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return run_checks_concurrently(
        request, lambda name: check_query(spark, name, data_dir)
    )


@pytest.fixture(scope="module")
def on_messy_tables(request, spark, messy_dir):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        return run_checks_concurrently(
            request, lambda name: check_query(spark, name, messy_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


def test_plan_check_covers_checkpointed_dataframes(spark):
    with pytest.raises(AssertionError, match="SinglePartition"):
        materialize(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))
