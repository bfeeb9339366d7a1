from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from freehold import schemas
from freehold.feeds import AGENTS, LISTINGS
from freehold.quality.audits import find_commission_mismatches
from freehold.quality.checks import (
    ConversionError,
    cast_or_raise,
    cast_valid_rows,
    over_wide_values,
)
from freehold.quality.deliveries import validate_headers, score_load_anomalies
from freehold.quality.runs import summarize_runs
from freehold.star.records import valid_deals
from tests.rows import at, frame, listing, transaction, values


def test_strict_cast_raises_even_if_column_is_never_read(spark):
    valid_row = listing(bedrooms=None, listing_date="2024.01.10")
    typed_df = cast_or_raise(frame(spark, schemas.STG_LISTINGS, [valid_row]), LISTINGS)
    assert values(typed_df, "bedrooms", "listing_date") == [(None, date(2024, 1, 10))]
    with pytest.raises(
        ConversionError, match="stg_listings.bedrooms of row 2 is no tinyint: 'two'"
    ):
        cast_or_raise(
            frame(spark, schemas.STG_LISTINGS, [valid_row, listing(bedrooms="two")]),
            LISTINGS,
        )


def test_valid_rows_are_cast_without_shuffle(spark):
    typed_df = cast_valid_rows(
        frame(spark, schemas.STG_LISTINGS, [listing(), listing(bedrooms="")]), LISTINGS
    )
    assert values(typed_df, "stg_id", "bedrooms") == [(1, 2)]
    assert "Exchange" not in typed_df._jdf.queryExecution().executedPlan().toString()


def test_length_check_counts_characters_not_bytes(spark):
    staged_df = frame(
        spark,
        schemas.STG_LISTINGS,
        [listing(country_code="😀" * 10), listing(country_code="UK".ljust(11))],
    )
    assert values(
        over_wide_values(staged_df, LISTINGS), "stg_id", "column_name", "actual_length"
    ) == [(2, "country_code", 11)]


def test_commission_check_allows_absolute_and_relative_tolerance(spark):
    expected_by_amount = {
        "4004": None,
        "4004.5": "over",
        "3995": "under",
        "-1": "under",
        "0": "zero",
        "n/a": "missing",
    }
    rows = [transaction(commission_amount=amount) for amount in expected_by_amount] + [
        transaction(sale_price_local="0.4", commission_amount="0")
    ]
    mismatches_df = find_commission_mismatches(
        valid_deals(frame(spark, schemas.STG_TRANSACTIONS, rows))
    )
    assert values(mismatches_df, "finding", by="stg_id") == [
        finding for finding in expected_by_amount.values() if finding
    ]


def test_header_validation_detects_reordered_and_missing_columns(spark):
    headers = {
        "a": "\N{ZERO WIDTH NO-BREAK SPACE}" + " | ".join(AGENTS.fields).upper(),
        "b": "|".join(reversed(AGENTS.fields)),
        "c": "|".join(AGENTS.fields[2:]),
        "d": None,
    }
    lines = (
        {"feed": "agents", "file_name": name, "line_no": 1, "line_text": text}
        for name, text in headers.items()
    )
    result_df = validate_headers(frame(spark, schemas.LANDED_LINES, lines), AGENTS)
    assert values(result_df, "verdict", "missing_fields", by="file_name") == [
        ("as_declared", ""),
        ("reordered", ""),
        ("different", "agent_id,agent_name"),
        ("absent", ",".join(AGENTS.fields)),
    ]


@pytest.mark.parametrize("volume", [1, 100])
def test_flags_low_row_count_high_reject_rate_and_missing_load_at_any_volume(
    spark, volume
):
    daily_counts = [(100, 2)] * 10 + [
        (110, 4),
        (40, 1),
        (95, 25),
        (100, 0),
        (0, 0),
        (100, 2),
    ]
    rows = [
        (
            "staged",
            at("2024-01-01", days=day_offset, hours=2),
            "bad" if row_index < reject_count else None,
        )
        for day_offset, (row_count, reject_count) in enumerate(daily_counts)
        for row_index in range(row_count)
    ]
    validated_df = spark.createDataFrame(
        rows, "table_name string, load_date timestamp, reason string"
    )
    scored_df = score_load_anomalies(
        validated_df.withColumn("copy", explode(sequence(lit(1), lit(volume))))
    )
    assert values(scored_df, "unusual", by="load_day") == [False] * 11 + [
        True,
        True,
        False,
        True,
        False,
    ]


def test_attempt_number_increments_and_resets_after_success(spark):
    statuses = [
        "SUCCESS",
        "RUNNING",
        "RUNNING",
        "note",
        "FAILED",
        "SUCCESS",
        "RUNNING",
        "SUCCESS",
        "RUNNING",
    ]
    log_df = frame(
        spark,
        schemas.LOAD_LOG,
        (
            {"log_id": log_id, "status": status}
            for log_id, status in enumerate(statuses)
        ),
    )
    assert values(summarize_runs(log_df), "outcome", "attempt", by="log_id") == [
        ("ABANDONED", 1),
        ("FAILED", 2),
        ("SUCCESS", 3),
        ("OPEN", 1),
    ]
