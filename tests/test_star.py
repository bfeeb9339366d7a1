from datetime import date
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr, grouping_id

from freehold import schemas
from freehold.functions.dates import Calendar
from freehold.sources.tables import StagingTables
from freehold.star import marts
from freehold.star.build import StarSchemaBuilder
from freehold.star.currency import (
    forward_fill_rates,
    deduplicate_usd_rates,
    convert_facts_to_usd,
)
from freehold.star.legacy import compare_fact_counts, build_legacy_tables
from freehold.star.slicers import SLICERS, build_slicer_cube
from tests.compare import assert_same_rows
from tests.rows import RUN_TIME, agent, frame, listing, staging, transaction, values


def test_property_is_excluded_when_first_listing_is_invalid(spark):
    builder = StarSchemaBuilder(
        staging(
            spark,
            [listing(city=" "), listing(property_id="001"), listing(property_id="2")],
        )
    )
    assert values(
        builder.rows(schemas.DIM_PROPERTY), "property_key", "property_id"
    ) == [(1, 2)]
    assert values(
        builder.rows(schemas.REJECTED_LISTINGS), "stg_id", "property_id", "reason"
    ) == [
        (1, "1", "missing_city"),
        (2, "001", "duplicate"),
    ]


def test_dimensions_populate_audit_timestamps_and_defaults(spark):
    builder = StarSchemaBuilder(
        staging(
            spark,
            [listing(listing_date=None, price_local="-1")],
            agents=[agent(active=None)],
        ),
        RUN_TIME,
    )
    properties_df = builder.rows(schemas.DIM_PROPERTY)
    assert values(
        properties_df, "listing_date", "is_active", "dwh_insert_date", "dwh_update_date"
    ) == [(date(1900, 1, 1), True, RUN_TIME, RUN_TIME)]
    assert values(builder.rows(schemas.DIM_AGENT), "active", "dwh_insert_date") == [
        (True, RUN_TIME)
    ]


def test_distinct_rows_per_agent_are_kept_without_fact_fan_out(spark):
    agents = [
        agent(hire_date="soon"),
        agent(),
        agent(),
        agent(active="Yes"),
        agent(agent_name=None),
        agent(agent_id="x"),
    ]
    builder = StarSchemaBuilder(staging(spark, agents=agents))
    assert values(builder.rows(schemas.DIM_AGENT), "agent_key", "agent_id") == [
        (1, 7),
        (2, 7),
    ]
    assert values(builder.rows(schemas.FACT_SALES), "agent_key") == [1]
    assert values(builder.rows(schemas.REJECTED_AGENTS), "reason", by="stg_id") == [
        "malformed_date",
        "duplicate",
        "missing_name",
        "missing_id",
    ]


def test_transaction_reject_reason_is_first_failed_rule(spark):
    overrides_by_reason = {
        "missing_id": {"transaction_id": "T1"},
        "orphan": {"property_id": "99"},
        "invalid_price": {"sale_price_local": "NaN"},
        "invalid_commission": {"commission_pct": "0"},
        "invalid_date": {"transaction_date": "2024.03.01"},
        "rejected_property": {"property_id": "2"},
        "unknown_agent": {"agent_id": "8"},
        "date_out_of_range": {"transaction_date": "2027-01-01"},
        "unknown_location": {"country_code": "US"},
        "bad_listing_date": {"property_id": "3"},
    }
    # Each invalid transaction applies one rule's overrides on top of those of all lower-priority rules.
    transactions = [transaction()]
    for overrides in reversed(overrides_by_reason.values()):
        transactions.insert(0, transactions[0] | overrides)
    listings = [
        listing(),
        listing(property_id="2", size_sqm=None),
        listing(property_id="3", listing_date=None),
    ]
    builder = StarSchemaBuilder(staging(spark, listings, transactions))
    assert values(
        builder.rows(schemas.REJECTED_TRANSACTIONS), "reason", by="stg_id"
    ) == list(overrides_by_reason)
    assert values(
        builder.rows(schemas.FACT_SALES),
        "fact_id",
        "days_on_market",
        "price_per_sqm_local",
    ) == [(1, 51, 2500.0)]


def test_extended_calendar_accepts_later_transactions(spark):
    staging_tables = staging(
        spark, transactions=[transaction(transaction_date="2027-01-01")]
    )
    builder = StarSchemaBuilder(
        staging_tables, calendar=Calendar(date(2024, 1, 1), date(2027, 12, 31))
    )
    assert values(builder.rows(schemas.FACT_SALES), "date_key") == [20270101]
    assert builder.rows(schemas.DIM_DATE).count() == 4 * 365 + 1


def test_mart_averages_truncate_days_toward_zero_and_include_zero_sizes(spark):
    listings = [listing(), listing(property_id="2", size_sqm="0")]
    transactions = [
        transaction(transaction_date="2024-01-07"),
        transaction(property_id="2", transaction_date="2024-01-06"),
    ]
    mart_df = marts.SALES_BY_LOCATION.from_staging(
        staging(spark, listings, transactions)
    )
    assert values(mart_df, "avg_days_on_market", "avg_price_per_sqm") == [(-3, 1250.0)]


def test_marts_from_staging_match_marts_from_star_schema(spark, messy_dir):
    builder = StarSchemaBuilder(StagingTables.from_folder(spark, messy_dir))
    tables = {table.name: builder.rows(table) for table in schemas.STAR_TABLES}
    for mart in marts.MARTS:
        assert_same_rows(mart.from_staging(builder.staging), mart.from_star(tables))


def test_usd_conversion_uses_latest_rate_as_of_transaction_date(spark):
    quotes = [
        (date(2024, 2, 1), 0.4),
        (date(2024, 2, 1), 0.5),
        (date(2024, 3, 1), float("nan")),
        (date(2024, 3, 2), 0.8),
    ]
    rates_df = frame(
        spark,
        schemas.STG_CURRENCY,
        (
            {
                "base_currency": "usd",
                "target_currency": "GBP ",
                "fetch_date": day,
                "rate_to_base": rate,
            }
            for day, rate in quotes
        ),
    )
    transactions = [
        transaction(transaction_date=day, currency_code="gbp")
        for day in ("2024-01-31", "2024-03-01", "2026-12-31")
    ]
    facts_df = StarSchemaBuilder(staging(spark, transactions=transactions)).rows(
        schemas.FACT_SALES
    )
    converted_df = convert_facts_to_usd(
        facts_df, forward_fill_rates(deduplicate_usd_rates(rates_df))
    )
    assert values(
        converted_df, "sale_price_usd", "price_per_sqm_usd", by="fact_id"
    ) == [
        (None, None),
        (400_000.0, 5000.0),
        (250_000.0, 3125.0),
    ]


def test_legacy_tables_reproduce_four_known_bugs(spark):
    listings = [
        listing(),
        listing(),
        listing(property_id="2", city="Dunemouth", country_code="UAE"),
    ]
    transactions = [
        transaction(),
        transaction(transaction_id="101", property_id="2", country_code="UAE"),
    ]
    staging_tables = staging(spark, listings, transactions)
    legacy_tables = build_legacy_tables(staging_tables)
    assert values(
        legacy_tables["fact_sales"], "fact_id", "transaction_id", "price_per_sqm_usd"
    ) == [
        (1, 100, 2500.0),
        (2, 100, 2500.0),
    ]
    assert values(legacy_tables["dim_property"], "bathrooms") == [7, 7]
    assert values(
        compare_fact_counts(staging_tables),
        "transaction_id",
        "legacy_rows",
        "current_rows",
    ) == [
        (100, 2, 1),
        (101, 0, 1),
    ]


def test_legacy_and_current_fact_row_counts_reconcile(spark, messy_dir):
    staging_tables = StagingTables.from_folder(spark, messy_dir)
    row_count_diff = sum(
        legacy - current
        for legacy, current in values(
            compare_fact_counts(staging_tables), "legacy_rows", "current_rows"
        )
    )
    assert (
        build_legacy_tables(staging_tables)["fact_sales"].count()
        == StarSchemaBuilder(staging_tables).rows(schemas.FACT_SALES).count()
        + row_count_diff
    )


def get_output_row_counts(plan) -> list[int]:
    """Return the ``numOutputRows`` metric of each operator in an executed plan that reports it."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in get_output_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_slicer_cube_matches_builtin_cube_without_row_explosion(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    rng = Random(1)
    choices = (
        range(3),
        (20230101, 20240101),
        ("Loft", "loft", None),
        range(300),
        range(40),
        (2.5, None),
        range(9),
    )
    facts_df = spark.createDataFrame(
        [tuple(map(rng.choice, choices)) for _ in range(1000)],
        "location_key long, date_key int, property_type string, property_id long, agent_id long, "
        "sale_price_usd double, days_on_market int",
    )
    locations_df = spark.createDataFrame(
        [(0, "Europe"), (1, "Unknown"), (2, None)], "location_key long, region string"
    )
    joined_df = facts_df.join(locations_df, "location_key").withColumn(
        "year_number", expr("smallint(date_key DIV 10000)")
    )
    expected_df = joined_df.cube(*SLICERS).agg(
        grouping_id().cast("int").alias("slice_level"),
        F.count("*").alias("total_transactions"),
        count_distinct("property_id").alias("properties"),
        count_distinct("agent_id").alias("agents"),
        F.sum("sale_price_usd").alias("total_value_usd"),
        avg("days_on_market").alias("mean_days_on_market"),
    )
    cube_df = build_slicer_cube(facts_df, locations_df)
    assert sorted(cube_df.collect(), key=str) == sorted(
        expected_df.select(*cube_df.columns).collect(), key=str
    )
    assert (
        max(get_output_row_counts(cube_df._jdf.queryExecution().executedPlan()))
        == 2 * facts_df.count()
    )
