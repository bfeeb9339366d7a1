"""Boundary tests for each report, with expected results computed by hand, independently of its reference SQL."""

from datetime import date

import pytest

from freehold.registry import discover_queries
from tests.compare import assert_same_rows
from tests.rows import agent, listing, transaction, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, listings=(), deals=(), agents=(), **other_tables):
        folder = write_tables(
            tmp_path,
            stg_listings=listings,
            stg_transactions=deals,
            stg_agents=agents,
            **other_tables,
        )
        return discover_queries()[query_name](spark, folder)

    return run_query


def listed(key: int, listing_date: str) -> dict:
    return listing(property_id=str(key), listing_date=listing_date)


def make_transaction(key: int, transaction_date: str, **overrides: str) -> dict:
    return transaction(
        property_id=str(key), transaction_date=transaction_date, **overrides
    )


def test_inventory_closes_listing_only_for_deals_on_or_after_listing_date(run):
    listings = [listed(property_id, "2024-01-31") for property_id in (1, 2, 3)]
    deals = [
        make_transaction(1, "2024-01-31"),
        make_transaction(2, "2024-01-30"),
        make_transaction(3, "2024-03-01"),
    ]
    assert_same_rows(
        run("active_inventory", listings, deals).drop("city", "country_code"),
        [
            (date(2024, 1, 1), 3, 1, 2),
            (date(2024, 2, 1), 0, 0, 2),
            (date(2024, 3, 1), 0, 1, 1),
        ],
    )


def test_censored_listing_is_at_risk_through_last_observed_day(run):
    listings = [
        listed(1, "2024-01-01"),
        listed(2, "2024-01-01"),
        listed(3, "2024-01-11"),
        listed(4, "2024-01-12"),
    ]
    result = run(
        "time_to_deal_survival",
        listings,
        [make_transaction(1, "2024-01-11"), make_transaction(2, "2024-01-21")],
    )
    assert_same_rows(result, [("UK", 10, 3, 1, 2 / 3), ("UK", 20, 1, 1, 0.0)])


def test_top_agents_keeps_top_ten_but_computes_share_over_all_agents(run):
    agent_property_pairs = [(agent_id, 1) for agent_id in range(1, 12)] + [
        (10, 1),
        (11, 2),
    ]
    deals = [
        make_transaction(property_id, "2024-03-01", agent_id=str(agent_id))
        for agent_id, property_id in agent_property_pairs
    ]
    result = run("top_agents", deals=deals).select(
        "agent_rank", "agent_id", "deal_share"
    )
    assert_same_rows(
        result,
        [
            (1, 11, 2 / 13),
            (2, 10, 2 / 13),
            *((agent_id + 2, agent_id, 1 / 13) for agent_id in range(1, 9)),
        ],
    )


def test_market_share_ranks_ties_equally_and_excludes_blank_agencies(run):
    agents = [
        agent(agent_id=str(agent_id), agency=name)
        for agent_id, name in enumerate(["A", " A ", "B", "C", " "])
    ]
    result = run(
        "agency_market_share",
        deals=[transaction(agent_id=agent_id) for agent_id in "0122349"],
        agents=agents,
    )
    assert_same_rows(
        result.drop("country_code", "year_number"),
        [
            ("A", 2, 2, 0.4, 1, 0.36),
            ("B", 2, 1, 0.4, 1, 0.36),
            ("C", 1, 1, 0.2, 3, 0.36),
        ],
    )


def test_ytd_commission_resets_each_year_but_rolling_90_day_count_does_not(run):
    deals = [
        make_transaction(1, day)
        for day in ("2023-12-31", "2024-03-29", "2024-03-30", "2024-03-30")
    ]
    result = run("agent_commission_statement", deals=deals).select(
        "stg_id", "year_to_date", "deals_90_days"
    )
    assert_same_rows(
        result, [(1, 4000.0, 1), (2, 4000.0, 2), (3, 8000.0, 3), (4, 12_000.0, 3)]
    )


def test_rental_yield_uses_latest_sale_as_of_rental_date(run):
    rental_fields = {"transaction_type": "Rent", "sale_price_local": "10"}
    rentals = [
        make_transaction(1, f"2024-03-0{day}", **rental_fields) for day in (1, 2, 3)
    ]
    sales = [
        make_transaction(1, f"2024-03-0{day}", sale_price_local=price)
        for day, price in ((2, "50"), (2, "100"), (3, "200"))
    ]
    assert_same_rows(
        run("rental_yield", deals=rentals + sales), [("GBP", 2024, 3, 2, 0.075)]
    )


def test_outliers_require_over_fivefold_deviation_from_median_and_at_least_ten_deals(
    run,
):
    prices = ["19", "20", "500", "501"] + ["100"] * 6
    prices_by_date = {"2024-03-01": prices, "2025-03-01": prices[:9]}
    deals = [
        make_transaction(1, day, sale_price_local=price)
        for day in prices_by_date
        for price in prices_by_date[day]
    ]
    result = run("price_outliers", [listing(size_sqm="1")], deals)
    assert_same_rows(result, [(1, 19.0, 100.0, "low"), (4, 501.0, 100.0, "high")])


def test_profile_distinguishes_null_blank_and_padded_values_and_breaks_ties_by_code_point(
    run,
):
    agents = [
        agent(agency=name)
        for name in (None, "", "  ", " a", "\tb", "😀😀😀", "b", "b", "B", "B")
    ]
    result = run("staging_profile", agents=agents).filter("column_name = 'agency'")
    assert_same_rows(result, [("stg_agents", "agency", 10, 1, 2, 1, 7, 3, "B", 2)])


def test_listing_is_recoverable_only_if_a_later_duplicate_has_both_city_and_size(run):
    versions = {
        "1": [{}, {}],
        "2": [{"city": None}, {"city": ""}, {"size_sqm": " "}],
        "3": [{"size_sqm": None}, {}],
        "4": [{"city": None}],
    }
    result = run(
        "listing_conflicts",
        [
            listing(property_id=key, **overrides)
            for key in versions
            for overrides in versions[key]
        ],
    )
    assert_same_rows(
        result,
        [
            (1, 2, 1, "", False),
            (2, 3, 3, "city,size_sqm", False),
            (3, 2, 2, "size_sqm", True),
        ],
    )


def test_foreign_keys_are_classified_as_null_matched_or_missing(run):
    deals = [
        make_transaction(1, "2026-12-31", agent_id="007", currency_code=" gbp"),
        make_transaction(
            2, "2027-01-01", agent_id="8", currency_code="XXX", country_code="uk"
        ),
        make_transaction(3, "2027/1/1", agent_id="x", currency_code=" "),
    ]
    listings = [listed(1, "2020-01-01"), listed(2, "2019-12-31")]
    currency_names = [{"currency_code": "GBP"}]
    assert_same_rows(
        run(
            "check_foreign_keys",
            listings,
            deals,
            [agent()],
            currency_names=currency_names,
        ),
        [
            ("property", 0, 2, 1, 1),
            ("date", 0, 1, 2, 1),
            *(
                (name, 1, 1, 1, 1)
                for name in ("agent", "listing_date", "currency", "location")
            ),
        ],
    )


def test_slicer_totals_count_distinct_ids_across_years_and_skip_facts_without_exchange_rate(
    run,
):
    rate = {
        "base_currency": "USD",
        "target_currency": "GBP",
        "rate_to_base": 0.5,
        "fetch_date": date(2025, 1, 1),
    }
    deals = [make_transaction(1, "2024-12-31"), make_transaction(1, "2025-01-01")]
    result = run(
        "dashboard_slicer_totals",
        [listed(1, "2024-12-30")],
        deals,
        [agent()],
        stg_currency=[rate],
    )
    assert_same_rows(
        result.filter("slice_level IN (5, 7)").drop("region", "property_type"),
        [
            (5, 2024, 1, 1, 1, None, 1.0),
            (5, 2025, 1, 1, 1, 400_000.0, 2.0),
            (7, None, 2, 1, 1, 400_000.0, 1.5),
        ],
    )
