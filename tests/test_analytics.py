"""Brute-force checks for analyses that cannot be expressed in SQL, plus edge cases for the other analyses."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest

from freehold.analytics import queries
from freehold.analytics.comparables import find_comparable_sales
from freehold.crosscheck import statement
from freehold.star.records import read_deals, read_homes
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import listing, transaction, values, write_tables


def test_repeat_sales_index_matches_least_squares_solution(spark, tmp_path):
    rng = Random(1)
    quarters = [date(2021 + i // 4, i % 4 * 3 + 1, 1) for i in range(8)]
    pairs = [
        (*sorted(rng.sample(range(6), 2)), rng.uniform(0.7, 1.6)) for _ in range(60)
    ]
    same_quarter_pair = (2, 2, 9.0)
    disconnected_pair = (6, 7, 2.0)
    transactions = [
        transaction(
            transaction_id=f"{property_id}{sale_index}",
            property_id=str(property_id),
            transaction_date=(
                quarters[quarter] + timedelta(days=40 + sale_index)
            ).isoformat(),
            sale_price_local=str(price),
        )
        for property_id, (buy_quarter, sell_quarter, ratio) in enumerate(
            [*pairs, same_quarter_pair, disconnected_pair]
        )
        for sale_index, (quarter, price) in enumerate(
            [(buy_quarter, 1000), (sell_quarter, 1000 * ratio)]
        )
    ]
    design_matrix = np.array(
        [
            np.eye(6)[sell_quarter] - np.eye(6)[buy_quarter]
            for buy_quarter, sell_quarter, _ in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(
            design_matrix[:, 1:], np.log([ratio for _, _, ratio in pairs])
        )[0],
    ]
    expected = [
        (
            "GBP",
            quarters[q],
            100 * math.exp(log_levels[q]),
            int(np.abs(design_matrix[:, q]).sum()),
        )
        for q in range(6)
    ]
    assert_same_rows(
        queries.repeat_sales_index(
            spark, write_tables(tmp_path, stg_transactions=transactions)
        ),
        expected,
    )


@pytest.mark.parametrize("homes", [1, 30, 700])
def test_amenity_bundles_match_brute_force_frequent_itemsets(spark, tmp_path, homes):
    rng = Random(homes)
    amenities = ["lift", "spa", "crèche", "sea view", "z", "shed", "😀", "patio"]
    baskets = [
        sorted({*rng.choices(amenities, range(8, 0, -1), k=rng.randint(1, 6))})
        for _ in range(homes)
    ]
    raw_amenities = [
        " | ".join([*basket, "", basket[0].upper()]) for basket in baskets
    ] + [None, "|"]
    listings = [
        listing(property_id=str(property_id), amenities=text)
        for property_id, text in enumerate(raw_amenities)
    ]

    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    expected = [
        (
            "|".join(itemset),
            len(itemset),
            count,
            count / homes / math.prod(counts[item,] / homes for item in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 2 and count * 100 >= homes
    ]
    assert_same_rows(
        queries.amenity_bundles(
            spark, write_tables(tmp_path, stg_listings=listings * 2)
        ),
        expected,
    )


def test_referral_rank_links_first_listing_agent_to_closing_agent(spark, tmp_path):
    listings = [
        listing(agent_id="1"),
        listing(agent_id="9"),
        listing(property_id="2", agent_id="x"),
    ]
    transactions = [
        transaction(agent_id=closing_agent)
        for closing_agent in ("2", "2", "2", "3", "1", None)
    ] + [transaction(property_id="2")]
    result = queries.agent_referral_rank(
        spark,
        write_tables(tmp_path, stg_listings=listings, stg_transactions=transactions),
    )
    scores = np.full(3, 1 / 3)
    for _ in range(20):
        scores = 0.05 + 0.85 * (
            scores[0] * np.array([0, 0.75, 0.25]) + scores[1:].sum() / 3
        )
    assert_same_rows(
        result, zip([1, 2, 3], [0, 3, 1], [4, 0, 0], map(float, scores), strict=True)
    )


def test_extreme_price_does_not_distort_average_without_its_amenity(spark, tmp_path):
    listings = [
        listing(price_local="1e200", amenities="Spa"),
        listing(property_id="2", amenities="Lift"),
    ]
    result = queries.amenity_prices(
        spark, write_tables(tmp_path, stg_listings=listings)
    )
    assert values(result, "amenity", "avg_without") == [
        ("lift", 1e200 / 80),
        ("spa", 2625.0),
    ]


@pytest.mark.parametrize(
    ("homes", "sizes", "sales", "days"),
    [(150, 200, 60, 1200), (8, 2, 400, 500), (200, 12, 900, 800), (60, 60, 200, 6)],
    ids=["sparse", "few homes sold often", "dense", "one week"],
)
@pytest.mark.parametrize("max_unsure", [300, 1], ids=["by period", "by day"])
def test_comparables_match_all_pairs_search(
    spark, tmp_path, monkeypatch, homes, sizes, sales, days, max_unsure
):
    monkeypatch.setattr(
        "freehold.analytics.comparables._MAX_UNSURE_SHELVES", max_unsure
    )
    rng = Random(homes)

    def random_date() -> str:
        return (date(2021, 1, 1) + timedelta(days=rng.randrange(days))).isoformat()

    listings = [
        listing(
            property_id=str(property_id),
            size_sqm=str(40 + rng.random() * sizes),
            listing_date=random_date(),
        )
        for property_id in range(homes)
    ]
    transactions = [
        transaction(
            property_id=str(rng.choice([0, rng.randrange(homes)])),
            transaction_date=random_date(),
        )
        for _ in range(sales)
    ]
    folder = write_tables(
        tmp_path, stg_listings=listings, stg_transactions=transactions
    )
    assert_matches_sql(
        queries.nearest_comparables(spark, folder),
        statement("nearest_comparables"),
        folder,
    )


@pytest.mark.parametrize("count", [1, 6])
def test_number_of_comparables_is_configurable(spark, messy_dir, count):
    result = find_comparable_sales(
        read_deals(spark, messy_dir), read_homes(spark, messy_dir), count
    )
    assert_matches_sql(
        result,
        statement("nearest_comparables").replace("rank <= 3", f"rank <= {count}"),
        messy_dir,
    )
