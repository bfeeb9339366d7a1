"""Check that approximate results stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import expr

from freehold.crosscheck import expand_references
from freehold.estimates import queries, sketches
from freehold.estimates.sampling import stratified_sample
from freehold.star.records import read_deals
from tests.compare import assert_same_rows, run_sql
from tests.rows import transaction, write_tables


@pytest.fixture(scope="module")
def many_ids_dir(tmp_path_factory):
    """Write more distinct IDs than the sketches can track exactly, with some near the heavy-hitter threshold."""
    rng = Random(1)
    keys = [
        key
        for key, row_count in {1: 40_000, 2: 243, 3: 119}.items()
        for _ in range(row_count)
    ] + rng.sample(range(10**12), 80_000)
    rows = [
        transaction(
            property_id=str(key),
            agent_id=str(rng.randrange(30_000)),
            sale_price_local=str(rng.lognormvariate(12, 1)),
            transaction_date=f"{rng.choice([2023, 2024])}-{rng.randint(1, 12)}-1",
        )
        for key in rng.sample(keys, len(keys))
    ]
    return write_tables(tmp_path_factory.mktemp("many_ids"), stg_transactions=rows)


@pytest.fixture(params=["data_dir", "messy_dir", "many_ids_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_sql(sql: str, folder: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_references(sql), folder).to_pylist()
    ]


def test_distinct_counts_are_within_error_bounds(spark, folder):
    expected = run_exact_sql(
        """SELECT country_code, year_number, count(*), count(DISTINCT property_id), count(DISTINCT agent_id)
           FROM $valid_deals WHERE country_code <> '' GROUP BY CUBE (country_code, year_number)""",
        folder,
    )
    estimates = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_distinct_counts(spark, folder).collect()
    }
    assert set(estimates) == {row[:3] for row in expected}
    for row in expected:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_distinct_counts_are_unaffected_by_duplicates_and_partitioning(
    spark, many_ids_dir
):
    deals_df = read_deals(spark, many_ids_dir)
    baseline_df, duplicated_df = (
        sketches.roll_up_sketches(
            sketches.build_monthly_sketches(df).repartition(num_partitions)
        ).drop("deals")
        for df, num_partitions in (
            (deals_df, 1),
            (deals_df.union(deals_df).repartition(50), 5),
        )
    )
    assert_same_rows(baseline_df, duplicated_df)


def test_price_quantiles_are_within_rank_error_bounds(spark, folder):
    sql = """SELECT currency_code, transaction_type, year_number, count(*),
                    list(sale_price_local ORDER BY sale_price_local)
             FROM $valid_deals GROUP BY ALL"""
    expected = {row[:4]: row[4] for row in run_exact_sql(sql, folder)}
    estimates = {
        tuple(row[:4]): row[4:]
        for row in queries.approx_price_quantiles(spark, folder).collect()
    }
    assert set(estimates) == set(expected)
    for group, prices in expected.items():
        assert list(estimates[group]) == sorted(estimates[group])
        for quantile, price in zip((0.5, 0.9, 0.99), estimates[group], strict=True):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.002) * len(prices) + 1
            assert bisect_right(prices, price) >= (quantile - 0.002) * len(prices) - 1


@pytest.mark.parametrize("name", ["agent_id", "property_id"])
def test_heavy_hitters_are_within_error_bounds(spark, folder, name):
    counts = dict(
        run_exact_sql(
            f"SELECT {name}, count(*) FROM $typed_transactions WHERE {name} IS NOT NULL GROUP BY ALL",
            folder,
        )
    )
    total = sum(counts.values())
    heavy_hitters = [
        row
        for row in queries.approx_heavy_keys(spark, folder).collect()
        if row.column_name == name
    ]
    assert {key for key, row_count in counts.items() if row_count >= 0.002 * total} <= {
        row.key_id for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total and counts[row.key_id] >= 0.001 * total
        assert abs(row.estimated_rows - counts[row.key_id]) <= 0.001 * total


def test_heavy_hitter_sketch_scales_with_min_share_or_raises_if_too_small(spark):
    df = spark.range(300_000)
    key_columns = {"key": expr("if(id < 30000, id % 1000, id)")}
    assert sorted(
        row.key_id
        for row in sketches.find_heavy_hitters(
            df, key_columns, min_share=7e-5
        ).collect()
    ) == list(range(1000))
    with pytest.raises(ValueError, match="exactly"):
        sketches.find_heavy_hitters(df, key_columns, min_share=1e-6)


def test_audit_sample_has_exact_stratum_sizes_and_is_unbiased(spark, folder):
    strata = defaultdict(dict)
    for stg_id, *stratum, price in run_exact_sql(
        "SELECT stg_id, country_code, transaction_type, sale_price_local FROM $valid_deals",
        folder,
    ):
        strata[tuple(stratum)][stg_id] = price
    sample = queries.audit_sample(spark, folder).collect()
    sample_sizes = Counter(tuple(row[1:3]) for row in set(sample))
    assert len(sample) == sample_sizes.total() and sample_sizes == {
        stratum: math.ceil(len(deals) / 20) for stratum, deals in strata.items()
    }
    for row in sample:
        deals = strata[row[1:3]]
        assert row[3:] == (
            deals[row.stg_id],
            len(deals),
            len(deals) / sample_sizes[row[1:3]],
        )

    sampled_ids = {row.stg_id for row in sample}
    for stratum, deals in strata.items():
        for sorted_ids in (
            (sorted(deals), sorted(deals, key=deals.get))
            if sample_sizes[stratum] >= 100
            else ()
        ):
            assert (
                0.3
                <= len(sampled_ids.intersection(sorted_ids[: len(sorted_ids) // 2]))
                / sample_sizes[stratum]
                <= 0.7
            )


def test_stratified_sample_depends_on_seed_but_not_on_partitioning(spark, messy_dir):
    deals_df = read_deals(spark, messy_dir).select("stg_id", "country_code")
    baseline, repartitioned, reseeded = (
        stratified_sample(df, ["country_code"], "stg_id", 20, seed).collect()
        for df, seed in ((deals_df, 0), (deals_df.repartition(11), 0), (deals_df, 1))
    )
    assert_same_rows(baseline, repartitioned)
    assert set(baseline) != set(reseeded)
