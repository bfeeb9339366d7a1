from datetime import date, timedelta
from random import Random

from freehold.crosscheck import statement
from freehold.matching import queries
from freehold.matching.cities import find_candidate_pairs
from tests.compare import assert_matches_sql
from tests.rows import agent, listing, values, write_tables


def test_signature_blocking_finds_all_similar_spellings(spark, tmp_path):
    rng = Random(1)

    def misspell(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "a", "b", "É", "😀"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    common_names = [
        "".join(rng.choices("abé😀", k=length))
        for length in (1, 2, 3, 5, 8, 23, 24, 25, 26, 27, 300)
    ]
    cities = common_names * 40 + [misspell(name) for name in common_names * 60]
    input_dir = write_tables(
        tmp_path, stg_listings=[listing(city=city) for city in cities]
    )
    assert_matches_sql(
        queries.city_spelling_suggestions(spark, input_dir),
        statement("city_spelling_suggestions"),
        input_dir,
    )


def test_candidate_pairs_grow_linearly_for_names_with_long_common_prefix(spark):
    def count_candidate_pairs(num_names: int) -> int:
        rng = Random(num_names)
        names = [
            "municipality of the " + "".join(rng.choices("abcdefghij", k=10))
            for _ in range(num_names)
        ]
        rows = [("UK", name, 10) for name in names] + [
            ("UK", f"{name[1:-1]}z", 1) for name in names
        ]
        spellings_df = spark.createDataFrame(
            rows, "country_code string, city string, city_rows bigint"
        )
        pairs = values(
            find_candidate_pairs(
                spellings_df, spellings_df.filter("city_rows = 10"), 2
            ),
            "city",
            "suggested_city",
        )
        assert {(f"{name[1:-1]}z", name) for name in names} <= set(pairs)
        return len(pairs)

    assert count_candidate_pairs(1200) < 4.2 * count_candidate_pairs(300)


def test_relisted_pairs_and_dwelling_clusters_at_tolerance_boundaries(spark, tmp_path):
    rng = Random(1)
    listings = [
        listing(
            property_id=str(key),
            size_sqm=str(rng.randint(500, 800) / 10),
            listing_date=(
                date(1969, 1, 1)
                + timedelta(days=90 * rng.randrange(30) + rng.randint(0, 1))
            ).isoformat(),
        )
        for key in rng.sample(range(10**6), 220)
    ]
    input_dir = write_tables(tmp_path, stg_listings=listings)
    assert_matches_sql(
        queries.relisted_properties(spark, input_dir),
        statement("relisted_properties"),
        input_dir,
    )
    assert_matches_sql(
        queries.dwelling_clusters(spark, input_dir),
        statement("dwelling_clusters"),
        input_dir,
    )


def test_two_matching_listing_groups_produce_no_duplicate_pairs(spark, tmp_path):
    listings = [
        listing(property_id=str(key), size_sqm=str(80 + key % 2)) for key in range(450)
    ]
    input_dir = write_tables(tmp_path, stg_listings=listings)
    assert_matches_sql(
        queries.relisted_properties(spark, input_dir),
        statement("relisted_properties"),
        input_dir,
    )


def test_large_group_of_identical_listings_forms_one_cluster_without_enumerating_pairs(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        stg_listings=[listing(property_id=str(key)) for key in range(5, 60_005)],
    )
    assert values(
        queries.dwelling_clusters(spark, input_dir).drop("property_id").distinct(),
        "dwelling_id",
        "dwelling_size",
    ) == [(5, 60_000)]


def test_contact_shared_by_more_than_ten_agent_ids_is_ignored(spark, tmp_path):
    agents = [
        agent(
            agent_id=str(key),
            phone="999 111 1111" if key < 10 else "999 222 2222",
            email=None,
        )
        for key in range(21)
    ]
    result_df = queries.agent_identity_clusters(
        spark, write_tables(tmp_path, stg_agents=agents * 2)
    )
    assert values(result_df, "person_size", by="agent_id") == [10] * 10 + [1] * 11
