"""Detect dwellings listed under multiple property ids.

Two homes match when their location, room counts, floor, year built and amenities are equal and their sizes
and listing dates are within tolerance. Homes that also have the same size and date are collapsed into one
*duplicate group*, so matching many identical flats costs no more than matching one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    unix_date,
    xxhash64,
)

from freehold.functions.cleaning import amenity_set, fold
from freehold.operators.execution import materialize, get_shuffle_partitions
from freehold.operators.frames import union_all
from freehold.operators.graphs import connected_components
from freehold.operators.joins import salted_lookup
from freehold.operators.validation import filter_required

MAX_SIZE_GAP = 2
MAX_DAYS_APART = 90

_COUNT_COLUMNS = ["bedrooms", "bathrooms", "floor_number", "year_built"]
_DUPLICATE_KEYS = ["description", "size", "day"]
_DUPLICATES_PER_BUCKET = 100


def _describe(homes: DataFrame) -> DataFrame:
    """Return the match keys of eligible homes: a hash of the exact-match fields, the truncated size and the listing day."""
    complete_homes = filter_required(
        homes,
        not_null=[*_COUNT_COLUMNS, "size_sqm", "listing_date"],
        not_blank=["city", "country_code"],
    )
    exact_fields = struct(
        fold("city").alias("city"),
        fold("country_code").alias("country"),
        *_COUNT_COLUMNS,
        "amenity_set",
    )
    return (
        complete_homes.withColumn("amenity_set", amenity_set("amenities"))
        .filter(size("amenity_set") > 0)
        .select(
            "property_id",
            unhex(sha2(to_json(exact_fields), 256)).alias("description"),
            (col("size_sqm") - col("size_sqm") % 1).alias("size"),
            unix_date("listing_date").alias("day"),
        )
    )


def _group_duplicates(keyed_homes: DataFrame) -> DataFrame:
    """Return one row per duplicate group with its row count (``twins``) and lowest property id (``first_twin``)."""
    return keyed_homes.groupBy(*_DUPLICATE_KEYS).agg(
        F.min("property_id").alias("first_twin"), count("*").alias("twins")
    )


def find_relisting_pairs(homes: DataFrame) -> DataFrame:
    """Return each matching pair of properties once, with the number of days between their listings.

    Matching groups are expanded into id pairs only in the last step. The output is quadratic in the
    group size, so large groups are salted into buckets to spread the join across tasks.
    """
    keyed_homes = materialize(_describe(homes))
    matches = materialize(_match_duplicate_groups(_group_duplicates(keyed_homes)))
    num_buckets = ceil(col("twins") / _DUPLICATES_PER_BUCKET)

    def get_join_keys(side: str) -> list[Column]:
        return [col("description"), col(f"{side}.size"), col(f"{side}.day")]

    left_df = (
        salted_lookup(
            keyed_homes,
            matches.select(*get_join_keys("a"), "b", "days_apart"),
            _DUPLICATE_KEYS,
            "property_id",
            "inner",
        )
        .select(
            col("property_id").alias("property_id_a"),
            "days_apart",
            *get_join_keys("b"),
            "b.twins",
        )
        .withColumn("hand", explode(sequence(lit(0), num_buckets - 1)))
    )
    right_df = salted_lookup(
        keyed_homes,
        matches.select(*get_join_keys("b"), "b.twins").distinct(),
        _DUPLICATE_KEYS,
        "property_id",
        "inner",
    )
    salted_right_df = right_df.select(
        *_DUPLICATE_KEYS,
        "property_id",
        pmod(xxhash64("property_id"), num_buckets).alias("hand"),
    )
    return (
        # An explicit partition count stops AQE from coalescing small input partitions that produce large outputs.
        left_df.repartition(
            get_shuffle_partitions(homes.sparkSession), *_DUPLICATE_KEYS, "hand"
        )
        .join(
            salted_right_df.withColumnRenamed("property_id", "property_id_b"),
            [*_DUPLICATE_KEYS, "hand"],
        )
        .filter(col("property_id_a") < col("property_id_b"))
        .select("property_id_a", "property_id_b", "days_apart")
    )


def _match_duplicate_groups(groups: DataFrame) -> DataFrame:
    """Return matching groups ``a`` and ``b`` in both orders. A group with multiple homes matches itself.

    Groups are binned into a grid with cells sized to the tolerances and compared only within the same or
    adjacent cells. All groups in a cell match each other, so the cost is proportional to the output size.
    """
    binned_groups = groups.select(
        "description",
        floor(col("size") / (MAX_SIZE_GAP + 1)).cast("double").alias("size_cell"),
        floor(col("day") / (MAX_DAYS_APART + 1)).alias("day_cell"),
        struct("size", "day", "twins").alias("set"),
    )

    def explode_adjacent_cells(cell_col: str, side: str) -> DataFrame:
        adjacent_cells = array_distinct(
            array(col(cell_col) - 1, col(cell_col), col(cell_col) + 1)
        )
        return binned_groups.withColumn(
            cell_col, explode(adjacent_cells)
        ).withColumnRenamed("set", side)

    a, b = col("a"), col("b")
    return (
        explode_adjacent_cells("size_cell", "a")
        .join(
            explode_adjacent_cells("day_cell", "b"),
            ["description", "size_cell", "day_cell"],
        )
        .select("description", a, b, F.abs(a["day"] - b["day"]).alias("days_apart"))
        .filter(
            (F.abs(a["size"] - b["size"]) <= MAX_SIZE_GAP)
            & (col("days_apart") <= MAX_DAYS_APART)
        )
        .filter((a != b) | (a["twins"] > 1))
    )


def resolve_dwellings(homes: DataFrame) -> DataFrame:
    """Return each property's ``dwelling_id`` (the lowest id in its connected component) and ``dwelling_size``.

    This avoids enumerating all matching pairs. A band is a range of sizes that all match each other.
    Linking consecutive groups by date within each band yields the same components as the full set of
    pairs, with at most three edges per group. A band contains at most three groups per day.
    """
    keyed_homes = materialize(_describe(homes))
    groups = _group_duplicates(keyed_homes)
    size_bands = array_distinct(
        array(*(col("size") - offset for offset in range(MAX_SIZE_GAP + 1)))
    )
    band_window = Window.partitionBy("description", "band").orderBy("day", "first_twin")
    neighbour_edges = (
        groups.withColumn("band", explode(size_bands))
        .withColumn("before", lag(struct("first_twin", "day")).over(band_window))
        .filter(col("day") - col("before.day") <= MAX_DAYS_APART)
        .select(col("first_twin").alias("a"), col("before.first_twin").alias("b"))
    )
    duplicates = salted_lookup(
        keyed_homes,
        groups.filter(col("twins") > 1),
        _DUPLICATE_KEYS,
        "property_id",
        "inner",
    )
    edges = union_all(
        [
            neighbour_edges,
            duplicates.select(
                col("property_id").alias("a"), col("first_twin").alias("b")
            ),
        ]
    )
    components = connected_components(
        homes.select(col("property_id").alias("node")), edges
    )
    return components.toDF("property_id", "dwelling_id", "dwelling_size")
