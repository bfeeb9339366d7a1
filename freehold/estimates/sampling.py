"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from freehold.operators.joins import lookup

# Rows are bucketed by this many leading hash bits, so each sort handles 1 / 2**_HASH_BUCKET_BITS of a stratum.
_HASH_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of n rows, adding ``stratum_rows`` and ``weight``.

    Rows with the lowest hashes of the unique ``id_col`` are selected, so the result is independent of
    row order and partitioning. Row counts per hash bucket identify the buckets that can contribute to
    the sample; only their rows are shuffled and ranked.
    """
    row_hash = xxhash64(id_col, lit(seed))
    hashed_df = df.withColumns(
        {"ticket": row_hash, "lot": shiftright(row_hash, 64 - _HASH_BUCKET_BITS)}
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = ceil(col("stratum_rows") / one_in)
    candidate_buckets = (
        hashed_df.groupBy(*strata, "lot")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "tickets_below",
            F.sum("count").over(stratum_window.orderBy("lot")) - col("count"),
        )
        .filter(col("tickets_below") < sample_size)
        .drop("count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "lot").orderBy("ticket", id_col)
    )
    return (
        lookup(hashed_df, candidate_buckets, [*strata, "lot"], "inner")
        .withColumn("place", col("tickets_below") + rank_in_bucket)
        .filter(col("place") <= sample_size)
        .select(
            *df.columns,
            "stratum_rows",
            (col("stratum_rows") / sample_size).alias("weight")
        )
    )
