"""Suggest corrections for rare city spellings, which would otherwise create duplicates in the location dimension.

Blocking avoids an all-pairs comparison. Each spelling gets *signatures* such that any two spellings within
k edits share at least one, and only spellings with a common signature are compared:

* short names use every variant obtained by deleting up to k characters;
* long names, which have too many such variants, are split into k + 1 segments, at least one of which is
  unchanged and only slightly shifted after k edits (Li et al., "Pass-Join", 2011).

Many names may share a segment, such as "municipality of". Matching names are still within k edits once it
is removed, so oversized blocks are split using the signatures of the remaining text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    isnotnull,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from freehold.functions.cleaning import fold
from freehold.operators.dedup import first_per_key
from freehold.operators.execution import materialize, store
from freehold.operators.frames import union_all
from freehold.operators.validation import filter_required

_ORDINARY_LENGTH = 24
_MAX_BLOCK_SIZE = 16

_SIGNATURES_SCHEMA = "array<struct<part: bigint, rest: string>>"


def suggest_spellings(
    listings: DataFrame, max_edits: int = 2, min_count_ratio: int = 10
) -> DataFrame:
    """Suggest the closest same-country spelling within ``max_edits`` with at least ``min_count_ratio`` times the rows."""
    spellings = materialize(
        filter_required(listings, not_blank=["city", "country_code"])
        .groupBy(trim("country_code").alias("country_code"), "city")
        .agg(count("*").alias("city_rows"))
    )
    matches = (
        find_candidate_pairs(
            spellings, spellings.filter(col("city_rows") >= min_count_ratio), max_edits
        )
        .filter(col("suggested_rows") >= min_count_ratio * col("city_rows"))
        .withColumn(
            "distance", levenshtein(fold("city"), fold("suggested_city"), max_edits)
        )
        .filter(col("distance") >= 0)
    )
    return first_per_key(
        matches,
        ["country_code", "city"],
        ["distance", desc("suggested_rows"), "suggested_city"],
    )


def find_candidate_pairs(
    spellings: DataFrame, frequent_spellings: DataFrame, max_edits: int
) -> DataFrame:
    """Pair ``spellings`` with same-country ``frequent_spellings``, returning a superset of the pairs within ``max_edits``."""
    # The length of the frequent spelling determines which signature type matches a pair.
    length = F.length("rest")
    empty_array = array().cast(_SIGNATURES_SCHEMA)
    index_signatures = when(
        length <= _ORDINARY_LENGTH, _deletion_signatures(max_edits)
    ).otherwise(_segment_signatures(max_edits, reach=0))
    probe_signatures = concat(
        when(
            length - max_edits <= _ORDINARY_LENGTH, _deletion_signatures(max_edits)
        ).otherwise(empty_array),
        when(
            length + max_edits > _ORDINARY_LENGTH,
            _segment_signatures(max_edits, reach=max_edits),
        ).otherwise(empty_array),
    )
    initial_columns = {"signature": xxhash64("country_code"), "rest": fold("city")}
    probe_df = spellings.withColumns(initial_columns)
    index_df = frequent_spellings.withColumns(initial_columns).withColumnsRenamed(
        {"city": "suggested_city", "city_rows": "suggested_rows"}
    )
    pair_dfs = []
    while True:
        probe_df, index_df = _explode_signatures(probe_df, probe_signatures), store(
            _explode_signatures(index_df, index_signatures)
        )
        block_sizes = (
            index_df.filter(isnotnull("rest"))
            .groupBy("signature")
            .agg(count_distinct("rest").alias("names"))
        )
        oversized_blocks = store(block_sizes.filter(col("names") > _MAX_BLOCK_SIZE))
        small_blocks = index_df.join(oversized_blocks, "signature", "left_anti")
        pair_dfs.append(
            probe_df.join(small_blocks, ["country_code", "signature"]).drop(
                "signature", "rest"
            )
        )
        if oversized_blocks.isEmpty():
            return union_all(pair_dfs)
        probe_df, index_df = (
            store(df.join(oversized_blocks, "signature", "left_semi").distinct())
            for df in (probe_df, index_df)
        )


def _explode_signatures(df: DataFrame, signatures: Column) -> DataFrame:
    """Explode ``signatures``, hashing each into the current ``signature`` and setting ``rest`` to its remaining text."""
    updated_columns = {
        "signature": xxhash64("signature", "next.part"),
        "rest": col("next.rest"),
    }
    return (
        df.withColumn("next", explode(signatures))
        .withColumns(updated_columns)
        .drop("next")
    )


def _deletion_signatures(max_edits: int) -> Column:
    """Hash every variant of ``rest`` with up to ``max_edits`` characters deleted. The remaining text is null."""

    def delete_at_most_one_char(text: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array("rest")
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_at_most_one_char)))
    return transform(variants, lambda text: struct(xxhash64(text), lit(None))).cast(
        _SIGNATURES_SCHEMA
    )


def _segment_signatures(max_edits: int, reach: int) -> Column:
    """Hash the segments that ``rest`` could share with a string whose length differs by up to ``reach``."""
    num_segments = max_edits + 1
    offsets = range(-reach, reach + 1)
    # Edits before a segment move it by ``shift``; edits after it account for the remainder of ``length_diff``.
    alignments = [
        [segment_index, length_diff, shift]
        for segment_index in range(num_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    ]

    def build_signature(alignment: Column) -> Column:
        segment_index = alignment[0]
        length_diff = alignment[1]
        shift = alignment[2]
        length = F.length("rest") - length_diff
        start, end = (
            (length * boundary / num_segments).cast("int")
            for boundary in (segment_index, segment_index + 1)
        )
        span = start + shift + 1, end - start
        return struct(
            xxhash64(segment_index, length, col("rest").substr(*span)),
            overlay("rest", lit(""), *span),
        )

    return transform(lit(alignments), build_signature).cast(_SIGNATURES_SCHEMA)
