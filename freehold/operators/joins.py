"""Skew-resistant joins and lookups that salt hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from freehold.operators.execution import get_slice_count, get_small_task_rows

# Expected number of sampled rows for a key that is right at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 100

# Salt only the most skewed keys. Adaptive execution handles the remaining skew.
_MAX_SALTED_KEYS = 200


class HotKeys(NamedTuple):
    """Hashes of the ``keys`` values with too many rows for one task, and the ``row_id`` column used to salt them."""

    keys: Sequence[str]
    hashes: list[int]
    row_id: str


def find_hot_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> HotKeys:
    """Estimate the hot keys from a sample. The estimate affects only a lookup's query plan, never its result."""
    return find_hot_keys_per_lookup(df, [keys], row_id)[0]


def find_hot_keys_per_lookup(
    df: DataFrame, lookups: Sequence[Sequence[str]], row_id: str
) -> list[HotKeys]:
    """Estimate the hot keys of several lookups in a single scan.

    Rows are sampled with a filter on a hash of ``row_id``, which Catalyst evaluates before anything else.
    """
    threshold = get_small_task_rows(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max(threshold, 1))
    sample_df = df.filter(shiftrightunsigned(xxhash64(row_id), 32) < fraction * 2**32)
    hashes_df = sample_df.select(
        posexplode(array(*(F.hash(*keys) for keys in lookups))).alias("lookup", "hash")
    )
    counts_df = (
        hashes_df.groupBy("lookup", "hash")
        .count()
        .filter(col("count") > threshold * fraction)
    )
    top_keys = counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS * len(lookups))
    return [
        HotKeys(keys, [row.hash for row in top_keys if row.lookup == index], row_id)
        for index, keys in enumerate(lookups)
    ]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on null-safe ``keys``. ``lookup_df`` should have at most a few rows per key.

    Spark broadcasts the lookup table if it is small enough and shuffles both sides otherwise. Rows with
    ``hot`` keys are salted across all tasks, and their lookup rows are replicated for each salt. Adaptive
    execution can split other skewed keys, but only if the join has its own shuffles. A plain join to a
    freshly aggregated table does not, whereas null-safe join keys always force them.
    """
    if hot and hot.hashes:
        num_salts = get_slice_count(df.sparkSession)
        # Cast first: equal values only have equal hashes if their types match.
        is_hot = F.hash(
            *(col(key).try_cast(df.schema[key].dataType) for key in hot.keys)
        ).isin(hot.hashes)
        salted_df = df.withColumn(
            "_salt", when(is_hot, pmod(F.hash(hot.row_id), lit(num_salts))).otherwise(0)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        )
        return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup`` with hot-key detection. ``df`` should be read directly from storage or a checkpoint."""
    return lookup(df, lookup_df, keys, how, find_hot_keys(df, keys, row_id))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed. Each hot key is salted on a side where it is hot."""
    hot = find_hot_keys(right, keys, right_id)
    if not hot.hashes:
        return salted_lookup(left, right, keys, left_id, "inner")
    is_hot = F.hash(
        *(col(key).try_cast(right.schema[key].dataType) for key in keys)
    ).isin(hot.hashes)
    hot_matches = lookup(right.filter(is_hot), left.filter(is_hot), keys, "inner", hot)
    return salted_lookup(
        left.filter(~is_hot), right.filter(~is_hot), keys, left_id, "inner"
    ).unionByName(hot_matches)


def filter_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table_df`` whose keys appear in ``batch_df``.

    Spark cannot broadcast the left side of an outer or anti join, so joining a small batch to the table
    would shuffle the whole table. This semi join can broadcast the batch's keys and only scan the table.
    """
    return table_df.join(batch_df.select(*keys).distinct(), list(keys), "left_semi")
