"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is its
source's cumulative word count, including the document, divided by the source's target. All queues are
range-sorted by that time and truncated at the budget, so every segment of the mix has the target proportions.
Sizes are in words, and only ids and sizes are sorted; a source of any size is distributed across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from freehold.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    row_key,
    temp_column_name,
    text_or_empty,
)
from freehold.operators.execution import store
from freehold.operators.joins import lookup, salted_lookup

_SOURCE_ROW_KEY = (*ROW_KEY, "source")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = add_running_total(
        docs.select(_source_column()).distinct(),
        [asc_nulls_last("source")],
        lit(1),
        "place",
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``. ``schedule`` has one row for each time a document is selected."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        selection_counts = self.schedule.groupBy(*_SOURCE_ROW_KEY).agg(
            count("*").alias("turns")
        )
        words_taken = (coalesce("turns", lit(0)) * col("size")).alias("taken")
        return _explode_duplicates(
            lookup(self.sized, selection_counts, _SOURCE_ROW_KEY)
        ).select("doc_id", "size", "source_size", "target", words_taken, "source")

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the input rows with all their columns, repeated once for each time they are selected.

        If ``position`` is given, add a column of that name with the mix's cumulative word count at the end of
        each selection. Sort by it to get the mix order.
        """
        key_col = temp_column_name()
        end_col = temp_column_name()
        selections = _explode_duplicates(self.schedule).select(
            struct(*_SOURCE_ROW_KEY).alias(key_col), col("position").alias(end_col)
        )
        deduplicated = self.docs.withColumn(
            key_col, struct(*row_key(), _source_column())
        ).dropDuplicates([key_col])
        mixed = deduplicated.join(selections, key_col)
        return (mixed.withColumn(position, col(end_col)) if position else mixed).drop(
            key_col, end_col
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix whole documents so that each source approximates its weighted share of the budget.

    ``weights`` has one row per ``source`` with its ``weight``; sources without a positive weight are excluded.
    The budget is ``budget_share`` of the total word count. No document is selected more than ``max_epochs``
    times, and a source's shortfall is redistributed among the others by weight.

    Null sources and ids are treated like any other value. Texts that are null or have no words have size 0
    and are never selected. Long texts are never truncated. Rows with the same id, text and source are
    selected together. Ties in finish time are broken by source, so the result is deterministic regardless
    of partitioning. Other columns do not affect the mix, and empty input returns an empty mix.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = store(
        docs.select(*row_key(), _source_column(), size)
        .groupBy(*_SOURCE_ROW_KEY, "size")
        .agg(count("*").alias("rows"))
    )
    word_count = col("size") * col("rows")
    targets, budget = _compute_source_targets(
        sizes.groupBy("source").agg(F.sum(word_count)),
        weights,
        budget_share,
        max_epochs,
    )

    # All queues share one global sort, so a source's running total is the global one minus the preceding queues.
    epochs = least(floor(try_divide("target", "source_size")) + 1, lit(max_epochs))
    queue_words = col("epochs") * col("source_size")
    queues = add_running_total(
        targets.withColumn("epochs", epochs), ["source"], queue_words, "queue_end"
    )
    sized = salted_lookup(sizes, store(queues), ["source"], "doc_id")
    queued = sized.withColumn("epoch", explode(sequence(lit(1), "epochs")))
    queue_order = ["source", "epoch", xxhash64(*ROW_KEY, "epoch", lit(seed)), *ROW_KEY]
    with_totals = add_running_total(queued, queue_order, word_count, "end")

    # Cut each queue after the document that reaches its target, so no source is off by more than one document.
    cumulative_words = col("end") - col("queue_end") + queue_words
    eligible = with_totals.filter(
        (col("size") > 0) & (cumulative_words - word_count < col("target"))
    )
    finish_times = eligible.select(
        *_SOURCE_ROW_KEY,
        "size",
        "rows",
        "epoch",
        (cumulative_words / col("target")).alias("finish"),
    )
    merged = add_running_total(
        finish_times, ["finish", "source"], word_count, "position"
    )
    return MixResult(docs, sized, merged.filter(col("position") <= budget))


def add_running_total(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` over ``order``, which must have no ties.

    The rows are range-partitioned and materialized, which fixes the partition boundaries. Only one sum per
    partition is collected to the driver.
    """
    partitioned = store(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("range").agg(F.sum(value)).collect())
    prefix_sums = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    offsets = expr(f"array({', '.join(f'{total}L' for total in prefix_sums)})")
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, get(offsets, col("range")) + F.sum(value).over(window)
    ).drop("range")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size and target, along with the total budget.

    Uses water-filling: the allocation per unit of weight increases until no further source is exhausted.
    """
    sources = store(
        lookup(
            sizes.toDF("source", "source_size"),
            weights.select(_source_column(), "weight"),
            ["source"],
        )
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= words_per_weight * weight
        total_words, exhausted_words, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        budget = budget_share * (total_words or 0)
        if (
            not active_weight
            or (candidate := (budget - (exhausted_words or 0)) / active_weight)
            <= words_per_weight
        ):
            return (
                sources.select(
                    "source",
                    "source_size",
                    least(capacity, words_per_weight * weight).alias("target"),
                ),
                budget,
            )
        words_per_weight = candidate


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _explode_duplicates(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.withColumn("repeat", explode(sequence(lit(1), "rows")))
