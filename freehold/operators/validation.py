"""Row-level validation: every row is either accepted or rejected with a named reason."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, isnotnull, isnull, lit, when

from freehold.functions.parsing import has_text


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation. Together they cover all input rows."""

    accepted: DataFrame
    rejected: DataFrame


def filter_required(
    df: DataFrame, not_null: Sequence[str] = (), not_blank: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows where all ``not_null`` columns are non-null and all ``not_blank`` columns contain text."""
    return df.filter(
        reduce(and_, [*map(isnotnull, not_null), *map(has_text, not_blank)], lit(True))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown of ``condition``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so each value
    would be parsed once per reference and again for the output. Exploding an array of zero or one
    elements keeps the same rows but is not pushed down. Other filters and column pruning still are.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return filter_without_pushdown(df, isnull("reason")).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return filter_without_pushdown(df, isnotnull("reason"))
