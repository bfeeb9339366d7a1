"""Validation helpers for staged rows. Source fields are nested in a ``raw`` struct, kept only for rejected rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from freehold.feeds import Feed
from freehold.operators.frames import quoted
from freehold.operators.validation import first_failed_rule, rejected
from freehold.schemas import LINEAGE_COLUMNS


def nest_raw_fields(staged: DataFrame, feed: Feed) -> DataFrame:
    """Move the feed's fields into the ``raw`` struct so that their names can be reused for typed columns."""
    passthrough_columns = (
        quoted(name) for name in staged.columns if name not in (*feed.fields, "raw")
    )
    return staged.selectExpr(
        *passthrough_columns, f"struct({', '.join(map(quoted, feed.fields))}) AS raw"
    )


def with_reject_reason(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reason``, the first rule that a row fails, and set ``raw`` to null for rows that pass every rule."""
    with_reason = df.withColumn("reason", first_failed_rule(rules))
    return with_reason.withColumn("raw", when(isnotnull("reason"), col("raw")))


def get_raw_rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their original staged values and reject reason."""
    return rejected(validated).select(*LINEAGE_COLUMNS, "raw.*", "reason")
