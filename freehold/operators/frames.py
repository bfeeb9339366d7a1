"""Helpers to create and union DataFrames and conform them to a table schema."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from freehold.schemas import AUDIT_COLUMNS, Table


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def create_df_from_values(
    spark: SparkSession, name: str, values: Iterable[object]
) -> DataFrame:
    """Create a DataFrame with one row per value. Union it with an aggregation's input to include empty groups."""
    return create_single_row_df(spark).select(explode(lit(list(values))).alias(name))


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).limit(0), table)


def conform_to_schema(
    df: DataFrame,
    table: Table,
    run_time: datetime | None = None,
    mapping: Mapping[str, str] | None = None,
    keep_nulls: bool = True,
) -> DataFrame:
    """Select and cast exactly the columns of ``table``.

    ``mapping`` maps target columns to source columns where the names differ. A column with no source
    gets its default (``run_time`` for audit columns), or null if it has none. If ``keep_nulls`` is
    false, defaults also replace nulls in the source columns.
    """
    input_cols = set(df.columns)
    defaults = {**dict.fromkeys(AUDIT_COLUMNS, run_time), **table.defaults}
    source_cols = {name: name for name in table.columns if name in input_cols} | dict(
        mapping or {}
    )
    cols_to_fill = [
        name
        for name in table.columns
        if defaults.get(name) is not None and not (keep_nulls and name in source_cols)
    ]
    if cols_to_fill:
        df = df.withColumns(
            {f"_default_{name}": lit(defaults[name]) for name in cols_to_fill}
        )

    def build_expr(name: str) -> str:
        source = quoted(source_cols[name]) if name in source_cols else "NULL"
        return (
            f"coalesce({source}, {quoted(f'_default_{name}')})"
            if name in cols_to_fill
            else source
        )

    # A SQL string takes one JVM call per column, compared with about twenty for the Column API.
    return df.selectExpr(
        *(
            f"cast({build_expr(name)} AS {dtype}) {quoted(name)}"
            for name, dtype in table.columns.items()
        )
    )
