"""Aggregation helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from shortfall.runtime import materialize


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, with nulls sorting first.

    Unlike a window, partial aggregation lets each task shuffle one row per key, regardless of skew.
    """
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    last_rows_df = df.groupBy(*keys).agg(
        expr(
            f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS picked"
        )
    )
    return last_rows_df.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def with_share(counts_df: DataFrame, count_column: str, share_column: str) -> DataFrame:
    """Add each group's share of the total count, or null if the total is 0."""
    counts_df = materialize(counts_df)
    return counts_df.withColumn(
        share_column,
        try_divide(count_column, counts_df.agg(F.sum(count_column)).scalar()),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
