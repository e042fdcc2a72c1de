"""Helpers to avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_costly_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each once per row regardless of downstream use.

    Predicate pushdown copies projected expressions into filters, including the null checks that
    Spark infers from joins. Filters on a generator's output are not pushed down, so the values
    are passed through a single-row generator that acts as an optimization barrier.
    """
    if not columns:
        return df
    passthrough_columns = (f"`{name}`" for name in df.columns if name not in columns)
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )
