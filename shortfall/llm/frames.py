"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shortfall.runtime import materialize

MAX_BROADCAST_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use, even in loops."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a join key from the document ID and text hash, so joins still work with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def hash128(*cols: Column | str) -> Column:
    """Compute a 128-bit hash. A 64-bit hash would produce a few collisions across ten billion values."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else updated
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if the count is small. Larger inputs use a shuffle join."""
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )
