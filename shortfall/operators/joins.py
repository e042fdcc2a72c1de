"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, pmod

SALT_BUCKETS = 128


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. Null keys match only if ``match_nulls`` is set.

    No broadcast hint is used. Spark broadcasts the lookup table if it is small enough; otherwise
    adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does so when both
    sides come directly from a shuffle, which is not true of a table just grouped by the join key.
    Joining on a computed copy of the key forces a separate shuffle for that table.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    aliased_df = lookup_df.withColumns(
        {alias: least(key, key) for key, alias in key_aliases.items()}
    ).drop(*join_keys)
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return df.join(aliased_df, expr(join_condition), how).drop(*key_aliases.values())


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup`` against a table with few keys, salting the join with a hash of the ``by`` column.

    AQE does not split a skewed join followed by an aggregation on the join key, since the aggregation
    would reuse the join's partitioning. Salting spreads each key across tasks, at the cost of
    replicating the lookup table once per salt bucket.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(by), SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    )
    return lookup(salted_df, replicated_df, [*join_keys, "_salt"], how).drop("_salt")
