"""Row numbering and top-N queries that avoid moving a whole table into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shortfall.runtime import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. The result stays sorted. ``order_by`` must have no ties."""
    return with_row_number_by_run(
        df.orderBy(*order_by), spark_partition_id(), output_col
    )


def with_row_number_by_run(
    df: DataFrame, run_col: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number, ordered by ``run_col`` and then by current row order, without shuffling the rows.

    A run is a contiguous block of rows in one partition, such as a sorted partition or an unsplit
    file. Only one count per run is collected. Rows are materialized with their row ids first, so
    a task retry cannot change the numbering.
    """
    helper_cols = {
        "_run": run_col,
        "_partition": spark_partition_id(),
        "_row_id": monotonically_increasing_id(),
    }
    materialized = materialize(df.withColumns(helper_cols))
    run_stats = (
        materialized.groupBy("_run", "_partition")
        .agg(F.min("_row_id"), count("*"))
        .collect()
    )
    offsets = [{} for _ in range(materialized.rdd.getNumPartitions())]
    next_row_number = 1
    for run_key, partition_id, first_row_id, row_count in sorted(run_stats):
        offsets[partition_id][run_key] = next_row_number - first_row_id
        next_row_number += row_count
    # Embed the offsets as a literal, since a join could change the row order.
    offset_lookup = from_json(lit(json.dumps(offsets)), "array<map<string, bigint>>")
    offset = offset_lookup[col("_partition")][col("_run").cast("string")]
    return materialized.withColumn(output_col, col("_row_id") + offset).drop(
        *helper_cols
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the row number limit before the shuffle, so a skewed group receives at most
    ``n`` rows from each task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)
