"""Distribution statistics: exact values from cumulative counts, and estimates from mergeable sketches."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shortfall.functions.sql_text import double_sql
from shortfall.operators.ordered import OrderedGroups
from shortfall.runtime import create_small_df

# 2^14 registers give a standard error of 0.8%. Small sets take a few bytes per value and are nearly exact.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# This many counters per potential frequent value keeps the count error under 6% of the frequency threshold.
COUNTERS_PER_FREQUENT_VALUE = 45
SPARK_MAX_COUNTERS = 1_000_000


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probs: Mapping[str, float]
) -> DataFrame:
    """Compute the ``size``, ``mean`` and linearly interpolated quantiles of a non-null column per group.

    Spark's ``percentile`` buffers a group's distinct values in one task. This avoids that by
    deriving each quantile from the values' ranks within the sorted group.
    """
    counts = df.groupBy(*keys, column).agg(expr("count(*) AS copies"))
    ranked = (
        OrderedGroups.of(counts, keys, [column])
        .preceding(sum={"below": "copies"})
        .following(sum={"above": "copies"})
        .rows()
    )

    def quantile_sql(prob: float) -> str:
        rank = f"{double_sql(prob)} * (below + copies + above - 1)"
        lower, upper = (
            f"max({column}) FILTER (WHERE below <= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked.groupBy(*keys).agg(
        expr("sum(copies) AS size"),
        expr(f"sum(double({column}) * copies) / sum(copies) AS mean"),
        *(expr(f"{quantile_sql(prob)} AS {name}") for name, prob in probs.items()),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass. Nulls count as 0; a constant column yields null."""
    values = df.selectExpr(
        *(f"coalesce(double({name}), 0D) AS {name}" for name in columns)
    )
    pairs = ", ".join(
        f"""('{a}' AS feature_a, '{b}' AS feature_b,
            if(min({a}) < max({a}) AND min({b}) < max({b}),
               covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})), NULL) AS correlation)"""
        for a, b in combinations(columns, 2)
    )
    return values.agg(expr(f"array({pairs}) AS pairs")).selectExpr("inline(pairs)")


def compute_drift(
    train: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two datasets per column by mean, standard deviation and exact Kolmogorov-Smirnov distance.

    Nulls count as 0.
    """
    structs = ", ".join(
        f"('{name}' AS feature, coalesce(double({name}), 0D) AS value)"
        for name in columns
    )
    unpivoted = train.selectExpr(f"inline(array({structs}))", "true AS is_train").union(
        current.selectExpr(f"inline(array({structs}))", "false AS is_train")
    )
    all_features = create_small_df(
        train.sparkSession, [(name,) for name in columns], "feature string"
    )
    moments = (
        unpivoted.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            expr("avg(value) FILTER (WHERE is_train) AS train_mean"),
            expr("avg(value) FILTER (WHERE NOT is_train) AS current_mean"),
            expr("stddev_pop(value) FILTER (WHERE is_train) AS train_deviation"),
            expr("stddev_pop(value) FILTER (WHERE NOT is_train) AS current_deviation"),
        )
    )
    return moments.join(_compute_ks_distances(unpivoted), "feature", "left")


def _compute_ks_distances(unpivoted: DataFrame) -> DataFrame:
    counts = unpivoted.groupBy("feature", "value").agg(
        expr("count_if(is_train) AS train"), expr("count_if(NOT is_train) AS current")
    )
    cumulative_counts = (
        OrderedGroups.of(counts, ["feature"], ["value"])
        .preceding(sum={"train_below": "train", "current_below": "current"})
        .following(sum={"train_above": "train", "current_above": "current"})
    )

    def ecdf_sql(dataset: str) -> str:
        return f"try_divide({dataset}_below + {dataset}, {dataset}_below + {dataset} + {dataset}_above)"

    ecdf_diff = f"abs({ecdf_sql('train')} - {ecdf_sql('current')})"
    return (
        cumulative_counts.rows()
        .groupBy("feature")
        .agg(expr(f"max({ecdf_diff}) AS ks_distance"))
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    return expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_SKETCH_BITS})"
    )


def estimate_distinct_cube(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Estimate distinct counts over a cube of non-null keys. A null key in the result marks a subtotal.

    Sketches are built once at the finest grain, then merged for the subtotals.
    """
    sketches = df.groupBy(*keys).agg(distinct_sketch(column).alias("sketch"))
    for key in keys:
        sketches = sketches.withColumn(key, expr(f"explode(array({key}, NULL))"))
    grand_total = df.sparkSession.sql("SELECT binary(NULL) AS sketch")
    grouped = sketches.unionByName(grand_total, allowMissingColumns=True).groupBy(*keys)
    return grouped.agg(
        expr(f"hll_sketch_estimate(hll_union_agg(sketch, true)) AS {output_column}")
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles, one row per column and percentile. Estimates are not interpolated."""
    probs = ", ".join(double_sql(percentile / 100) for percentile in percentiles)
    quantiles = df.agg(
        *(
            expr(
                f"percentile_approx(double({name}), array({probs}), {QUANTILE_ACCURACY}) AS {name}"
            )
            for name in columns
        )
    )
    structs = ", ".join(
        f"('{name}' AS feature, {percentile} AS percentile, {name}[{index}] AS estimate)"
        for name in columns
        for index, percentile in enumerate(percentiles)
    )
    return quantiles.selectExpr(f"inline(array({structs}))")


def estimate_frequent_values(
    df: DataFrame, dimensions: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return each dimension's values whose estimated count is at least ``min_share`` of all rows.

    Each task keeps one sketch per dimension, sized for ``min_share``, so no rows are shuffled.
    Raises ``ValueError`` if ``min_share`` exceeds 1 or needs more counters than Spark allows.
    """
    if min_share * SPARK_MAX_COUNTERS < COUNTERS_PER_FREQUENT_VALUE or min_share > 1:
        raise ValueError(
            f"min_share must be from {COUNTERS_PER_FREQUENT_VALUE / SPARK_MAX_COUNTERS:f} to 1"
        )
    num_counters = round(COUNTERS_PER_FREQUENT_VALUE / min_share)
    # At most this many values can reach min_share, even allowing for estimation error.
    top_k = int(2 / min_share)
    sketches = ", ".join(
        f"('{name}' AS dimension, approx_top_k({column}, {top_k}, {num_counters}) AS frequent)"
        for name, column in dimensions.items()
    )
    return (
        df.agg(expr("count(*) AS total"), expr(f"array({sketches}) AS sketches"))
        .selectExpr("total", "inline(sketches)")
        .selectExpr(
            "total", "dimension", "inline(frequent) AS (dimension_value, row_estimate)"
        )
        .where(
            f"dimension_value IS NOT NULL AND row_estimate >= {double_sql(min_share)} * total"
        )
        .drop("total")
    )
