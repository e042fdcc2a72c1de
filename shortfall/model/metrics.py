"""Exact evaluation metrics for ``risk_score`` against a binary (0/1) ``label``."""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from shortfall.functions.numbers import risk_percent, risk_tenths
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.scores import rank_by_risk
from shortfall.runtime import materialize

DECISION_THRESHOLD = 0.5

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def roc_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and the ROC AUC for each group, counting tied pairs as half.

    Avoids generating pairs by using a cumulative count of the negatives below each score.
    """
    counts_by_score = scored.groupBy(*keys, "risk_score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    cumulative = (
        OrderedGroups.of(counts_by_score, keys, ["risk_score"])
        .preceding(sum={"beaten": "negatives"})
        .rows()
    )
    return cumulative.groupBy(*keys).agg(
        expr("coalesce(sum(positives), 0) AS positives"),
        expr("coalesce(sum(negatives), 0) AS negatives"),
        expr(
            "try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def confusion_counts(
    scored: DataFrame, keys: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return confusion matrix counts for each group, predicting positive for scores above ``threshold``."""
    predictions = scored.withColumn("flagged", col("risk_score") > threshold)
    return predictions.groupBy(*keys).agg(
        expr("count_if(flagged AND label = 1) AS true_positives"),
        expr("count_if(flagged AND label = 0) AS false_positives"),
        expr("count_if(NOT flagged AND label = 1) AS false_negatives"),
        expr("count_if(NOT flagged AND label = 0) AS true_negatives"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add recall, precision and accuracy to confusion counts. Each is null if its denominator is zero."""
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        f"try_divide(true_positives + true_negatives, {' + '.join(CONFUSION_COUNTS)}) AS accuracy",
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Return classification metrics at each inclusive, whole-percent threshold from 0 to 100.

    Scores are pre-aggregated, so the window functions process one row per threshold.
    """
    percents = scored.withColumn("percent", risk_percent("risk_score"))
    binned = percents.selectExpr(
        "if(percent < 0, -1, int(least(percent, 100))) AS min_risk", "label"
    )
    all_thresholds = scored.sparkSession.range(0, 101, 1, 1).selectExpr(
        "int(id) AS min_risk", "int(NULL) AS label"
    )
    return (
        binned.unionByName(all_thresholds)
        .groupBy("min_risk")
        .agg(expr("count(label) AS drugs"), expr("count_if(label = 1) AS positives"))
        .selectExpr(
            "min_risk",
            "sum(drugs) OVER (ORDER BY min_risk DESC) AS flagged",
            "sum(positives) OVER (ORDER BY min_risk DESC) AS true_positives",
            "sum(positives) OVER () AS all_positives",
            "sum(drugs - positives) OVER () AS all_negatives",
        )
        .where("min_risk >= 0")
        .selectExpr(
            "min_risk",
            "flagged",
            "true_positives",
            "try_divide(true_positives, flagged) AS precision",
            "try_divide(true_positives, all_positives) AS recall",
            "try_divide(flagged - true_positives, all_negatives) AS false_positive_rate",
        )
    )


def decile_calibration(scored: DataFrame) -> DataFrame:
    """Compare the mean score with the observed positive rate per decile, where decile 1 is the highest risk."""
    ranked = rank_by_risk(scored.select("din", "risk_score", "label"), "place")
    return (
        ranked.withColumn("total", ranked.agg(count("*")).scalar())
        .groupBy(expr("int(10 * (place - 1) DIV total + 1) AS decile"))
        .agg(
            expr("count(*) AS drugs"),
            expr("count_if(label = 1) AS positives"),
            expr("avg(risk_score) AS mean_score"),
        )
        .selectExpr(
            "*",
            "positives / drugs AS observed_rate",
            "try_divide(sum(positives) OVER (ORDER BY decile), sum(positives) OVER ()) AS cumulative_recall",
        )
    )


def isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Map displayed scores to calibrated probabilities using isotonic regression.

    Drugs are first aggregated into 0.1% score bins, so the model is fitted on about a thousand weighted points.
    """
    score_bin = risk_tenths("risk_score").try_cast("bigint").alias("risk_tenths")
    counts = scored.groupBy(score_bin).agg(
        expr("count(*) AS drugs"), expr("count_if(label = 1) AS positives")
    )
    points = materialize(
        counts.where("risk_tenths IS NOT NULL").selectExpr(
            "*", "double(risk_tenths) AS features", "positives / drugs AS label"
        )
    )
    model = IsotonicRegression(weightCol="drugs", predictionCol="probability").fit(
        points
    )
    return model.transform(points).select(
        "risk_tenths", "drugs", "positives", "probability"
    )
