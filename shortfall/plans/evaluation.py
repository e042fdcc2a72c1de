"""Jobs that evaluate the published scores, the model and alternative models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shortfall.model import experiments, metrics
from shortfall.model.training import forest_scores
from shortfall.operators.reports import DEFAULT_CUTOFF
from shortfall.operators.scores import with_outcome
from shortfall.plans.features import CUTOFF_YEARS, LABEL_YEARS
from shortfall.plans.inputs import Inputs
from shortfall.runtime import materialize


def _label_published_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return with_outcome(inputs.published_scores, inputs.reports, cutoff)


def published_score_auc(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the exact ROC AUC of the published scores. Drugs reported on or after the cutoff are positives."""
    return metrics.roc_auc(_label_published_scores(spark, data_dir, cutoff))


def published_score_metrics(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    threshold: float = metrics.DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, recall, precision and accuracy of the published scores, overall and per class."""
    scored = _label_published_scores(spark, data_dir, cutoff)
    per_class = materialize(
        metrics.confusion_counts(scored, ["atc_description"], threshold)
    )
    overall = per_class.agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in metrics.CONFUSION_COUNTS
        )
    )
    return metrics.with_rates(
        per_class.where("atc_description IS NOT NULL")
        .selectExpr("'class' AS scope", "*")
        .unionByName(
            overall.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
        )
    )


def risk_threshold_sweep(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute precision, recall and false positives at each of the dashboard's minimum risk thresholds."""
    return metrics.threshold_sweep(_label_published_scores(spark, data_dir, cutoff))


def score_decile_calibration(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare the published scores with observed outcomes by score decile."""
    return metrics.decile_calibration(_label_published_scores(spark, data_dir, cutoff))


def calibrate_published_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Map each published percentage to a calibrated probability using isotonic regression."""
    return metrics.isotonic_calibration(
        _label_published_scores(spark, data_dir, cutoff)
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the model's AUC, recall, precision and accuracy on the holdout set."""
    return experiments.evaluate_holdout(Inputs(spark, data_dir).training(cutoff).rows)


def tune_model_penalty(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    inverse_penalties: Sequence[float] = experiments.INVERSE_PENALTIES,
) -> DataFrame:
    """Tune the model's regularization strength with five-fold cross-validation."""
    return experiments.cross_validate(
        Inputs(spark, data_dir).training(cutoff).rows, inverse_penalties
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure feature importance by refitting the model without each feature in turn."""
    return experiments.ablate(Inputs(spark, data_dir).training(cutoff).rows)


def backtest_risk_model(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = CUTOFF_YEARS,
    label_years: int = LABEL_YEARS,
) -> DataFrame:
    """Run an out-of-time backtest: fit at a yearly cutoff and evaluate at the cutoff where its label window ends."""
    return experiments.backtest(
        Inputs(spark, data_dir).training_by_year(years, label_years), label_years
    )


def per_class_risk_models(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a separate model for each class bucket to show whether feature effects differ between classes."""
    return experiments.fit_per_class(Inputs(spark, data_dir).training(cutoff).rows)


def challenger_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score the holdout set with a random forest, as a non-linear challenger to the logistic model."""
    train, test = experiments.split_holdout(
        Inputs(spark, data_dir).training(cutoff).rows
    )
    return forest_scores(train, test).select("din", "label", "risk_score")
