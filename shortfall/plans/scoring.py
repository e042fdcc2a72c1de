"""Jobs that train the risk model and score drugs with it."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from shortfall.model.experiments import evaluate_holdout, is_held_out
from shortfall.model.risk_model import RiskModel
from shortfall.model.training import train_model
from shortfall.operators.catalog import build_combined_reports
from shortfall.operators.features import DrugHistories, FeatureSet, Period
from shortfall.operators.reports import DEFAULT_CUTOFF, IS_SHORTAGE
from shortfall.operators.scores import risk_sort_order, compare_scores, rank_by_risk
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently, materialize, create_small_df
from shortfall.sources.output import JobOutput
from shortfall.sources.schemas import PUBLISHED_SCORES, SAVED_MODEL

EXPLAINED_INPUTS = 3
FORECAST_END = datetime(2026, 1, 1, tzinfo=UTC)


def risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run the main job: train on the reports and catalog, then score and rank every reported drug.

    Writes ``combined.csv``, ``saved_model.parquet`` and ``published_scores.csv`` (sorted by descending risk).
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, output_dir)
    reports = inputs.reports
    dimension = materialize(inputs.dimension)

    def train_and_score() -> DataFrame:
        histories = DrugHistories(
            reports, dimension, [Period(cutoff)], with_current=True
        )
        model, current_features = run_concurrently(
            spark,
            [
                lambda: train_model(histories.training()),
                partial(histories.current, histories.classes()),
            ],
        )
        output.save_table(SAVED_MODEL.name, model.to_table(spark))
        ranked_scores = rank_by_risk(
            model.score(current_features).select(*PUBLISHED_SCORES.columns), "risk_rank"
        )
        output.save_csv(PUBLISHED_SCORES.name, ranked_scores.drop("risk_rank"))
        return ranked_scores

    scores, _ = run_concurrently(
        spark,
        [
            train_and_score,
            lambda: output.save_csv(
                "combined", build_combined_reports(reports, dimension)
            ),
        ],
    )
    return scores


def new_shortage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    label_end: datetime = FORECAST_END,
) -> DataFrame:
    """Train a model to predict new shortages, evaluate it on a holdout set and score every drug.

    The label is positive only for a shortage starting between ``cutoff`` and ``label_end``, rather
    than for any later report. Labeled drugs also get their ``split`` and their score as of the cutoff.
    Writes ``saved_model.parquet``, ``holdout_metrics.parquet`` and ``published_scores.csv`` (sorted
    by descending risk).
    """
    inputs = Inputs(spark, data_dir)
    period = Period(cutoff, label_end, label_reports=IS_SHORTAGE)
    histories = DrugHistories(
        inputs.reports, inputs.dimension, [period], with_current=True
    )
    labeled_set, current_features = run_concurrently(
        spark, [histories.training, partial(histories.current, histories.classes())]
    )
    model = train_model(
        FeatureSet(labeled_set.rows.where(~is_held_out()), labeled_set.classes)
    )
    scores = model.score(current_features).select(*PUBLISHED_SCORES.columns)

    output = JobOutput(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(output.save_table, SAVED_MODEL.name, model.to_table(spark)),
            partial(
                output.save_csv,
                PUBLISHED_SCORES.name,
                scores.orderBy(risk_sort_order()),
            ),
            lambda: output.save_table(
                "holdout_metrics", evaluate_holdout(labeled_set.rows, model)
            ),
        ],
    )
    split = when(is_held_out(), "test").otherwise("train")
    cutoff_scores = labeled_set.rows.select(
        "din", split.alias("split"), "label", model.risk_score().alias("cutoff_score")
    )
    return cutoff_scores.join(scores.select("din", "risk_score"), "din", "right")


def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fits the class-balanced logistic model, saves it as ``saved_model.parquet`` and returns its terms."""
    model = train_model(Inputs(spark, data_dir).training(cutoff))
    return (
        JobOutput(spark, output_dir)
        .save_table(SAVED_MODEL.name, model.to_table(spark))
        .drop("classes")
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Ranks the model's inputs by the size of their coefficients, and saves ``feature_importance.csv``."""
    model = train_model(Inputs(spark, data_dir).training(cutoff))
    sorted_coefficients = sorted(
        model.coefficients_by_term().items(), key=lambda item: (-abs(item[1]), item[0])
    )
    importance_df = create_small_df(
        spark,
        [
            (term, weight, abs(weight), rank)
            for rank, (term, weight) in enumerate(sorted_coefficients, start=1)
        ],
        "term string, coefficient double, importance double, importance_rank int",
    )
    JobOutput(spark, output_dir).save_csv(
        "feature_importance", importance_df.coalesce(1)
    )
    return importance_df


def _load_model_and_features(inputs: Inputs) -> tuple[RiskModel, DataFrame]:
    model, histories = run_concurrently(
        inputs.spark, [lambda: inputs.saved_model, inputs.whole_histories]
    )
    return model, histories.current(model.classes)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scores every reported drug with the data folder's stored model, and saves ``published_scores.csv``."""
    model, features = _load_model_and_features(Inputs(spark, data_dir))
    scores = model.score(features)
    ranked_scores = scores.select(*PUBLISHED_SCORES.columns).orderBy(risk_sort_order())
    JobOutput(spark, output_dir).save_csv(PUBLISHED_SCORES.name, ranked_scores)
    return scores.select("din", "class_bucket", "log_odds", "risk_score")


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new scores from the saved model with the published scores to preview changes."""
    inputs = Inputs(spark, data_dir)
    model, features = _load_model_and_features(inputs)
    return compare_scores(inputs.published_scores, model.score(features))


def score_explanations(
    spark: SparkSession, data_dir: str, count: int = EXPLAINED_INPUTS
) -> DataFrame:
    """Return each drug's top ``count`` feature contributions (default 3) under the saved model."""
    model, features = _load_model_and_features(Inputs(spark, data_dir))
    return model.explain(features, count)
