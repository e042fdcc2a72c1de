"""Jobs that build and analyze the per-drug features."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shortfall.model.experiments import HOLDOUT_PERCENT, hash_bucket
from shortfall.model.inputs import Design, input_matrix
from shortfall.operators.features import (
    NUMERIC_FEATURES,
    DrugHistories,
    Period,
    top_classes,
)
from shortfall.operators.findings import label_rates
from shortfall.operators.grouping import union_all
from shortfall.operators.point_in_time import (
    dimension_as_of,
    build_report_states,
    build_training_set_as_of,
)
from shortfall.operators.reports import (
    DEFAULT_CUTOFF,
    deduplicate_reports,
    split_by_time,
    parse_reports,
)
from shortfall.operators.statistics import correlations, compute_drift
from shortfall.operators.timeline import compute_prior_history
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently
from shortfall.sources.schemas import MARKET_PERIODS, REPORT_ARCHIVE, REPORT_FILINGS

CUTOFF_YEARS = (2020, 2021, 2022, 2023, 2024)
LABEL_YEARS = 2


def top_therapeutic_classes(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Rank the ten classes with the most reports before the cutoff. The model groups the rest into one bucket."""
    ranked = top_classes(Inputs(spark, data_dir).reports, [Period(cutoff)])
    return ranked.select("class_rank", "atc_description", "report_count")


def training_set(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build each drug's features from pre-cutoff data, labelled by whether it was reported again."""
    return Inputs(spark, data_dir).training(cutoff, with_names=True).rows


def current_drug_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build each reported drug's features over its full history. The cutoff only selects the top classes."""
    inputs = Inputs(spark, data_dir)
    histories = DrugHistories(
        inputs.reports, inputs.dimension, [Period(cutoff)], with_current=True
    )
    return histories.current(histories.classes())


def training_matrix(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the encoded, standardized and weighted design matrix used to fit the model."""
    training = Inputs(spark, data_dir).training(cutoff).rows
    return input_matrix(training, Design.measure(training))


def holdout_split(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Assign each training drug to ``train`` or ``test`` using a deterministic 80/20 hash split."""
    pre_cutoff, _ = split_by_time(
        parse_reports(Inputs(spark, data_dir).reports, "din", "start_time"), cutoff
    )
    drugs = (
        pre_cutoff.where("din IS NOT NULL")
        .select("din")
        .distinct()
        .withColumn("hash_bucket", hash_bucket())
    )
    return drugs.selectExpr(
        "*", f"if(hash_bucket < {HOLDOUT_PERCENT}, 'test', 'train') AS split"
    )


def rolling_training_sets(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = CUTOFF_YEARS,
    label_years: int = LABEL_YEARS,
) -> DataFrame:
    """Build a training set as of the start of each year, labelled by reports in the next ``label_years`` years."""
    training_by_year = Inputs(spark, data_dir).training_by_year(years, label_years)
    return union_all(
        df.selectExpr(
            f"{year} AS cutoff_year", "din", *NUMERIC_FEATURES, "class_bucket", "label"
        )
        for year, df in training_by_year.items()
    )


def leak_free_training_set(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build a point-in-time training set from reports, flags and manufacturers as of the cutoff.

    The columns match ``training_set``. See ``operators.point_in_time`` for how the state is reconstructed,
    using ``report_archive``, ``report_filings`` and ``market_periods`` when present in ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    archive, filings, periods = map(
        inputs.if_present, (REPORT_ARCHIVE, REPORT_FILINGS, MARKET_PERIODS)
    )
    states = build_report_states(
        inputs.reports, inputs.report_updates, archive, filings, cutoff
    )
    dimension = dimension_as_of(inputs.products, inputs.ingredients, periods, cutoff)
    return build_training_set_as_of(states, dimension, cutoff).rows


def history_at_each_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, return the drug's prior report counts and the days since its previous report."""
    reports = Inputs(spark, data_dir).reports
    return compute_prior_history(
        deduplicate_reports(reports, "din", "start_time", "report_type", "tier_3")
    )


def label_rate_by_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the positive label rate by prior shortages, recency, severity, manufacturer count and class."""
    return label_rates(Inputs(spark, data_dir).training(cutoff).rows)


def feature_correlations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    return correlations(
        Inputs(spark, data_dir).training(cutoff).rows, [*NUMERIC_FEATURES, "label"]
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the drift in each feature's distribution between training and scoring time."""
    inputs = Inputs(spark, data_dir)
    histories = DrugHistories(
        inputs.reports, inputs.dimension, [Period(cutoff)], with_current=True
    )
    training, current = run_concurrently(
        spark, [histories.training, partial(histories.current, histories.classes())]
    )
    return compute_drift(training.rows, current, NUMERIC_FEATURES)
