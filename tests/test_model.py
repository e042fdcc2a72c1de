"""Tests for training, scoring and experiments against an exact in-memory reference model."""

from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from shortfall.model import experiments
from shortfall.model.inputs import ModelInput, SingleLabelError
from shortfall.model.risk_model import RiskModel
from shortfall.model.training import forest_scores, train_model
from shortfall.operators.features import FeatureSet
from shortfall.plans import evaluation, scoring
from shortfall.plans.features import training_set
from shortfall.runtime import create_small_df
from tests import exact_model
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    run_sql_definition,
    project_columns,
    collect_rows,
    read_parquet_rows,
    utc,
    collect_sorted_tuples,
)

FIT_TOLERANCE = 1e-4
FEATURE_SCHEMA = (
    ", ".join(f"{name} double" for name in exact_model.NUMERIC_FEATURES)
    + ", class_bucket string"
)


@pytest.fixture(scope="module")
def training(small_dir):
    return run_sql_definition(small_dir, "training_set")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_training_converges_to_reference_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_model = exact_model.fit(run_sql_definition(data_dir, "training_set"))
    terms = sorted(
        collect_rows(scoring.train_risk_model(spark, data_dir)),
        key=lambda row: row["position"],
    )
    assert [(row["position"], row["term"]) for row in terms] == list(
        enumerate(["intercept", *reference_model.terms])
    )
    assert [row["mean"] for row in terms] == pytest.approx(
        [0, *reference_model.means], rel=1e-12
    )
    assert [row["deviation"] for row in terms] == pytest.approx(
        [1, *reference_model.deviations], rel=1e-12
    )
    assert [row["coefficient"] for row in terms] == pytest.approx(
        [reference_model.intercept, *reference_model.coefficients], abs=FIT_TOLERANCE
    )


class TestMainJob:
    @pytest.fixture(scope="class")
    @classmethod
    def output(cls, tmp_path_factory):
        return tmp_path_factory.mktemp("scores")

    @pytest.fixture(scope="class")
    @classmethod
    def scores(cls, spark, awkward_dir, output):
        return sorted(
            collect_rows(scoring.risk_scores(spark, awkward_dir, str(output))),
            key=lambda row: row["risk_rank"],
        )

    def test_scores_every_reported_drug(self, awkward_dir, scores):
        current_features = run_sql_definition(awkward_dir, "current_drug_features")
        reference_scores = exact_model.fit(
            run_sql_definition(awkward_dir, "training_set")
        ).scores(current_features)
        columns = list(scores[0])[:-1]
        expected = [
            row | {"risk_score": float(score)}
            for row, score in zip(current_features, reference_scores, strict=True)
        ]
        assert_same_rows(
            project_columns(scores, columns),
            project_columns(expected, columns),
            FIT_TOLERANCE,
        )

    def test_ranks_by_score_then_din(self, scores):
        assert [row["risk_rank"] for row in scores] == list(range(1, len(scores) + 1))
        assert scores == sorted(
            scores, key=lambda row: (-row["risk_score"], row["din"])
        )

    def test_writes_ranking_and_combined_table(self, awkward_dir, output, scores):
        saved_rows = read_csv_rows(output / "published_scores.csv")
        assert [(row["din"], float(row["risk_score"])) for row in saved_rows] == [
            (row["din"], row["risk_score"]) for row in scores
        ]
        assert len(read_csv_rows(output / "combined.csv")) == len(
            run_sql_definition(awkward_dir, "combined_reports")
        )

    def test_saved_model_reproduces_scores(
        self, spark, awkward_dir, output, scores, tmp_path
    ):
        for name in ("reports", "products", "ingredients"):
            (tmp_path / f"{name}.parquet").symlink_to(
                Path(awkward_dir, f"{name}.parquet")
            )
        (tmp_path / "saved_model.parquet").symlink_to(output / "saved_model.parquet")
        rescored_df = scoring.score_with_saved_model(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert collect_sorted_tuples(rescored_df, "din", "risk_score") == sorted(
            (row["din"], row["risk_score"]) for row in scores
        )
        assert read_csv_rows(tmp_path / "out/published_scores.csv") == read_csv_rows(
            output / "published_scores.csv"
        )


@pytest.mark.parametrize(
    "job",
    [scoring.train_risk_model, scoring.risk_scores, evaluation.challenger_risk_model],
)
def test_training_raises_on_single_label(spark, small_dir, job):
    with pytest.raises(SingleLabelError):
        job(spark, small_dir, cutoff=utc(2100, 1, 1))


def test_constant_and_null_features_have_zero_coefficients(spark):
    rows = [
        (
            float(index % 5),
            0.0,
            3.0,
            None,
            float(index),
            0.1,
            "OTHER",
            int(index % 5 > 2),
        )
        for index in range(30)
    ]
    train_df = create_small_df(spark, rows, f"{FEATURE_SCHEMA}, label int")
    model = train_model(FeatureSet(train_df, classes=()))
    constant_indices = [1, 2, 3, 5, 6]
    assert [model.coefficients[index] for index in constant_indices] == [0] * 5
    assert [model.inputs[index].deviation for index in constant_indices] == [1] * 5


@pytest.mark.parametrize("size", [2, 3, 40])
def test_collinear_feature_coefficients_match_reference(spark, size):
    rows = [
        (
            n % 7.0,
            2 * (n % 7.0),
            n % 2.0,
            1.0,
            n * 1.5,
            0.1 * (n % 3),
            "AB"[n % 2],
            int(n % 7 > 0),
        )
        for n in range(size)
    ]
    train_df = create_small_df(spark, rows, f"{FEATURE_SCHEMA}, label int")
    reference_model = exact_model.fit(collect_rows(train_df))
    model = train_model(FeatureSet(train_df, classes=()))
    assert model.coefficients == pytest.approx(
        reference_model.coefficients, abs=FIT_TOLERANCE
    )


def test_scoring_handles_unseen_buckets_and_extreme_values(spark):
    inputs = (
        ModelInput("manufacturer_count", 0, 0),
        ModelInput("class_A", 0.5, 0.5),
        ModelInput("retired", 1, 1),
    )
    model = RiskModel(inputs, (1.0, 2.0, 4.0), intercept=6.0)
    rows = [
        (0.0, 0.0, 0.0, manufacturer_count, 0.0, 0.0, bucket)
        for manufacturer_count, bucket in [
            (None, "B"),
            (0, "A"),
            (-1e300, "A"),
            (1e300, "A"),
        ]
    ]
    scored = collect_sorted_tuples(
        model.score(create_small_df(spark, rows, FEATURE_SCHEMA)),
        "log_odds",
        "risk_score",
    )
    assert scored == [(-1e300, 0), (0, 0.5), (4, pytest.approx(0.98201379)), (1e300, 1)]


@pytest.mark.parametrize("size", [0, 1000])
def test_small_and_large_models_score_and_explain_after_round_trip(spark, size):
    inputs = (
        ModelInput("resolved_rate"),
        *(ModelInput(f"class_{index}", 0.25, 0.5) for index in range(size)),
    )
    model = RiskModel.from_table(
        RiskModel(inputs, (3.0, *map(float, range(size))), intercept=0.5).to_table(
            spark
        )
    )
    buckets = ["7", "999", "unseen"]
    rows = [(1.0,) * 6 + (bucket, bucket) for bucket in buckets]
    features_df = create_small_df(
        spark, rows, f"{FEATURE_SCHEMA}, din string"
    ).coalesce(1)
    expected_log_odds, expected_top_terms = [], []
    for bucket in buckets:
        contributions = {
            f"class_{index}": index * (1.5 if str(index) == bucket else -0.5)
            for index in range(size)
        }
        ranked = sorted(
            (contributions | {"resolved_rate": 3}).items(),
            key=lambda item: -abs(item[1]),
        )
        expected_log_odds.append((bucket, 0.5 + sum(value for _, value in ranked)))
        expected_top_terms += [
            (bucket, rank, *item) for rank, item in enumerate(ranked[:3], start=1)
        ]
    assert (
        collect_sorted_tuples(model.score(features_df), "din", "log_odds")
        == expected_log_odds
    )
    assert (
        collect_sorted_tuples(
            model.explain(features_df, 3), "din", "position", "term", "contribution"
        )
        == expected_top_terms
    )


def test_forecast_fits_new_shortage_labels_on_train_split_only(
    spark, small_dir, training, tmp_path
):
    shortages = run_sql_definition(small_dir, "shortages")
    new_shortage_dins = {
        row["din"]
        for row in shortages
        if row["start_time"] and row["start_time"].year in (2024, 2025)
    }
    relabelled = [
        row | {"label": int(row["din"] in new_shortage_dins)} for row in training
    ]
    assert relabelled != training
    train, test = exact_model.split_train_test(relabelled)
    reference_model = exact_model.fit(train)
    current_features = run_sql_definition(small_dir, "current_drug_features")
    cutoff_fields_by_din = {
        row["din"]: {
            "split": split,
            "label": row["label"],
            "cutoff_score": float(score),
        }
        for split, rows in (("train", train), ("test", test))
        for row, score in zip(rows, reference_model.scores(rows), strict=True)
    }
    null_cutoff_fields = dict.fromkeys(["split", "label", "cutoff_score"])
    expected = [
        {"din": row["din"]}
        | cutoff_fields_by_din.get(row["din"], null_cutoff_fields)
        | {"risk_score": float(score)}
        for row, score in zip(
            current_features, reference_model.scores(current_features), strict=True
        )
    ]
    forecast = collect_rows(
        scoring.new_shortage_forecast(spark, small_dir, str(tmp_path))
    )
    assert_same_rows(forecast, expected, FIT_TOLERANCE)

    [metrics] = read_parquet_rows(tmp_path, "holdout_metrics")
    assert metrics["auc"] == pytest.approx(
        exact_model.auc(reference_model.scores(test), exact_model.extract_labels(test)),
        abs=0.005,
    )
    ranked = sorted(forecast, key=lambda row: (-row["risk_score"], row["din"]))
    assert [row["din"] for row in read_csv_rows(tmp_path / "published_scores.csv")] == [
        row["din"] for row in ranked
    ]
    assert (
        len(read_parquet_rows(tmp_path, "saved_model"))
        == len(reference_model.terms) + 1
    )


def test_feature_importance(spark, small_dir, training, tmp_path):
    reference_model = exact_model.fit(training)
    ranking = collect_rows(
        scoring.feature_importance(spark, small_dir, str(tmp_path)).orderBy(
            "importance_rank"
        )
    )
    expected = dict(
        zip(reference_model.terms, reference_model.coefficients, strict=True)
    )
    assert {row["term"]: row["coefficient"] for row in ranking} == pytest.approx(
        expected, abs=FIT_TOLERANCE
    )
    assert [row["importance"] for row in ranking] == sorted(
        (abs(row["coefficient"]) for row in ranking), reverse=True
    )
    assert [
        row["term"] for row in read_csv_rows(tmp_path / "feature_importance.csv")
    ] == [row["term"] for row in ranking]


def test_holdout_evaluation(spark, small_dir, training):
    train, test = exact_model.split_train_test(training)
    scores = exact_model.fit(train).scores(test)
    labels = exact_model.extract_labels(test)
    predictions = scores > 0.5
    expected_metrics = (
        exact_model.auc(scores, labels),
        predictions[labels == 1].mean(),
        labels[predictions].mean(),
        (predictions == labels).mean(),
    )
    [actual] = collect_sorted_tuples(evaluation.holdout_evaluation(spark, small_dir))
    assert actual == pytest.approx(
        (len(train), len(test), labels.sum(), *expected_metrics)
    )


def reference_auc(train, test, **fit_options):
    return exact_model.auc(
        exact_model.fit(train, **fit_options).scores(test),
        exact_model.extract_labels(test),
    )


def test_penalty_tuning(spark, small_dir, training):
    def cross_validated_auc(inverse_penalty):
        folds = [
            [row for row in training if exact_model.bucket(row) % 5 == fold]
            for fold in range(5)
        ]
        train_splits = [[row for row in training if row not in fold] for fold in folds]
        return fmean(
            reference_auc(train, fold, inverse_penalty=inverse_penalty)
            for train, fold in zip(train_splits, folds, strict=True)
        )

    results = collect_sorted_tuples(evaluation.tune_model_penalty(spark, small_dir))
    assert [row[:3] for row in results] == [
        (c, 5, pytest.approx(cross_validated_auc(c))) for c in (0.01, 0.1, 1, 10, 100)
    ]
    assert [row for row in results if row[3]] == [max(results, key=lambda row: row[2])]


def test_ablation(spark, small_dir, training):
    train, test = exact_model.split_train_test(training)
    expected = [
        {
            "left_out": excluded_feature,
            "input_count": len(exact_model.fit(train, without=excluded_feature).terms),
            "auc": reference_auc(train, test, without=excluded_feature),
            "auc_drop": reference_auc(train, test)
            - reference_auc(train, test, without=excluded_feature),
        }
        for excluded_feature in ["none", "class", *exact_model.NUMERIC_FEATURES]
    ]
    assert_same_rows(
        collect_rows(evaluation.feature_ablation(spark, small_dir)), expected
    )


def test_backtest(spark, small_dir):
    rolling_rows = run_sql_definition(small_dir, "rolling_training_sets")
    results = collect_sorted_tuples(evaluation.backtest_risk_model(spark, small_dir))
    for year, actual in zip((2020, 2021, 2022), results, strict=True):
        train, test = (
            [row for row in rolling_rows if row["cutoff_year"] == cutoff]
            for cutoff in (year, year + 2)
        )
        scores = exact_model.fit(train).scores(test)
        labels = exact_model.extract_labels(test)
        expected_metrics = (
            exact_model.auc(scores, labels),
            np.mean((scores - labels) ** 2),
        )
        assert actual == pytest.approx(
            (year, year + 2, len(train), len(test), labels.sum(), *expected_metrics),
            abs=1e-6,
        )


def test_per_class_models(spark, awkward_dir):
    training = run_sql_definition(awkward_dir, "training_set")
    expected = []
    for bucket in {row["class_bucket"] for row in training}:
        class_rows = [row for row in training if row["class_bucket"] == bucket]
        if exact_model.has_both_labels(class_rows):
            reference_model = exact_model.fit(class_rows, without="class")
            for term, value in zip(
                ["intercept", *reference_model.terms],
                [reference_model.intercept, *reference_model.coefficients],
                strict=True,
            ):
                expected.append(
                    {
                        "class_bucket": bucket,
                        "term": term,
                        "training_rows": len(class_rows),
                        "coefficient": float(value),
                    }
                )
    assert expected
    assert_same_rows(
        collect_rows(evaluation.per_class_risk_models(spark, awkward_dir)),
        expected,
        FIT_TOLERANCE,
    )


def test_experiments_return_null_metrics_on_single_label(spark, small_dir):
    single_label_df = training_set(spark, small_dir, cutoff=utc(2100, 1, 1))
    assert collect_sorted_tuples(experiments.evaluate_holdout(single_label_df))[0][
        2:
    ] == (0, None, None, None, None)
    assert {
        row[1:]
        for row in collect_sorted_tuples(experiments.cross_validate(single_label_df))
    } == {(0, None, False)}
    assert (
        collect_sorted_tuples(experiments.ablate(single_label_df), "auc", "auc_drop")
        == [(None, None)] * 8
    )
    assert collect_sorted_tuples(
        experiments.backtest({2020: single_label_df, 2022: single_label_df}, 2),
        "auc",
        "brier_score",
    ) == [(None, None)]
    assert collect_sorted_tuples(experiments.fit_per_class(single_label_df)) == []


def test_challenger_auc_is_comparable_to_logistic_model(spark, medium_dir):
    train, test = exact_model.split_train_test(
        run_sql_definition(medium_dir, "training_set")
    )
    dins, labels, scores = map(
        np.array,
        zip(
            *collect_sorted_tuples(evaluation.challenger_risk_model(spark, medium_dir)),
            strict=True,
        ),
    )
    assert list(zip(dins, labels, strict=True)) == sorted(
        (row["din"], row["label"]) for row in test
    )
    assert 0 <= scores.min() and scores.max() <= 1
    assert exact_model.auc(scores, labels) >= reference_auc(train, test) - 0.05


def test_challenger_learns_nonlinear_decision_boundary(spark):
    rows = [
        (0.0, 0.0, 0.0, 1.0, float(day), 0.0, "OTHER", int(100 <= day < 200))
        for day in range(300)
    ]
    train_df, test_df = (
        create_small_df(spark, split, f"{FEATURE_SCHEMA}, label int")
        for split in (rows[::2], rows[1::2])
    )
    labels, scores = map(
        np.array,
        zip(
            *collect_sorted_tuples(
                forest_scores(train_df, test_df), "label", "risk_score"
            ),
            strict=True,
        ),
    )
    assert exact_model.auc(scores, labels) > 0.95


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_calibration_matches_isotonic_regression(
    spark, request, many_partitions, tables
):
    data_dir = request.getfixturevalue(tables)
    outcomes = run_sql_definition(data_dir, "score_outcomes")
    levels = sorted({int(row["risk_tenths"]) for row in outcomes})
    labels = [
        [row["is_positive"] for row in outcomes if row["risk_tenths"] == level]
        for level in levels
    ]
    cum_counts, cum_positives = (
        np.cumsum([0, *map(agg_func, labels)]) for agg_func in (len, sum)
    )

    def isotonic_estimate(index):
        """Return the isotonic fit at this level: the max over starts of the min mean of any interval containing it."""
        ends = slice(index + 1, None)
        return max(
            np.min(
                (cum_positives[ends] - cum_positives[start])
                / (cum_counts[ends] - cum_counts[start])
            )
            for start in range(index + 1)
        )

    expected = [
        (level, len(labels[i]), sum(labels[i]), pytest.approx(isotonic_estimate(i)))
        for i, level in enumerate(levels)
    ]
    assert (
        collect_sorted_tuples(evaluation.calibrate_published_scores(spark, data_dir))
        == expected
    )
