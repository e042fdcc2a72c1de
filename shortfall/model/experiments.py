"""Out-of-sample model evaluation: holdout, cross-validation, ablation and backtesting.

Each experiment trains its models concurrently and evaluates all their scores in one query.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, expr, lit, pmod, posexplode

from shortfall.model.inputs import ALL_CLASSES, Design, collect_bucket_stats
from shortfall.model.metrics import confusion_counts, roc_auc, with_rates
from shortfall.model.risk_model import INTERCEPT, RiskModel
from shortfall.model.training import fit_logistic, weighted_examples
from shortfall.operators.features import NUMERIC_FEATURES
from shortfall.operators.grouping import union_all
from shortfall.runtime import run_concurrently, create_small_df

HOLDOUT_PERCENT = 20
FOLD_COUNT = 5
INVERSE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
NO_INPUT = "none"


def hash_bucket() -> Column:
    """Hash ``din`` to a bucket from 0 to 99, so that a drug is always assigned to the same split."""
    return expr("int(pmod(bigint(conv(left(md5(din), 8), 16, 10)), 100))")


def is_held_out(percent: int = HOLDOUT_PERCENT) -> Column:
    """Return whether a drug is in the holdout set."""
    return hash_bucket() < percent


def split_holdout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the drugs into training and holdout sets."""
    return rows.where(~is_held_out()), rows.where(is_held_out())


def _fit(rows: DataFrame, design: Design) -> RiskModel | None:
    """Fit a model on the training rows, or return None unless both labels are present."""
    return (
        fit_logistic(weighted_examples(rows, design), design)
        if design.has_both_labels
        else None
    )


def _fit_each_penalty(
    rows: DataFrame, design: Design, inverse_penalties: Sequence[float]
) -> list[RiskModel | None]:
    if not design.has_both_labels:
        return [None] * len(inverse_penalties)
    examples = weighted_examples(rows, design)
    return [
        fit_logistic(examples, design, inverse_penalty)
        for inverse_penalty in inverse_penalties
    ]


def _score_with_models(
    rows: DataFrame, models: Sequence[RiskModel | None], split_id: int = 0
) -> DataFrame:
    """Return each row's label and score per ``model`` index, in one scan. Missing models produce null scores."""
    scores = array(
        *(model.risk_score() if model else expr("double(NULL)") for model in models)
    )
    return rows.select(
        lit(split_id).alias("part"),
        "label",
        posexplode(scores).alias("model", "risk_score"),
    )


def _compute_aucs(scored: DataFrame) -> dict[tuple[int, int], float]:
    """Return the AUC for each ``(part, model)`` pair where it is defined."""
    aucs = roc_auc(scored.where("risk_score IS NOT NULL"), ["part", "model"]).where(
        "auc IS NOT NULL"
    )
    return {(row.part, row.model): row.auc for row in aucs.collect()}


def evaluate_holdout(training: DataFrame, model: RiskModel | None = None) -> DataFrame:
    """Return one row with the split sizes and the holdout metrics of a model fitted on the training split.

    Pass ``model`` to reuse a model already fitted on that split.
    """
    spark = training.sparkSession
    train, test = split_holdout(training)
    groups = collect_bucket_stats(training, is_held_out().alias("held_out"))
    train_design, test_design = (
        Design.pool([group for group in groups if group.held_out == is_test])
        for is_test in (False, True)
    )
    scored = _score_with_models(test, [model or _fit(train, train_design)])
    rates = with_rates(confusion_counts(scored)).select(
        "recall", "precision", "accuracy"
    )
    test_rates, aucs = run_concurrently(
        spark, [rates.first, partial(_compute_aucs, scored)]
    )
    return create_small_df(
        spark,
        [
            (
                train_design.size,
                test_design.size,
                test_design.positives,
                aucs.get((0, 0)),
                *test_rates,
            )
        ],
        "train_rows bigint, test_rows bigint, test_positives bigint, "
        "auc double, recall double, precision double, accuracy double",
    )


def cross_validate(
    training: DataFrame,
    inverse_penalties: Sequence[float] = INVERSE_PENALTIES,
    folds: int = FOLD_COUNT,
) -> DataFrame:
    """Return the mean AUC across folds for each penalty and flag the best. Ties favour stronger regularization."""
    fold = pmod(hash_bucket(), folds)
    groups = collect_bucket_stats(training, fold.alias("fold"))

    def fit_and_score_fold(index: int) -> DataFrame:
        design = Design.pool([group for group in groups if group.fold != index])
        models = _fit_each_penalty(
            training.where(fold != index), design, inverse_penalties
        )
        return _score_with_models(training.where(fold == index), models, index)

    scored = run_concurrently(
        training.sparkSession,
        [partial(fit_and_score_fold, index) for index in range(folds)],
    )
    aucs = _compute_aucs(union_all(scored))
    results = []
    for model_index, inverse_penalty in enumerate(inverse_penalties):
        fold_aucs = [
            aucs[index, model_index]
            for index in range(folds)
            if (index, model_index) in aucs
        ]
        results.append(
            (
                float(inverse_penalty),
                len(fold_aucs),
                fmean(fold_aucs) if fold_aucs else None,
            )
        )
    _, best_c = min(
        ((-auc, c) for c, _, auc in results if auc is not None), default=(None, None)
    )
    return create_small_df(
        training.sparkSession,
        [(c, folds_used, auc, c == best_c) for c, folds_used, auc in results],
        "inverse_penalty double, folds_used int, mean_auc double, is_best boolean",
    )


def ablate(training: DataFrame) -> DataFrame:
    """Return the holdout AUC with each input removed in turn, and the drop relative to the full model."""
    train, test = split_holdout(training)
    full_design = Design.measure(train)
    designs = {
        excluded: full_design.without(excluded)
        for excluded in (NO_INPUT, ALL_CLASSES, *NUMERIC_FEATURES)
    }
    models = run_concurrently(
        training.sparkSession,
        [partial(_fit, train, design) for design in designs.values()],
    )
    aucs = _compute_aucs(_score_with_models(test, models))
    results = [
        (
            excluded,
            len(design.inputs),
            aucs.get((0, index)),
            aucs[0, 0] - aucs[0, index] if aucs else None,
        )
        for index, (excluded, design) in enumerate(designs.items())
    ]
    return create_small_df(
        training.sparkSession,
        results,
        "left_out string, input_count int, auc double, auc_drop double",
    )


def backtest(training_by_year: Mapping[int, DataFrame], years_ahead: int) -> DataFrame:
    """Fit a model on each year's training set and evaluate it on the set ``years_ahead`` later, if one exists."""
    years = sorted(
        year for year in training_by_year if year + years_ahead in training_by_year
    )
    if not years:
        raise ValueError(f"No two cutoffs lie {years_ahead} years apart")
    train_dfs = [training_by_year[year] for year in years]
    spark = train_dfs[0].sparkSession
    designs = run_concurrently(spark, [partial(Design.measure, df) for df in train_dfs])
    models = run_concurrently(
        spark, [partial(_fit, *pair) for pair in zip(train_dfs, designs, strict=True)]
    )
    scored = union_all(
        _score_with_models(training_by_year[year + years_ahead], [model], year)
        for year, model in zip(years, models, strict=True)
    )
    yearly_metrics = scored.groupBy("part").agg(
        count("*"), expr("count_if(label = 1)"), expr("avg(pow(risk_score - label, 2))")
    )
    metric_rows, aucs = run_concurrently(
        spark, [yearly_metrics.collect, partial(_compute_aucs, scored)]
    )
    metrics_by_year = {year: metrics for year, *metrics in metric_rows}
    results = []
    for year, design in zip(years, designs, strict=True):
        test_size, positives, brier = metrics_by_year.get(year, (0, 0, None))
        auc = aucs.get((year, 0))
        results.append(
            (
                year,
                year + years_ahead,
                design.size,
                test_size,
                positives,
                auc,
                None if auc is None else brier,
            )
        )
    return create_small_df(
        spark,
        results,
        "train_year int, test_year int, train_rows bigint, test_rows bigint, test_positives bigint, "
        "auc double, brier_score double",
    )


def fit_per_class(training: DataFrame) -> DataFrame:
    """Fit a separate model for each class bucket that has both labels, and return the coefficients.

    Each fit is distributed because the data may be skewed, with most drugs in one bucket.
    """

    def fit_bucket_coefficients(group: Row) -> list[tuple]:
        bucket_df = training.where(col("class_bucket") == group.class_bucket)
        model = _fit(bucket_df, Design.pool([group]).without(ALL_CLASSES))
        coefficients = (
            {INTERCEPT: model.intercept} | model.coefficients_by_term() if model else {}
        )
        return [
            (group.class_bucket, term, group.size, coefficient)
            for term, coefficient in coefficients.items()
        ]

    fit_tasks = [
        partial(fit_bucket_coefficients, group)
        for group in collect_bucket_stats(training)
    ]
    results = chain.from_iterable(run_concurrently(training.sparkSession, fit_tasks))
    schema = (
        "class_bucket string, term string, training_rows bigint, coefficient double"
    )
    return create_small_df(training.sparkSession, results, schema)
