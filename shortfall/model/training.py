"""Distributed model training with MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortfall.model.axes import principal_axes, with_rotated_values
from shortfall.model.inputs import Design
from shortfall.model.risk_model import RiskModel
from shortfall.operators.features import NUMERIC_FEATURES, FeatureSet
from shortfall.runtime import materialize

MAX_ITERATIONS = 1_000

# One heavily reported drug dominates the variance of the count features, so the loss is very flat along
# them and MLlib's default tolerance stops well short of the optimum. At this tolerance the optimizer may
# stop at the limit of floating point precision, which MLlib logs as a failed line search.
TOLERANCE = 1e-12

FOREST_SETTINGS = {"numTrees": 48, "maxDepth": 6, "minInstancesPerNode": 10, "seed": 7}


def train_model(training_set: FeatureSet) -> RiskModel:
    """Fit the risk model on the full training set."""
    design = Design.measure(training_set.rows)
    return fit_logistic(
        weighted_examples(training_set.rows, design),
        design,
        classes=training_set.classes,
    )


def weighted_examples(train_df: DataFrame, design: Design) -> DataFrame:
    """Build ``features``, ``label`` and ``weight``, collapsing identical examples into one weighted row.

    The features are counts and days, so most examples in a large table are duplicates. Aggregating them
    up front leaves the loss unchanged and reduces both the cost per iteration and the cached data.
    """
    grouped_df = train_df.groupBy(*NUMERIC_FEATURES, "class_bucket", "label").count()
    examples_df = with_rotated_values(grouped_df, design, "features").withColumns(
        {
            "features": array_to_vector(col("features")),
            "weight": design.weight() * col("count"),
        }
    )
    # Materialize because MLlib evaluates its input several times.
    return materialize(examples_df.select("features", "label", "weight"))


def fit_logistic(
    examples_df: DataFrame,
    design: Design,
    inverse_penalty: float = 1.0,
    classes: Sequence[str] = (),
) -> RiskModel:
    """Fit an L2-regularized logistic regression on the output of ``weighted_examples`` for ``design``.

    The objective is the weighted sum of log losses plus ``||coefficients||^2 / (2 * inverse_penalty)``.
    MLlib averages the losses, so the penalty passed to it is divided by the total weight.
    """
    design.require_both_labels()
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (inverse_penalty * design.size),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(examples_df)
    coefficients = principal_axes(design) @ lr_model.coefficients.toArray()
    return RiskModel(
        design.inputs, tuple(coefficients.tolist()), lr_model.intercept, tuple(classes)
    )


def forest_scores(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a random forest with the logistic model's inputs and weights, and add ``risk_score`` to ``test_df``.

    Regression on a 0/1 label makes each leaf predict the weighted positive rate. All trees are
    trained together, so fitting takes about one pass over the data per level of depth.
    """
    design = Design.measure(train_df)
    design.require_both_labels()
    estimator = RandomForestRegressor(
        weightCol="weight", predictionCol="risk_score", **FOREST_SETTINGS
    )
    features = array_to_vector(design.scaled_values())
    rf_model = estimator.fit(
        train_df.withColumns({"features": features, "weight": design.weight()})
    )
    return rf_model.transform(test_df.withColumn("features", features)).drop("features")
