"""Feature preprocessing: zero imputation, one-hot class encoding, standardization and label weighting."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrays_zip, expr, posexplode

from shortfall.functions.sql_text import double_sql, text_sql
from shortfall.operators.features import NUMERIC_FEATURES

CLASS_PREFIX = "class_"
ALL_CLASSES = "class"


class SingleLabelError(ValueError):
    """Raised when a model cannot be fitted because the training data does not contain both labels."""


@dataclass(frozen=True)
class ModelInput:
    """A numeric feature or class bucket indicator, with scaling parameters from the training data."""

    term: str
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def bucket(self) -> str | None:
        """The class bucket this input encodes, or None if it is not an indicator."""
        return (
            self.term.removeprefix(CLASS_PREFIX)
            if self.term.startswith(CLASS_PREFIX)
            else None
        )

    @property
    def raw_sql(self) -> str:
        """SQL expression for the unscaled input. Null features and unknown terms evaluate to 0."""
        if self.term in NUMERIC_FEATURES:
            return f"coalesce(double({self.term}), 0D)"
        if self.bucket is None:
            return "0D"
        return f"double(class_bucket <=> {text_sql(self.bucket)})"

    @property
    def scaled_sql(self) -> str:
        return f"(({self.raw_sql} - {double_sql(self.mean)}) / {double_sql(self.deviation or 1)})"

    def scaled(self, value: float) -> float:
        return (value - self.mean) / (self.deviation or 1)


def term_names(inputs: Sequence[ModelInput]) -> Column:
    """Return the input names as an array literal."""
    return expr(
        f"CAST(array({', '.join(text_sql(feature.term) for feature in inputs)}) AS array<string>)"
    )


def collect_bucket_stats(training: DataFrame, *keys: Column) -> list[Row]:
    """Collect row counts, positive counts and feature moments by class bucket and low-cardinality ``keys``.

    The design for any union of these groups can be derived without another scan, so one call covers
    all folds or classes of an experiment.
    """
    agg_exprs = ["count(*) AS size", "count_if(label = 1) AS positives"]
    for name in NUMERIC_FEATURES:
        value = ModelInput(name).raw_sql
        agg_exprs.append(
            f"(avg({value}) AS mean, var_pop({value}) AS variance, min({value}) AS low, max({value}) AS high) AS {name}"
        )
    for a, b in combinations(NUMERIC_FEATURES, 2):
        agg_exprs.append(
            f"sum({ModelInput(a).raw_sql} * {ModelInput(b).raw_sql}) AS {a}_by_{b}"
        )
    return sorted(
        training.groupBy("class_bucket", *keys).agg(*map(expr, agg_exprs)).collect()
    )


def _has_variance(name: str, groups: Sequence[Row]) -> bool:
    """Check whether a feature varies using min and max, as floating-point error can give a constant a tiny variance."""
    return (
        len(
            {value for group in groups for value in (group[name].low, group[name].high)}
        )
        > 1
    )


def _pooled_input(name: str, groups: Sequence[Row], n_rows: int) -> ModelInput:
    if not _has_variance(name, groups):
        return ModelInput(name, mean=groups[0][name].low if groups else 0.0)
    mean = sum(group.size * group[name].mean for group in groups) / n_rows
    variance = (
        sum(
            group.size * (group[name].variance + (group[name].mean - mean) ** 2)
            for group in groups
        )
        / n_rows
    )
    return ModelInput(name, mean, math.sqrt(variance))


def _pooled_correlations(
    inputs: Sequence[ModelInput], groups: Sequence[Row], n_rows: int
) -> dict:
    varying_inputs = [
        feature for feature in inputs if _has_variance(feature.term, groups)
    ]
    correlations = {(feature.term, feature.term): 1.0 for feature in varying_inputs}
    for a, b in combinations(varying_inputs, 2):
        covariance = (
            sum(group[f"{a.term}_by_{b.term}"] for group in groups) / n_rows
            - a.mean * b.mean
        )
        correlations[a.term, b.term] = correlations[b.term, a.term] = covariance / (
            a.deviation * b.deviation
        )
    return correlations


@dataclass(frozen=True)
class Design:
    """A training set's model inputs, label counts and correlations between non-constant numeric inputs."""

    inputs: tuple[ModelInput, ...]
    negatives: int
    positives: int
    correlations: Mapping[tuple[str, str], float]

    @classmethod
    def measure(cls, training: DataFrame) -> Self:
        """Compute the class buckets, scaling parameters and label counts in one pass."""
        return cls.pool(collect_bucket_stats(training))

    @classmethod
    def pool(cls, groups: Sequence[Row]) -> Self:
        """Build a design by pooling group statistics from ``collect_bucket_stats``."""
        bucket_sizes = Counter()
        for group in groups:
            bucket_sizes[group.class_bucket] += group.size
        n_rows = bucket_sizes.total()
        positives = sum(group.positives for group in groups)
        inputs = [_pooled_input(name, groups, n_rows) for name in NUMERIC_FEATURES]
        correlations = _pooled_correlations(inputs, groups, n_rows)
        for bucket, bucket_size in sorted(bucket_sizes.items()):
            fraction = bucket_size / n_rows
            inputs.append(
                ModelInput(
                    CLASS_PREFIX + bucket,
                    fraction,
                    math.sqrt(fraction * (1 - fraction)) or 1.0,
                )
            )
        return cls(tuple(inputs), n_rows - positives, positives, correlations)

    @property
    def size(self) -> int:
        return self.negatives + self.positives

    @property
    def has_both_labels(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    def require_both_labels(self) -> None:
        if not self.has_both_labels:
            raise SingleLabelError(
                f"Training needs drugs of both labels, but {self.positives} were reported again "
                f"and {self.negatives} were not. Check the cutoff."
            )

    def without(self, excluded: str) -> Self:
        """Return a copy without the given input, or without all class indicators for ``ALL_CLASSES``."""
        remaining = (
            feature
            for feature in self.inputs
            if excluded != (feature.term if feature.bucket is None else ALL_CLASSES)
        )
        return replace(self, inputs=tuple(remaining))

    def raw_values(self) -> Column:
        """Return the unscaled inputs as an array column."""
        return expr(f"array({', '.join(feature.raw_sql for feature in self.inputs)})")

    def scaled_values(self) -> Column:
        """Return the standardized inputs as an array column."""
        return expr(
            f"array({', '.join(feature.scaled_sql for feature in self.inputs)})"
        )

    def weight(self) -> Column:
        """Return balanced sample weights, which give both labels equal total weight and sum to the row count."""
        return expr(
            f"try_divide({self.size}D, 2D * if(label = 1, {self.positives}L, {self.negatives}L))"
        )


def input_matrix(training: DataFrame, design: Design) -> DataFrame:
    """Return the design matrix in long format, with one row per drug and input."""
    cells = arrays_zip(
        term_names(design.inputs).alias("term"),
        design.raw_values().alias("raw_value"),
        design.scaled_values().alias("scaled_value"),
    )
    exploded = training.select(
        "din", "label", design.weight().alias("weight"), posexplode(cells)
    )
    return exploded.selectExpr(
        "din",
        "col.term",
        "pos + 1 AS position",
        "col.raw_value",
        "col.scaled_value",
        "label",
        "weight",
    )
