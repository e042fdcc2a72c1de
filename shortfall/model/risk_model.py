"""A fitted logistic regression model that scores rows with native Spark SQL expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import fsum
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from shortfall.functions.sql_text import double_sql, text_sql
from shortfall.model.inputs import ModelInput, term_names
from shortfall.operators.features import NUMERIC_FEATURES
from shortfall.runtime import create_small_df
from shortfall.sources.schemas import SAVED_MODEL, to_schema_ddl

INTERCEPT = "intercept"

_CONTRIBUTION_ENTRY_TYPE = "struct<weakness: double, term_index: int, input_value: double, contribution: double>"


@dataclass(frozen=True)
class RiskModel:
    """Standardized coefficients, plus the scaling parameters, input order and classes needed for scoring.

    Inputs are resolved by name, so features do not need to be aligned with the training columns.
    A bucket unseen in training sets every one-hot indicator to 0. At most one indicator is active per row,
    so the rest are constants and expression depth does not grow with the number of class terms.
    """

    inputs: tuple[ModelInput, ...]
    coefficients: tuple[float, ...]
    intercept: float
    classes: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> Self:
        """Load a saved model, inferring the classes from its terms if it has no class list."""
        rows = terms_df.orderBy("position", "term").collect()
        input_rows = [row for row in rows if row.term != INTERCEPT]
        inputs = tuple(
            ModelInput(row.term, row.mean, row.deviation) for row in input_rows
        )
        inferred_classes = [
            feature.bucket for feature in inputs if feature.bucket is not None
        ]
        return cls(
            inputs,
            tuple(row.coefficient for row in input_rows),
            next((row.coefficient for row in rows if row.term == INTERCEPT), 0.0),
            tuple(
                next(
                    (row.classes for row in rows if row.classes is not None),
                    inferred_classes,
                )
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term. The intercept comes first and holds the class list."""
        rows = [(INTERCEPT, 0, 0.0, 1.0, self.intercept, list(self.classes))]
        for position, (feature, coefficient) in enumerate(
            self._weighted_inputs(), start=1
        ):
            rows.append(
                (
                    feature.term,
                    position,
                    feature.mean,
                    feature.deviation,
                    coefficient,
                    None,
                )
            )
        return create_small_df(
            spark, rows, to_schema_ddl(SAVED_MODEL.columns)
        ).coalesce(1)

    def coefficients_by_term(self) -> dict[str, float]:
        """Return the coefficients keyed by term, excluding the intercept."""
        return {
            feature.term: coefficient
            for feature, coefficient in self._weighted_inputs()
        }

    def log_odds(self) -> Column:
        """Return an expression over the feature columns for the log odds that a drug is reported again."""
        return expr(self._log_odds_sql())

    def risk_score(self) -> Column:
        """Return the sigmoid of the log odds. It ranks drugs but is uncalibrated, as training balances the labels."""
        return expr(f"1D / (1D + exp(-({self._log_odds_sql()})))")

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``risk_score`` columns to the features."""
        return features_df.withColumns(
            {"log_odds": self.log_odds(), "risk_score": self.risk_score()}
        )

    def explain(self, features_df: DataFrame, top_n: int) -> DataFrame:
        """Return each drug's ``top_n`` inputs by absolute log-odds contribution, sorting within each row."""
        sorted_inputs = sorted(self._weighted_inputs(), key=lambda pair: pair[0].term)
        numeric_entries, active_entries, inactive_contributions = [], {}, []
        for index, (feature, coefficient) in enumerate(sorted_inputs):
            if feature.term in NUMERIC_FEATURES:
                numeric_entries.append(
                    _contribution_entry_sql(
                        index, feature.raw_sql, _contribution_sql(feature, coefficient)
                    )
                )
                continue
            inactive_contributions.append((index, coefficient * feature.scaled(0)))
            if feature.bucket is not None:
                active_entries[feature.bucket] = _contribution_entry_sql(
                    index, "1D", double_sql(coefficient * feature.scaled(1))
                )
        # Keep one extra candidate because the inactive entry for the row's own class is filtered out.
        inactive_contributions = sorted(
            inactive_contributions, key=lambda pair: -abs(pair[1])
        )[: top_n + 1]
        entries_sql = ", ".join(
            [
                "own",
                *numeric_entries,
                *(
                    _contribution_entry_sql(index, "0D", double_sql(value))
                    for index, value in inactive_contributions
                ),
            ]
        )
        filter_sql = "entry IS NOT NULL AND (entry = own OR NOT entry.term_index <=> own.term_index)"
        top_entries_sql = f"slice(sort_array(filter(array({entries_sql}), entry -> {filter_sql})), 1, {top_n})"
        return (
            features_df.withColumn(
                "own", expr(_class_lookup_sql(active_entries, _CONTRIBUTION_ENTRY_TYPE))
            )
            .selectExpr("din", f"posexplode({top_entries_sql})")
            .withColumn(
                "term",
                get(
                    term_names([feature for feature, _ in sorted_inputs]),
                    col("col.term_index"),
                ),
            )
            .selectExpr(
                "din",
                "pos + 1 AS position",
                "term",
                "col.input_value",
                "col.contribution",
            )
        )

    def _weighted_inputs(self) -> list[tuple[ModelInput, float]]:
        return list(zip(self.inputs, self.coefficients, strict=True))

    def _log_odds_sql(self) -> str:
        numeric_terms = [
            _contribution_sql(*pair)
            for pair in self._weighted_inputs()
            if pair[0].term in NUMERIC_FEATURES
        ]
        non_numeric_inputs = [
            pair
            for pair in self._weighted_inputs()
            if pair[0].term not in NUMERIC_FEATURES
        ]
        baseline = fsum(
            [
                self.intercept,
                *(
                    coefficient * feature.scaled(0)
                    for feature, coefficient in non_numeric_inputs
                ),
            ]
        )
        class_offsets = {
            feature.bucket: double_sql(
                coefficient * (feature.scaled(1) - feature.scaled(0))
            )
            for feature, coefficient in non_numeric_inputs
            if feature.bucket is not None
        }
        return " + ".join(
            [
                *numeric_terms,
                f"coalesce({_class_lookup_sql(class_offsets, 'double')}, 0D)",
                double_sql(baseline),
            ]
        )


def _contribution_sql(feature: ModelInput, coefficient: float) -> str:
    return f"{double_sql(coefficient)} * {feature.scaled_sql}"


def _contribution_entry_sql(index: int, value: str, contribution: str) -> str:
    return f"CAST((-abs({contribution}), {index}, {value}, {contribution}) AS {_CONTRIBUTION_ENTRY_TYPE})"


def _class_lookup_sql(values_by_bucket: Mapping[str, str], data_type: str) -> str:
    """Build SQL that maps a row's class bucket to a constant, or to null if the bucket is unmapped."""
    pairs = ", ".join(
        f"{text_sql(bucket)}, {value}" for bucket, value in values_by_bucket.items()
    )
    return f"CAST(map({pairs}) AS map<string, {data_type}>)[class_bucket]"
