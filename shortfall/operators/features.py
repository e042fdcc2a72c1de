"""Per-drug history features, computed as of a cutoff for training and over all reports for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, timestamp_micros, when

from shortfall.functions.times import days_between
from shortfall.operators.ranking import get_top_n_per_group
from shortfall.operators.reports import (
    DEFAULT_CUTOFF,
    IS_DISCONTINUATION,
    IS_SHORTAGE,
    parse_reports,
)
from shortfall.runtime import run_concurrently, materialize

# The model's numeric inputs, in order.
NUMERIC_FEATURES = (
    "prior_shortage_count",
    "prior_discontinuation_count",
    "prior_tier3_count",
    "manufacturer_count",
    "days_since_last_shortage",
    "resolved_rate",
)

FEATURE_COLUMNS = (
    "din",
    "prior_shortage_count",
    "prior_discontinuation_count",
    "prior_tier3_count",
    "manufacturer_count",
    "most_recent_date",
    "resolved_rate",
    "class_bucket",
    "brand_name",
    "atc_description",
    "days_since_last_shortage",
)

# The parsed report columns needed to build a drug's history, in addition to the ordering columns.
HISTORY_INPUTS = (
    "din",
    "report_type",
    "start_time",
    "resolved",
    "tier_3",
    "en_drug_brand_name",
    "atc_description",
)

OTHER_CLASS = "OTHER"
TOP_CLASS_COUNT = 10


@dataclass(frozen=True)
class Period:
    """A time split on report start: features before ``cutoff``, labels from ``cutoff`` until ``label_end``.

    ``label_reports`` is the SQL predicate that selects which reports in the label window count.
    """

    cutoff: datetime = DEFAULT_CUTOFF
    label_end: datetime | None = None
    label_reports: str = "true"

    @property
    def is_past(self) -> str:
        return _starts_before_sql(self.cutoff)

    @property
    def is_outcome(self) -> str:
        before_label_end = (
            _starts_before_sql(self.label_end) if self.label_end else "true"
        )
        return f"NOT {self.is_past} AND {before_label_end} AND {self.label_reports}"


@dataclass(frozen=True)
class FeatureSet:
    """One feature row per drug, plus the therapeutic classes that have their own bucket."""

    rows: DataFrame
    classes: tuple[str, ...]


def _starts_before_sql(timestamp: datetime) -> str:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return f"(start_time < TIMESTAMP '{timestamp.isoformat()}')"


def top_classes(
    reports: DataFrame, periods: Sequence[Period], top_n: int = TOP_CLASS_COUNT
) -> DataFrame:
    """Return the most reported classes before each cutoff. The ``period`` column is an index into ``periods``."""
    parsed_df = parse_reports(
        reports.where("atc_description IS NOT NULL"), "atc_description", "start_time"
    )
    return _rank_classes(
        parsed_df.groupBy("atc_description").agg(expr(_past_counts_sql(periods))), top_n
    )


def top_class_names(
    reports: DataFrame, periods: Sequence[Period], top_n: int = TOP_CLASS_COUNT
) -> list[tuple[str, ...]]:
    """Return the classes that get their own bucket in each period, in code point order."""
    return _collect_class_names(top_classes(reports, periods, top_n), len(periods))


def _past_counts_sql(periods: Sequence[Period]) -> str:
    counts_sql = ", ".join(f"count_if({period.is_past})" for period in periods)
    return f"CAST(array({counts_sql}) AS array<bigint>) AS past_counts"


def _rank_classes(per_class_df: DataFrame, top_n: int) -> DataFrame:
    per_period_df = per_class_df.selectExpr(
        "atc_description", "posexplode(past_counts) AS (period, report_count)"
    )
    reported_df = per_period_df.where(
        "atc_description IS NOT NULL AND report_count > 0"
    )
    return get_top_n_per_group(
        reported_df,
        ["period"],
        [desc("report_count"), "atc_description"],
        top_n,
        "class_rank",
    )


def _collect_class_names(ranked_df: DataFrame, periods: int) -> list[tuple[str, ...]]:
    rows = ranked_df.collect() if periods else []
    return [
        tuple(sorted(row.atc_description for row in rows if row.period == index))
        for index in range(periods)
    ]


def bucket_class(class_column: str, classes: Sequence[str]) -> Column:
    """Keep values in ``classes`` and map all others, including null, to ``OTHER_CLASS``."""
    column = col(class_column)
    return when(column.isin(*classes), column).otherwise(OTHER_CLASS)


def _history_aggregates(
    predicate: str, order: Sequence[str], with_names: bool = True
) -> str:
    """Build a SQL struct of history aggregates over a drug's reports that match ``predicate``."""
    sort_key = f"struct({', '.join(order)})" if len(order) > 1 else order[0]

    def first_non_null_sql(column: str) -> str:
        if not with_names:
            return "string(NULL)"
        return f"min_by({column}, if({predicate} AND {column} IS NOT NULL, {sort_key}, NULL))"

    return f"""struct(
        count_if({predicate}) AS report_count,
        count_if({predicate} AND {IS_SHORTAGE}) AS prior_shortage_count,
        count_if({predicate} AND {IS_DISCONTINUATION}) AS prior_discontinuation_count,
        count_if({predicate} AND tier_3) AS prior_tier3_count,
        coalesce(avg(if({predicate}, double(resolved), NULL)), 0D) AS resolved_rate,
        max(if({predicate}, start_time, NULL)) AS most_recent_date,
        min_by(atc_description, if({predicate}, {sort_key}, NULL)) AS first_report_class,
        {first_non_null_sql("en_drug_brand_name")} AS brand_name,
        {first_non_null_sql("atc_description")} AS atc_description)"""


def drug_history(typed: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Aggregate parsed reports by DIN. The null-DIN group is kept because its dates count toward the as-of date."""
    return (
        typed.groupBy("din")
        .agg(expr(f"{_history_aggregates('true', order)} AS history"))
        .select("din", "history.*")
    )


def with_manufacturers(history_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add ``manufacturer_count``. Joining after aggregating the reports avoids key skew."""
    return history_df.join(
        dimension_df.selectExpr(
            "din", "double(manufacturer_count) AS manufacturer_count"
        ),
        "din",
        "left",
    )


def fill_with_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact median, leaving all-null columns unchanged.

    Spark keeps one counter per distinct value, so use this only for columns whose cardinality
    stays low as the data grows, such as day and company counts.
    """
    medians = df.agg(*map(F.median, columns)).first()
    fill_values = {
        name: median
        for name, median in zip(columns, medians, strict=True)
        if median is not None
    }
    return df.fillna(fill_values) if fill_values else df


def _latest_start(history_df: DataFrame) -> Column:
    (micros,) = history_df.agg(expr("max(unix_micros(most_recent_date))")).first()
    return timestamp_micros(lit(micros))


def history_features(
    history_df: DataFrame, classes: Sequence[str], as_of: datetime | None = None
) -> DataFrame:
    """Build features from materialized histories with manufacturer counts, keeping ``label`` if present.

    Recency is measured relative to ``as_of``, which defaults to the latest start time in the data
    so that results do not depend on the run date.
    """
    reference_time = lit(as_of) if as_of else _latest_start(history_df)
    features_df = history_df.where("din IS NOT NULL").withColumns(
        {
            "class_bucket": bucket_class("first_report_class", classes),
            "days_since_last_shortage": days_between(
                "most_recent_date", reference_time
            ).cast("double"),
        }
    )
    imputed_df = fill_with_median(
        features_df, ["manufacturer_count", "days_since_last_shortage"]
    )
    return imputed_df.selectExpr(
        *FEATURE_COLUMNS, *(["label"] if "label" in history_df.columns else [])
    )


class DrugHistories:
    """Per-drug histories at any number of cutoffs, computed in a single scan and shuffle of the reports.

    ``with_current`` also computes the history over all reports, which ``current`` requires. Name columns
    in the training sets are null unless ``with_names`` is set, since no model uses them and they dominate
    the data size. ``order`` lists the sort columns that determine a drug's first report.
    """

    def __init__(
        self,
        reports: DataFrame,
        dimension_df: DataFrame,
        periods: Sequence[Period] = (Period(),),
        with_current: bool = False,
        with_names: bool = False,
        order: Sequence[str] = ("id",),
        class_count: int = TOP_CLASS_COUNT,
    ):
        self._spark = reports.sparkSession
        self._periods = periods
        aggregates = (
            [f"{_history_aggregates('true', order)} AS whole"] if with_current else []
        )
        for index, period in enumerate(periods):
            aggregates.append(
                f"{_history_aggregates(period.is_past, order, with_names)} AS past_{index}"
            )
            aggregates.append(
                f"int(count_if({period.is_outcome}) > 0) AS label_{index}"
            )

        # Grouping sets produce one row per drug, plus one row per class for finding the most reported classes.
        parsed_df = parse_reports(reports, *order, *HISTORY_INPUTS).selectExpr(
            "*", "atc_description AS counted_class"
        )
        grouped = parsed_df.groupingSets(
            [["din"], ["counted_class"]] if periods else [["din"]],
            "din",
            "counted_class",
        )
        aggregated_df = grouped.agg(
            *map(
                expr,
                [
                    "grouping(din) = 0 AS is_drug",
                    _past_counts_sql(periods),
                    *aggregates,
                ],
            )
        )
        materialized_df = materialize(with_manufacturers(aggregated_df, dimension_df))
        per_class_df = materialized_df.selectExpr(
            "counted_class AS atc_description", "past_counts"
        )
        self._histories = materialized_df.where("is_drug")
        self._classes = _collect_class_names(
            _rank_classes(per_class_df, class_count), len(periods)
        )

    def classes(self, period_index: int = 0) -> tuple[str, ...]:
        """Return the classes that have their own bucket in a period, in code point order."""
        return self._classes[period_index]

    def training(self, period_index: int = 0) -> FeatureSet:
        """Build a period's training set. ``label`` is 1 if the drug has a qualifying report in the label window."""
        history_df = self._histories.selectExpr(
            "din",
            "manufacturer_count",
            f"past_{period_index}.*",
            f"label_{period_index} AS label",
        )
        features_df = history_features(
            history_df.where("report_count > 0"),
            self.classes(period_index),
            self._periods[period_index].cutoff,
        )
        return FeatureSet(features_df, self.classes(period_index))

    def all_training(self) -> list[FeatureSet]:
        """Build the training sets for all periods concurrently."""
        return run_concurrently(
            self._spark,
            [partial(self.training, index) for index in range(len(self._periods))],
        )

    def current(self, classes: Sequence[str]) -> DataFrame:
        """Build features over all reports, including undated ones."""
        return history_features(
            self._histories.selectExpr("din", "manufacturer_count", "whole.*"), classes
        )
