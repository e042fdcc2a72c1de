"""Jobs that parse and validate reports and join them to the catalogue."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from shortfall.operators.catalog import build_dimension, build_combined_reports
from shortfall.operators.features import Period
from shortfall.operators.grouping import row_counts, with_share
from shortfall.operators.quality import (
    REPORT_RULES,
    check_reports,
    count_match_outcomes,
)
from shortfall.operators.reports import DEFAULT_CUTOFF, deduplicate_reports
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently, materialize
from shortfall.sources.output import JobOutput

log = logging.getLogger(__name__)


def clean_reports(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return deduplicated reports with normalized DINs, flattened labels, UTC times and a pre/post-cutoff flag."""
    columns = ("din", "report_type", "shortage_reason_label")
    parsed = deduplicate_reports(
        Inputs(spark, data_dir).reports,
        *columns,
        "actual_start_time",
        "anticipated_start_time",
        "end_time",
    )
    return parsed.withColumn(
        "start_time", coalesce("actual_start_time", "anticipated_start_time")
    ).selectExpr(
        "id",
        *columns,
        "start_time",
        "CASE start_time WHEN actual_start_time THEN 'actual' WHEN anticipated_start_time THEN 'anticipated' END "
        "AS start_source",
        "end_time",
        f"CASE {Period(cutoff).is_past} WHEN true THEN 'pre' WHEN false THEN 'post' END AS cutoff_side",
    )


def validate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find reports whose key, type or dates the model cannot use, returning one row per report and failed rule.

    Writes invalid reports to ``quarantined_reports.parquet`` and the rest to ``valid_reports.parquet``,
    and logs the failure count for each rule.
    """
    checked = materialize(check_reports(Inputs(spark, data_dir).reports))
    failures = checked.selectExpr("id", "explode(rules) AS rule")
    output = JobOutput(spark, output_dir)
    failure_counts, *_ = run_concurrently(
        spark,
        [
            failures.groupBy("rule").count().collect,
            partial(
                output.save_table,
                "quarantined_reports",
                checked.where("size(rules) > 0"),
            ),
            partial(
                output.save_table,
                "valid_reports",
                checked.where("size(rules) = 0").drop("copies", "rules"),
            ),
        ],
    )
    for rule, count in (dict.fromkeys(REPORT_RULES, 0) | dict(failure_counts)).items():
        log.info("%d reports break the rule %s", count, rule)
    return failures


def combined_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_null_din: bool = False,
) -> DataFrame:
    """Enrich each report with its product's class, primary ingredient and manufacturer count.

    Writes the result to ``combined.csv``. With ``match_null_din``, reports with a null DIN match the
    first product with a null DIN, as they would in a pandas merge.
    """
    inputs = Inputs(spark, data_dir)
    dimension = materialize(
        build_dimension(
            inputs.products, inputs.ingredients, keep_null_din=match_null_din
        )
    )
    combined = build_combined_reports(inputs.reports, dimension, match_null_din)
    JobOutput(spark, output_dir).save_csv("combined", combined)
    return combined


def din_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that match a product, and those that match only after DIN normalization."""
    inputs = Inputs(spark, data_dir)
    return with_share(
        count_match_outcomes(inputs.reports, inputs.products),
        "report_count",
        "report_share",
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the three raw tables and the scores, as a sanity check after a download."""
    inputs = Inputs(spark, data_dir)
    return row_counts(
        {
            "reports": inputs.reports,
            "products": inputs.products,
            "ingredients": inputs.ingredients,
            "published_scores": inputs.published_scores,
        }
    )
