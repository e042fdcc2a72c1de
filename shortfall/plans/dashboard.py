"""Dashboard queries and the export of the dashboard's score file."""

from pyspark.sql import DataFrame, SparkSession

from shortfall.operators.ranking import get_top_n, get_top_n_per_group
from shortfall.operators.scores import (
    ANY_CLASS,
    DISPLAY_TITLES,
    TOP_COUNT,
    risk_sort_order,
    get_class_options,
    filter_scores,
    compute_summary_metrics,
    join_filter_settings,
    rank_by_risk,
    summarize_filter_settings,
    with_risk_percent,
)
from shortfall.plans.inputs import Inputs
from shortfall.sources.csv_files import scan_csv
from shortfall.sources.output import JobOutput
from shortfall.sources.schemas import PUBLISHED_SCORES


def explore_scores(
    spark: SparkSession,
    data_dir: str,
    search: str = "",
    therapeutic_class: str = ANY_CLASS,
    min_risk: float = 0,
    display_titles: bool = False,
) -> DataFrame:
    """List the drugs that match a name search, class and minimum risk, highest risk first.

    With ``display_titles``, returns only the six displayed columns, renamed to their display titles.
    """
    filtered = filter_scores(
        Inputs(spark, data_dir).published_scores, search, therapeutic_class, min_risk
    )
    ranked = rank_by_risk(filtered, "position").selectExpr(
        "position",
        "din",
        "brand_name AS drug",
        "atc_description AS therapeutic_class",
        "prior_shortage_count AS past_shortages",
        "manufacturer_count AS manufacturers",
        "days_since_last_shortage",
        "risk_percent",
    )
    return (
        ranked.select(*DISPLAY_TITLES).toDF(*DISPLAY_TITLES.values())
        if display_titles
        else ranked
    )


def explore_example_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ``explore_scores`` example: names with ``éth`` or ``forte`` (case-insensitive), risk >= 30%."""
    return explore_scores(spark, data_dir, search="éth|forte", min_risk=30)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    search: str = "",
    therapeutic_class: str = ANY_CLASS,
    min_risk: float = 0,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return the summary metrics (at position 0) and the ``count`` highest-risk drugs for the given filters."""
    filtered = filter_scores(
        Inputs(spark, data_dir).published_scores, search, therapeutic_class, min_risk
    )
    top_n = get_top_n(filtered, risk_sort_order(), count, "position").select(
        "position", "din", "brand_name", "risk_percent"
    )
    return (
        compute_summary_metrics(filtered)
        .selectExpr("0 AS position", "*")
        .unionByName(top_n, allowMissingColumns=True)
    )


def example_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ``dashboard_overview`` example: a name search within one class, risk >= 20%."""
    return dashboard_overview(
        spark, data_dir, "éth|ine|ol|forte", "LEBMIVIN RECEPTOR BLOCKERS", min_risk=20
    )


def dashboard_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug count, mean risk and high-risk count for each saved filter setting."""
    inputs = Inputs(spark, data_dir)
    return summarize_filter_settings(inputs.published_scores, inputs.dashboard_filters)


def dashboard_top_risk(
    spark: SparkSession, data_dir: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the ``count`` highest-risk drugs for each saved filter setting."""
    inputs = Inputs(spark, data_dir)
    filtered = join_filter_settings(inputs.published_scores, inputs.dashboard_filters)
    top_n = get_top_n_per_group(
        filtered, ["filter_id"], risk_sort_order(), count, "position"
    )
    return top_n.select("filter_id", "position", "din", "brand_name", "risk_percent")


def dashboard_class_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the therapeutic class filter."""
    return get_class_options(Inputs(spark, data_dir).published_scores)


def top_risk_per_class(
    spark: SparkSession, data_dir: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the ``count`` highest-risk drugs in each therapeutic class."""
    classified = with_risk_percent(Inputs(spark, data_dir).published_scores).where(
        "atc_description IS NOT NULL"
    )
    top_n = get_top_n_per_group(
        classified, ["atc_description"], risk_sort_order(), count, "position"
    )
    return top_n.select(
        "atc_description", "position", "din", "brand_name", "risk_percent"
    )


def export_ranked_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scores to ``ranked_scores.csv``, highest risk first, and return the rows read back from it."""
    ranked = Inputs(spark, data_dir).published_scores.orderBy(risk_sort_order())
    path = JobOutput(spark, output_dir).save_csv("ranked_scores", ranked)
    return scan_csv(spark, path, PUBLISHED_SCORES, position="position")
