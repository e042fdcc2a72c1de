"""Descriptive statistics on which drugs have shortages and when."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, month, try_divide, year

from shortfall.functions.times import MICROS_PER_DAY, days_between, utc_date
from shortfall.operators.catalog import enrich_reports
from shortfall.operators.features import Period
from shortfall.operators.grouping import with_share
from shortfall.operators.ranking import get_top_n
from shortfall.operators.reports import (
    IS_DISCONTINUATION,
    IS_SHORTAGE,
    deduplicate_reports,
    get_shortage_reports,
    parse_reports,
)
from shortfall.operators.statistics import compute_exact_quantiles
from shortfall.runtime import materialize

MANUFACTURER_BAND = """CASE WHEN manufacturer_count >= 5 THEN '5+'
                            WHEN manufacturer_count >= 2 THEN '2-4'
                            WHEN manufacturer_count >= 1 THEN '1'
                            ELSE 'unknown' END"""

# Candidate risk factors, each mapped to the SQL expression that assigns a training row to a level.
FACTOR_LEVELS = {
    "shortages": "if(prior_shortage_count < 5, string(prior_shortage_count), '5+')",
    "years_since": "if(days_since_last_shortage < 5 * 365, string(floor(days_since_last_shortage / 365)), '5+')",
    "tier3": "if(prior_tier3_count > 0, 'yes', 'no')",
    "manufacturers": MANUFACTURER_BAND,
    "class": "class_bucket",
}


def _shortages_per_drug(reports_df: DataFrame, *group_keys: str) -> DataFrame:
    return (
        get_shortage_reports(reports_df, "din", *group_keys)
        .groupBy("din", *group_keys)
        .agg(expr("count(*) AS shortages"))
    )


def _shortage_shares(per_drug_df: DataFrame, group_key: str) -> DataFrame:
    counts_df = per_drug_df.groupBy(group_key).agg(
        expr("sum(shortages) AS shortage_count"), expr("count(din) AS drug_count")
    )
    return with_share(counts_df, "shortage_count", "shortage_share")


def recurrence(reports_df: DataFrame) -> DataFrame:
    """Return one row with the counts of drugs with any shortage and with repeat shortages, and the recurrence rate."""
    return (
        _shortages_per_drug(reports_df)
        .where("din IS NOT NULL")
        .agg(
            expr("count(*) AS drugs_with_shortage"),
            expr("count_if(shortages > 1) AS drugs_with_repeat"),
        )
        .withColumn(
            "recurrence_rate", try_divide("drugs_with_repeat", "drugs_with_shortage")
        )
    )


def top_shortage_drugs(
    reports_df: DataFrame, cutoff: datetime, top_n: int
) -> DataFrame:
    """Return the top drugs by shortage rows before ``cutoff``, with recency and whether they were reported again."""
    period = Period(cutoff)
    per_drug_df = (
        parse_reports(reports_df, "din", "report_type", "start_time")
        .groupBy("din")
        .agg(
            expr(
                f"count_if({period.is_past} AND {IS_SHORTAGE}) AS prior_shortage_count"
            ),
            expr(f"max(start_time) FILTER (WHERE {period.is_past}) AS latest"),
            expr(f"count_if({period.is_outcome}) > 0 AS reported_again"),
        )
        .where("din IS NOT NULL AND latest IS NOT NULL")
    )
    recency = days_between("latest", lit(cutoff)).alias("days_since_last_shortage")
    top_drugs_df = get_top_n(
        per_drug_df, [desc("prior_shortage_count"), "din"], top_n, "position"
    )
    return top_drugs_df.select(
        "position", "din", "prior_shortage_count", recency, "reported_again"
    )


def share_by_manufacturer_band(
    reports_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Summarize shortages and drugs by the manufacturer count band of the drug's primary ingredient."""
    per_drug_df = enrich_reports(_shortages_per_drug(reports_df), dimension_df)
    return _shortage_shares(
        per_drug_df.withColumn("band", expr(MANUFACTURER_BAND)), "band"
    )


def share_by_class(reports_df: DataFrame) -> DataFrame:
    """Summarize shortages and drugs by the therapeutic class on each report."""
    per_drug_df = _shortages_per_drug(
        reports_df.where("atc_description IS NOT NULL"), "atc_description"
    )
    return _shortage_shares(per_drug_df, "atc_description")


def class_representation(reports_df: DataFrame) -> DataFrame:
    """Divide each class's shortage share by its share of reported drugs, using each drug's first non-null class."""
    per_class_df = (
        deduplicate_reports(reports_df, "din", "report_type", "atc_description")
        .groupBy("din")
        .agg(
            expr(
                "min_by(atc_description, id) FILTER (WHERE atc_description IS NOT NULL) AS atc_description"
            ),
            expr(f"count_if({IS_SHORTAGE}) AS shortages"),
        )
        .where("din IS NOT NULL AND atc_description IS NOT NULL")
        .groupBy("atc_description")
        .agg(expr("count(*) AS drug_count"), expr("sum(shortages) AS shortage_count"))
    )
    shares_df = with_share(
        with_share(per_class_df, "drug_count", "drug_share"),
        "shortage_count",
        "shortage_share",
    )
    return shares_df.withColumn(
        "representation_ratio", expr("shortage_share / drug_share")
    )


def advance_notice(reports_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Count shortages filed in advance and compute the exact median days of notice, by start year and severity."""
    group_keys = ["start_year", "severe"]
    dated_shortages_df = get_shortage_reports(reports_df, "start_time", "tier_3").where(
        "start_time IS NOT NULL"
    )
    notices_df = materialize(
        dated_shortages_df.join(filings_df, "id", "left").select(
            year(utc_date("start_time")).alias("start_year"),
            expr("tier_3 IS TRUE AS severe"),
            expr(
                f"(unix_micros(start_time) - unix_micros(filed_at)) / {MICROS_PER_DAY} AS days"
            ),
        )
    )
    counts_df = notices_df.groupBy(*group_keys).agg(
        expr("count(*) AS shortage_count"),
        expr("count(days) AS dated_count"),
        expr("count_if(days > 0) AS warned_count"),
        expr("try_divide(count_if(days > 0), count(days)) AS warned_share"),
    )
    medians_df = compute_exact_quantiles(
        notices_df.where("days IS NOT NULL"),
        group_keys,
        "days",
        {"median_notice_days": 0.5},
    )
    return counts_df.join(medians_df.drop("size", "mean"), group_keys, "left")


def share_by_month(reports_df: DataFrame) -> DataFrame:
    """Compute shortage counts and shares by start month, including all twelve calendar months."""
    dated_shortages_df = get_shortage_reports(reports_df, "start_time").where(
        "start_time IS NOT NULL"
    )
    start_months_df = dated_shortages_df.select(
        month(utc_date("start_time")).alias("start_month"), "id"
    )
    all_months_df = reports_df.sparkSession.range(1, 13, 1, 1).selectExpr(
        "int(id) AS start_month", "bigint(NULL) AS id"
    )
    counts_df = (
        start_months_df.union(all_months_df)
        .groupBy("start_month")
        .agg(expr("count(id) AS shortage_count"))
    )
    return with_share(counts_df, "shortage_count", "shortage_share")


def volume_by_year(reports_df: DataFrame) -> DataFrame:
    """Count reports by type, drugs and newly reported drugs per start year. Undated reports have a null year."""
    count_exprs = {
        "report_count": "count(*)",
        "shortage_count": f"count_if({IS_SHORTAGE})",
        "discontinuation_count": f"count_if({IS_DISCONTINUATION})",
        "tier3_count": "count_if(tier_3)",
    }
    per_drug_year_df = (
        deduplicate_reports(reports_df, "din", "report_type", "tier_3", "start_time")
        .groupBy("din", year(utc_date("start_time")).alias("start_year"))
        .agg(
            *(expr(f"{count_sql} AS {name}") for name, count_sql in count_exprs.items())
        )
    )
    # After aggregation, each drug's window partition has only one row per year.
    return (
        per_drug_year_df.withColumn(
            "first_year", expr("min(start_year) OVER (PARTITION BY din)")
        )
        .groupBy("start_year")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in count_exprs),
            expr("count(din) AS drug_count"),
            expr("count(din) FILTER (WHERE start_year = first_year) AS new_drug_count"),
        )
    )


def label_rates(train_df: DataFrame) -> DataFrame:
    """Compute the share of training drugs that were reported again, for each level of each factor."""
    levels_sql = ", ".join(
        f"'{factor}', {level}" for factor, level in FACTOR_LEVELS.items()
    )
    return (
        train_df.selectExpr(
            f"stack({len(FACTOR_LEVELS)}, {levels_sql}) AS (factor, factor_level)",
            "label",
        )
        .groupBy("factor", "factor_level")
        .agg(expr("count(*) AS drugs"), expr("count_if(label = 1) AS positives"))
        .withColumn("label_rate", expr("positives / drugs"))
    )
