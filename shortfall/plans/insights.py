"""Descriptive analytics jobs for shortages by drug, therapeutic class, company and time period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shortfall.operators import findings
from shortfall.operators.companies import shortage_profile
from shortfall.operators.reports import DEFAULT_CUTOFF
from shortfall.operators.scores import TOP_COUNT
from shortfall.plans.inputs import Inputs


def recurrence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of drugs with multiple shortages among those with at least one."""
    return findings.recurrence(Inputs(spark, data_dir).reports)


def most_often_short_drugs(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Rank the top ``count`` drugs (default 15) by shortages before the cutoff and flag later recurrence."""
    return findings.top_shortage_drugs(Inputs(spark, data_dir).reports, cutoff, count)


def shortages_by_manufacturer_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shortages by manufacturer count bucket (one, a few or many)."""
    inputs = Inputs(spark, data_dir)
    return findings.share_by_manufacturer_band(inputs.reports, inputs.dimension)


def shortage_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of shortage starts by calendar month."""
    return findings.share_by_month(Inputs(spark, data_dir).reports)


def shortage_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shortages by therapeutic class."""
    return findings.share_by_class(Inputs(spark, data_dir).reports)


def class_over_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each therapeutic class's share of shortages with its share of reported drugs."""
    return findings.class_representation(Inputs(spark, data_dir).reports)


def shortage_advance_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often shortages are filed before they start, and with what lead time."""
    inputs = Inputs(spark, data_dir)
    return findings.advance_notice(inputs.reports, inputs.report_filings)


def yearly_report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shortages, discontinuations, affected drugs and newly affected drugs per year."""
    return findings.volume_by_year(Inputs(spark, data_dir).reports)


def company_shortage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's shortages, top shortage reason and catalog size."""
    inputs = Inputs(spark, data_dir)
    return shortage_profile(inputs.reports, inputs.products)
