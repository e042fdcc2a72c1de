"""Jobs that use fixed-size sketches to avoid shuffling rows, at the cost of a small, bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate, year

from shortfall.functions.times import utc_date
from shortfall.operators import statistics
from shortfall.operators.catalog import ingredient_suppliers
from shortfall.operators.features import NUMERIC_FEATURES
from shortfall.operators.reports import IS_SHORTAGE, parse_reports
from shortfall.plans.inputs import Inputs

PERCENTILES = (1, 25, 50, 75, 99)

# Allowing for sketch error, this includes every value in at least 0.5% of rows and none in less than 0.4%.
MIN_FREQUENT_SHARE = 0.0045


def approx_manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of manufacturers per ingredient, with about 1% error."""
    inputs = Inputs(spark, data_dir)
    estimate = hll_sketch_estimate(statistics.distinct_sketch("company_name")).alias(
        "manufacturer_estimate"
    )
    return (
        ingredient_suppliers(inputs.products, inputs.ingredients)
        .groupBy("ingredient_name")
        .agg(estimate)
    )


def approx_drugs_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drugs with a shortage per class and year, including all subtotals, with about 1% error."""
    parsed = parse_reports(
        Inputs(spark, data_dir).reports,
        "din",
        "report_type",
        "start_time",
        "atc_description",
    )
    shortages = (
        parsed.where(IS_SHORTAGE)
        .dropna()
        .withColumn("start_year", year(utc_date("start_time")))
    )
    return statistics.estimate_distinct_cube(
        shortages, ["atc_description", "start_year"], "din", "drug_estimate"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the given percentiles of each numeric feature over all reported drugs."""
    features = Inputs(spark, data_dir).whole_histories().current(classes=())
    return statistics.estimate_quantiles(features, NUMERIC_FEATURES, percentiles)


def approx_most_reported(
    spark: SparkSession, data_dir: str, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the most frequently reported drugs, companies and classes, with estimated counts."""
    dimensions = {"din": "din", "company": "company_name", "class": "atc_description"}
    parsed = parse_reports(Inputs(spark, data_dir).reports, *dimensions.values())
    return statistics.estimate_frequent_values(parsed, dimensions, min_share)
