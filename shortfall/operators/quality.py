"""Data quality checks for report and catalog issues that would otherwise silently affect results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, struct

from shortfall.functions.numbers import normalize_din
from shortfall.operators.catalog import with_din
from shortfall.operators.joins import lookup
from shortfall.operators.reports import IS_DISCONTINUATION, IS_SHORTAGE, parse_reports

# Maps each rule to a SQL predicate that is true when a report violates it.
REPORT_RULES = {
    "repeated_row": "copies > 1",
    "no_din": "din IS NULL",
    "unknown_type": f"({IS_SHORTAGE} OR {IS_DISCONTINUATION}) IS NOT TRUE",
    "bad_date": """(trim(report.actual_start_date) != '' AND actual_start_time IS NULL)
                OR (trim(report.anticipated_start_date) != '' AND anticipated_start_time IS NULL)
                OR (trim(report.actual_end_date) != '' AND end_time IS NULL)""",
    "no_start": "actual_start_time IS NULL AND anticipated_start_time IS NULL",
    "ends_before_start": "end_time < coalesce(actual_start_time, anticipated_start_time)",
}

# Maps each issue to a SQL predicate that is true when a drug code has it.
CATALOG_ISSUES = {
    "no_din": "is_product AND din IS NULL",
    "shadowed_din": "kept_drug_code < drug_code",
    "no_company": "is_product AND company_name IS NULL",
    "no_ingredient": "is_product AND coalesce(names, 0) = 0",
    "repeated_ingredient": "is_product AND names > distinct_names",
    "orphan_ingredient": "is_product IS NULL",
}


def _matching_condition_names(conditions: Mapping[str, str]) -> Column:
    arrays_sql = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in conditions.items()
    )
    return expr(f"concat({arrays_sql})")


def check_reports(reports: DataFrame) -> DataFrame:
    """Return the distinct raw reports, each with its number of ``copies`` and the ``rules`` it violates."""
    deduplicated = reports.groupBy(*reports.columns).agg(expr("count(*) AS copies"))
    parsed = parse_reports(
        deduplicated.withColumn("report", struct(*reports.columns)),
        "report",
        "copies",
        "din",
        "report_type",
        "actual_start_time",
        "anticipated_start_time",
        "end_time",
    )
    return parsed.select(
        "report.*", "copies", _matching_condition_names(REPORT_RULES).alias("rules")
    )


def count_match_outcomes(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Count reports by how their DIN matches the catalog, pre-aggregating by raw DIN before matching."""
    raw_din_counts = (
        reports.selectExpr("id", "din AS drug_identification_number")
        .distinct()
        .groupBy("drug_identification_number")
        .agg(expr("count(*) AS reports"), expr("false AS is_listed"))
    )
    catalog_dins = products.selectExpr(
        "drug_identification_number", "0L AS reports", "true AS is_listed"
    )
    drug_counts = (
        raw_din_counts.unionByName(catalog_dins)
        .groupBy("drug_identification_number")
        .agg(expr("sum(reports) AS reports"), expr("any(is_listed) AS is_listed"))
        .groupBy(normalize_din("drug_identification_number").alias("din"))
        .agg(
            expr("sum(if(is_listed, reports, 0)) AS spelled_alike"),
            expr("sum(if(is_listed, 0, reports)) AS spelled_otherwise"),
            expr("any(is_listed) AS is_listed"),
        )
    )
    outcome_sql = """CASE WHEN din IS NULL THEN 'no_din'
                      WHEN is_same_text THEN 'same_text'
                      WHEN is_listed THEN 'after_normalizing'
                      ELSE 'not_in_catalog' END AS outcome"""
    return (
        drug_counts.selectExpr(
            "din",
            "is_listed",
            "stack(2, true, spelled_alike, false, spelled_otherwise) AS (is_same_text, reports)",
        )
        .where("reports > 0")
        .groupBy(expr(outcome_sql))
        .agg(expr("sum(reports) AS report_count"), expr("count(din) AS drug_count"))
    )


def find_catalog_issues(products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return one row per drug code and issue. For duplicate DINs, ``kept_drug_code`` is the retained product."""
    products_with_din = with_din(products).selectExpr(
        "drug_code", "din", "company_name", "true AS is_product"
    )
    duplicate_dins = (
        products_with_din.groupBy("din")
        .agg(expr("min(drug_code) AS kept_drug_code"), expr("count(*) AS products"))
        .where("products > 1")
    )
    ingredient_counts = (
        ingredients.where("drug_code IS NOT NULL")
        .groupBy("drug_code")
        .agg(
            expr("count(ingredient_name) AS names"),
            expr("count(DISTINCT ingredient_name) AS distinct_names"),
        )
    )
    return (
        lookup(products_with_din, duplicate_dins, ["din"])
        .join(ingredient_counts, "drug_code", "full")
        .withColumn("issue", explode(_matching_condition_names(CATALOG_ISSUES)))
        .selectExpr(
            "drug_code",
            "issue",
            "if(issue = 'shadowed_din', kept_drug_code, NULL) AS kept_drug_code",
        )
    )
