"""Jobs for the product catalogue and its companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shortfall.operators.catalog import (
    count_manufacturers,
    get_primary_ingredients,
    ingredient_suppliers,
)
from shortfall.operators.companies import resolve_names, with_canonical_names
from shortfall.operators.quality import find_catalog_issues
from shortfall.operators.supply import find_ingredient_components
from shortfall.plans.inputs import Inputs


def manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and manufacturers for each active ingredient."""
    inputs = Inputs(spark, data_dir)
    return count_manufacturers(inputs.products, inputs.ingredients)


def primary_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product to its first-listed ingredient, which determines its manufacturer count."""
    inputs = Inputs(spark, data_dir)
    products = inputs.products.select("drug_code", "brand_name")
    return products.join(
        get_primary_ingredients(inputs.ingredients), "drug_code", "left"
    )


def drug_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to one row per DIN to prevent fan-out when joining to reports."""
    return Inputs(spark, data_dir).dimension


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogue data quality issues that distort the join or the manufacturer counts."""
    inputs = Inputs(spark, data_dir)
    return find_catalog_issues(inputs.products, inputs.ingredients)


def linked_ingredient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ingredients that are linked, directly or transitively, by combination products."""
    return find_ingredient_components(Inputs(spark, data_dir).ingredients)


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant in the catalogue or reports to its canonical name."""
    inputs = Inputs(spark, data_dir)
    return resolve_names(inputs.products, inputs.reports)


def resolved_manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manufacturers per ingredient before and after name resolution, as variants can hide a sole supplier."""
    inputs = Inputs(spark, data_dir)
    suppliers = ingredient_suppliers(inputs.products, inputs.ingredients)
    name_variants = suppliers.selectExpr("ingredient_name", "company_name").distinct()
    return (
        with_canonical_names(
            name_variants, resolve_names(inputs.products, inputs.reports)
        )
        .groupBy("ingredient_name")
        .agg(
            expr("count(company_name) AS spelling_count"),
            expr("count(DISTINCT company_name) AS manufacturer_count"),
        )
    )
