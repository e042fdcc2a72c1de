"""Product catalogue transformations: ingredient suppliers and the drug dimension keyed by DIN."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shortfall.functions.numbers import normalize_din
from shortfall.operators.columns import with_costly_columns
from shortfall.operators.joins import lookup
from shortfall.operators.reports import parse_reports

DRUG_ATTRIBUTES = ("primary_ingredient", "manufacturer_count", "drug_class")

# The report columns of the combined table, in order. The drug attributes follow them.
COMBINED_REPORT_COLUMNS = (
    "id",
    "din",
    "en_drug_brand_name",
    "company_name",
    "atc_number",
    "atc_description",
    "report_type",
    "status",
    "shortage_reason_label",
    "anticipated_start_date",
    "actual_start_date",
    "actual_end_date",
    "resolved",
    "avoided",
    "tier_3",
)


def with_din(products_df: DataFrame) -> DataFrame:
    """Add a normalized ``din`` column to the products."""
    return with_costly_columns(
        products_df, {"din": normalize_din("drug_identification_number")}
    )


def named_ingredients(ingredients_df: DataFrame) -> DataFrame:
    """Select ``drug_code`` and ``ingredient_name`` for ingredients with a non-null name."""
    return ingredients_df.where("ingredient_name IS NOT NULL").select(
        "drug_code", "ingredient_name"
    )


def ingredient_suppliers(
    products_df: DataFrame, ingredients_df: DataFrame
) -> DataFrame:
    """Add ``product_code`` and ``company_name`` to named ingredients. Both are null if no product matches."""
    manufacturers_df = products_df.selectExpr(
        "drug_code", "drug_code AS product_code", "company_name"
    )
    return lookup(named_ingredients(ingredients_df), manufacturers_df, ["drug_code"])


def count_manufacturers(products_df: DataFrame, ingredients_df: DataFrame) -> DataFrame:
    """Count distinct products and manufacturers per ingredient, whether or not it is the primary ingredient."""
    return (
        ingredient_suppliers(products_df, ingredients_df)
        .groupBy("ingredient_name")
        .agg(
            expr("count(DISTINCT product_code) AS product_count"),
            expr("count(DISTINCT company_name) AS manufacturer_count"),
        )
    )


def get_primary_ingredients(ingredients_df: DataFrame) -> DataFrame:
    """Return the ``primary_ingredient`` per ``drug_code``: the first non-null name in download order."""
    valid_df = ingredients_df.where(
        "drug_code IS NOT NULL AND ingredient_name IS NOT NULL"
    )
    return valid_df.groupBy("drug_code").agg(
        expr("min_by(ingredient_name, seq) AS primary_ingredient")
    )


def deduplicate_products(
    products_df: DataFrame, keep_null_din: bool = False
) -> DataFrame:
    """Keep the first product per DIN by download order (``seq``), falling back to ``drug_code``."""
    sort_key = (
        "coalesce(seq, drug_code)" if "seq" in products_df.columns else "drug_code"
    )
    keyed_df = (
        with_din(products_df)
        if keep_null_din
        else with_din(products_df).where("din IS NOT NULL")
    )
    # The sort key is unique, so all values come from one row. Separate aggregates allow column pruning.
    return keyed_df.groupBy("din").agg(
        expr(f"min_by(drug_code, {sort_key}) AS drug_code"),
        expr(f"min_by(company_name, {sort_key}) AS company_name"),
        expr(f"min_by(class_name, {sort_key}) AS drug_class"),
    )


def build_dimension(
    products_df: DataFrame,
    ingredients_df: DataFrame,
    keep_null_din: bool = False,
    supplying: DataFrame | None = None,
) -> DataFrame:
    """Build one row per DIN with its first product, primary ingredient and that ingredient's manufacturer count.

    Manufacturers are counted over the ``supplying`` products, which default to all products.
    """
    manufacturer_counts_df = count_manufacturers(
        products_df if supplying is None else supplying, ingredients_df
    ).selectExpr("ingredient_name AS primary_ingredient", "manufacturer_count")
    drugs_df = deduplicate_products(products_df, keep_null_din).join(
        get_primary_ingredients(ingredients_df), "drug_code", "left"
    )
    columns = ("din", "drug_code", "company_name", "drug_class", "primary_ingredient")
    return lookup(
        drugs_df.select(*columns), manufacturer_counts_df, ["primary_ingredient"]
    )


def enrich_reports(
    reports_df: DataFrame, dimension_df: DataFrame, match_null_din: bool = False
) -> DataFrame:
    """Left join drug attributes to reports with a normalized ``din``, keeping every report exactly once."""
    return lookup(
        reports_df,
        dimension_df.select("din", *DRUG_ATTRIBUTES),
        ["din"],
        match_nulls=match_null_din,
    )


def build_combined_reports(
    reports_df: DataFrame, dimension_df: DataFrame, match_null_din: bool = False
) -> DataFrame:
    """Build the combined table by flattening every raw report and adding its drug attributes."""
    return enrich_reports(
        parse_reports(reports_df, *COMBINED_REPORT_COLUMNS),
        dimension_df,
        match_null_din,
    )
