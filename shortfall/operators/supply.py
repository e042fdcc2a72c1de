"""Shortage exposure across the catalogue, and potential substitutes for drugs in shortage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, md5

from shortfall.operators.catalog import (
    deduplicate_products,
    named_ingredients,
    with_din,
)
from shortfall.operators.components import connected_components
from shortfall.operators.joins import lookup
from shortfall.runtime import materialize


def _with_shortage_flag(drugs: DataFrame, shortage_dins: DataFrame) -> DataFrame:
    return lookup(
        drugs, shortage_dins.selectExpr("din", "true AS is_short"), ["din"]
    ).fillna({"is_short": False})


def compute_supply_exposure(
    products: DataFrame, ingredients: DataFrame, shortage_dins: DataFrame
) -> DataFrame:
    """Count products, manufacturers and available manufacturers for each ingredient with a product in shortage."""
    flagged = _with_shortage_flag(with_din(products), shortage_dins).select(
        "drug_code", "company_name", "is_short"
    )
    return (
        lookup(
            named_ingredients(ingredients).distinct(), flagged, ["drug_code"], "inner"
        )
        .groupBy("ingredient_name", "company_name")
        .agg(expr("count(*) AS products"), expr("count_if(is_short) AS short"))
        .groupBy("ingredient_name")
        .agg(
            expr("sum(products) AS product_count"),
            expr("sum(short) AS short_products"),
            expr("count(company_name) AS manufacturer_count"),
            expr(
                "count(company_name) FILTER (WHERE short < products) AS available_manufacturers"
            ),
        )
        .where("short_products > 0")
    )


def hash_ingredient_sets(ingredients: DataFrame) -> DataFrame:
    """Return the ``ingredient_count`` and a hash of the ingredient set (``recipe``) for each ``drug_code``.

    The 120-bit hash is order-independent, which avoids collecting a product's ingredients into
    one row. The collision probability for two different sets is about 1 in 10^36.
    """
    distinct_ingredients = (
        named_ingredients(ingredients).where("drug_code IS NOT NULL").distinct()
    )
    hash_parts = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in (1, 16)
    )
    return (
        distinct_ingredients.withColumn("digest", md5("ingredient_name"))
        .groupBy("drug_code")
        .agg(
            expr("int(count(*)) AS ingredient_count"),
            expr(f"struct({hash_parts}) AS recipe"),
        )
    )


def summarize_substitutes(
    products: DataFrame, ingredients: DataFrame, shortage_dins: DataFrame
) -> DataFrame:
    """For each drug in shortage, summarize the available drugs with the same ingredient set and class.

    Substitutes are aggregated before the join to avoid generating drug pairs.
    """
    hashed_products = deduplicate_products(products).join(
        hash_ingredient_sets(ingredients), "drug_code"
    )
    drugs = materialize(_with_shortage_flag(hashed_products, shortage_dins))
    join_keys = ["recipe", "ingredient_count", "drug_class"]
    substitutes = (
        drugs.where("NOT is_short")
        .groupBy(*join_keys)
        .agg(
            expr("count(*) AS substitute_count"),
            expr("count(DISTINCT company_name) AS substitute_companies"),
            expr("min_by(din, drug_code) AS first_substitute_din"),
        )
    )
    matched = lookup(
        drugs.where("is_short").select("din", *join_keys),
        substitutes,
        join_keys,
        match_nulls=True,
    )
    return matched.drop("recipe", "drug_class").fillna(
        {"substitute_count": 0, "substitute_companies": 0}
    )


def find_ingredient_components(ingredients: DataFrame) -> DataFrame:
    """Return each ingredient's connected component and its size, with edges defined by combination products.

    Each product links its ingredients only to its anchor, the ingredient whose name sorts first.
    This yields the same components as linking every pair.
    """
    named = named_ingredients(ingredients)
    anchors = materialize(
        named.where("drug_code IS NOT NULL")
        .groupBy("drug_code")
        .agg(expr("min(ingredient_name) AS anchor"))
    )
    edges = lookup(named, anchors, ["drug_code"], "inner").selectExpr(
        "ingredient_name AS a", "anchor AS b"
    )
    components = connected_components(edges).toDF("ingredient_name", "component")

    # A product's ingredients all belong to one component, so counting anchors counts each product once.
    product_counts = (
        named.selectExpr("ingredient_name", "false AS is_anchor")
        .union(anchors.selectExpr("anchor", "true"))
        .groupBy("ingredient_name")
        .agg(expr("count_if(is_anchor) AS products"))
    )
    members = materialize(
        product_counts.join(components, "ingredient_name", "left").withColumn(
            "component", coalesce("component", "ingredient_name")
        )
    )
    component_stats = members.groupBy("component").agg(
        expr("min(ingredient_name) AS group_name"),
        expr("count(*) AS group_ingredients"),
        expr("sum(products) AS group_products"),
    )
    return lookup(members, component_stats, ["component"]).drop("component", "products")
