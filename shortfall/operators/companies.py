"""Company name resolution and shortage profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shortfall.functions.names import company_key
from shortfall.operators.joins import lookup
from shortfall.operators.reports import deduplicate_reports, get_shortage_reports
from shortfall.runtime import materialize


def resolve_names(products_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Map each distinct company name in either table to its ``canonical_name``.

    Name variants are grouped by ``company_key`` to avoid pairwise comparisons. The canonical
    name is the most frequent variant, with ties going to the first in code point order.
    """
    occurrences_df = products_df.selectExpr(
        "company_name", "true AS is_product"
    ).unionByName(
        deduplicate_reports(reports_df, "company_name").selectExpr(
            "company_name", "false AS is_product"
        )
    )
    variants_df = materialize(
        occurrences_df.where("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(
            expr("count_if(is_product) AS product_count"),
            expr("count_if(NOT is_product) AS report_count"),
        )
        .withColumn("company_key", company_key("company_name"))
    )
    companies_df = variants_df.groupBy("company_key").agg(
        expr(
            "min_by(company_name, (-(product_count + report_count), company_name)) AS canonical_name"
        ),
        expr("count(*) AS variant_count"),
    )
    return lookup(variants_df, companies_df, ["company_key"]).select(
        "company_name",
        "canonical_name",
        "company_key",
        "variant_count",
        "product_count",
        "report_count",
    )


def with_canonical_names(df: DataFrame, name_mapping_df: DataFrame) -> DataFrame:
    """Replace ``company_name`` with its canonical name, leaving unmatched names unchanged."""
    joined_df = lookup(
        df, name_mapping_df.select("company_name", "canonical_name"), ["company_name"]
    )
    return joined_df.withColumn(
        "company_name", coalesce("canonical_name", "company_name")
    ).drop("canonical_name")


def shortage_profile(reports_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Summarize each reporting company's shortages, most frequent shortage reason and catalogue size."""
    shortages_df = get_shortage_reports(
        reports_df.where("company_name IS NOT NULL"),
        "company_name",
        "din",
        "shortage_reason_label",
        "tier_3",
        "resolved",
    ).withColumnRenamed("shortage_reason_label", "reason")
    # Count by (company, drug) and by (company, reason) in a single aggregation.
    grouping_sets = [["company_name", "din"], ["company_name", "reason"]]
    counts_df = shortages_df.groupingSets(
        grouping_sets, "company_name", "din", "reason"
    ).agg(
        expr("grouping(din) = 0 AS per_drug"),
        expr("count(*) AS reports"),
        expr("count_if(tier_3) AS severe"),
        expr("count_if(resolved) AS resolved"),
        expr("count(resolved) AS flagged"),
    )
    profile_df = counts_df.groupBy("company_name").agg(
        expr("sum(reports) FILTER (WHERE per_drug) AS shortage_count"),
        expr("count(din) AS drug_count"),
        expr("sum(severe) FILTER (WHERE per_drug) AS tier3_count"),
        expr("try_divide(sum(resolved), sum(flagged)) AS resolved_rate"),
        expr(
            "min_by(reason, (-reports, reason)) FILTER (WHERE reason IS NOT NULL) AS top_reason"
        ),
    )
    catalog_sizes_df = products_df.groupBy("company_name").agg(
        expr("count(*) AS catalog_products")
    )
    return profile_df.join(catalog_sizes_df, "company_name", "left").fillna(
        {"catalog_products": 0}
    )
