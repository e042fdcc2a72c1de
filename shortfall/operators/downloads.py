"""Completeness audits, resume offsets and field profiling for paginated report downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from shortfall.functions.json_text import parse_document_sql
from shortfall.operators.grouping import last_per_key
from shortfall.operators.joins import lookup, salted_lookup
from shortfall.runtime import materialize
from shortfall.sources.responses import FIRST_ERROR_STATUS, decode_pages

_ID_ONLY_SCHEMA = "struct<id: bigint>"


def audit_downloads(pages_df: DataFrame) -> DataFrame:
    """Reconcile each download's actual counts with the pagination metadata of its last valid page."""
    decoded_df = materialize(
        decode_pages(pages_df, _ID_ONLY_SCHEMA).select("pull_id", "page_id", "page")
    )
    metadata_sql = """(coalesce(page.total, 0) AS stated_total, coalesce(page.total_pages, 1) AS stated_pages,
                    page.limit AS stated_limit, coalesce(page.remaining, 0) AS remaining)"""
    per_pull_df = decoded_df.groupBy("pull_id").agg(
        expr("count(*) AS pages"),
        expr("count_if(page IS NULL) AS unusable_pages"),
        expr(
            f"max_by({metadata_sql}, page_id) FILTER (WHERE page IS NOT NULL) AS announced"
        ),
        expr("coalesce(sum(array_size(page.data)), 0) AS records"),
        expr(
            "min_by(get(page.data, 0).id, page_id) FILTER (WHERE array_size(page.data) > 0) AS sample_id"
        ),
    )
    distinct_counts_df = (
        decoded_df.selectExpr("pull_id", "explode(page.data.id) AS id")
        .groupBy("pull_id")
        .agg(expr("count(DISTINCT id) AS distinct_reports"))
    )
    return (
        per_pull_df.join(distinct_counts_df, "pull_id", "left")
        .fillna({"distinct_reports": 0})
        .selectExpr(
            "pull_id",
            "pages",
            "unusable_pages",
            "announced.*",
            "records",
            "distinct_reports",
            "try_subtract(announced.stated_total, distinct_reports) AS missing_reports",
            "sample_id",
        )
    )


def find_resume_offsets(pages_df: DataFrame) -> DataFrame:
    """Return whether each download is contiguous from offset 0 to its final page, and where to resume if not.

    The contiguous range ends at the lowest page-aligned offset that is either a final page or
    expected but missing. Both cases are found by aggregation, without iterating over pages.
    """
    summaries_df = materialize(
        decode_pages(pages_df, _ID_ONLY_SCHEMA).selectExpr(
            "pull_id",
            "page_id",
            "page_offset",
            "page_limit",
            "page IS NOT NULL AS is_usable",
            "coalesce(array_size(page.data), 0) AS records",
            "(array_size(page.data) > 0 AND page.remaining > 0) IS NOT TRUE AS is_final",
        )
    )
    page_sizes_df = summaries_df.groupBy("pull_id").agg(
        expr("greatest(max(page_limit), 1) AS step")
    )
    latest_df = last_per_key(
        summaries_df.where("is_usable"), ["pull_id", "page_offset"], ["page_id"]
    )
    with_page_size_df = salted_lookup(
        latest_df, page_sizes_df, ["pull_id"], by="page_offset"
    )
    aligned_df = with_page_size_df.where(
        "page_offset >= 0 AND page_offset DIV step * step = page_offset"
    )

    stop_offsets_df = (
        aligned_df.selectExpr(
            "pull_id",
            "stack(2, page_offset, is_final, try_add(page_offset, step), NULL)",
        )
        .union(page_sizes_df.selectExpr("pull_id", "0L", "boolean(NULL)"))
        .toDF("pull_id", "stop_offset", "is_final")
        .groupBy("pull_id", "stop_offset")
        .agg(expr("max(is_final) AS is_final"))
        .where("is_final IS NOT FALSE")
        .groupBy("pull_id")
        .agg(
            expr("min(stop_offset) AS stop_offset"),
            expr("min_by(is_final IS TRUE, stop_offset) AS finished"),
        )
    )
    contiguous_counts_df = (
        salted_lookup(aligned_df, stop_offsets_df, ["pull_id"], by="page_offset")
        .where("page_offset <= stop_offset")
        .groupBy("pull_id")
        .agg(expr("count(*) AS pages_kept"), expr("sum(records) AS records_kept"))
    )
    return (
        stop_offsets_df.join(contiguous_counts_df, "pull_id", "left")
        .fillna({"pages_kept": 0, "records_kept": 0})
        .selectExpr(
            "pull_id",
            "finished",
            "if(finished, NULL, stop_offset) AS next_offset",
            "pages_kept",
            "records_kept",
        )
    )


def profile_fields(pages_df: DataFrame) -> DataFrame:
    """Count how often each top-level envelope and record field is present, null or absent."""
    object_schema = "map<string, string>"
    envelopes_df = pages_df.where(f"http_status < {FIRST_ERROR_STATUS}").selectExpr(
        "page_id",
        f"explode(array({parse_document_sql('body', object_schema)})) AS envelope",
    )
    records_sql = f"transform(from_json(envelope['data'], 'array<string>'), record -> from_json(record, '{object_schema}'))"
    objects_df = envelopes_df.selectExpr(
        "page_id",
        f"posexplode(concat(array(envelope), coalesce({records_sql}, array()))) AS (place, object)",
    )
    # Append a null sentinel field name to each object. Its count gives the number of objects in the scope.
    counts_df = materialize(
        objects_df.selectExpr(
            "page_id",
            "if(place = 0, 'envelope', 'record') AS scope",
            "filter(map_entries(object), entry -> entry.value IS NULL).key AS null_fields",
            "array_append(array_distinct(map_keys(object)), NULL) AS fields",
        )
        .withColumn("field_name", explode("fields"))
        .groupBy("scope", "field_name")
        .agg(
            expr("count(*) AS present_count"),
            expr("count_if(array_contains(null_fields, field_name)) AS null_count"),
            expr("min(page_id) AS first_page_id"),
        )
    )
    totals_df = counts_df.where("field_name IS NULL").selectExpr(
        "scope", "present_count AS objects"
    )
    return lookup(
        counts_df.where("field_name IS NOT NULL"), totals_df, ["scope"]
    ).selectExpr(
        "scope",
        "field_name",
        "present_count",
        "null_count",
        "objects - present_count AS absent_count",
        "first_page_id",
    )
