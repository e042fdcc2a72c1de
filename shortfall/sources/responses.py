"""Parsing for saved responses from the report and catalogue APIs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from shortfall.functions.json_text import (
    parse_document_sql,
    parse_elements_sql,
    parse_records_sql,
    quote_decimals_sql,
)
from shortfall.functions.sql_text import let_sql
from shortfall.operators.columns import with_costly_columns
from shortfall.operators.ordered import OrderedGroups
from shortfall.runtime import materialize
from shortfall.sources.schemas import (
    INGREDIENT_FIELDS,
    NESTED_FIELDS,
    PRODUCT_FIELDS,
    REPORT_FIELDS,
    to_struct_ddl,
)

FIRST_ERROR_STATUS = 400

REPORT_RECORD_SCHEMA = to_struct_ddl(REPORT_FIELDS | NESTED_FIELDS)
ENVELOPE_FIELDS = {
    "total": "bigint",
    "limit": "bigint",
    "total_pages": "bigint",
    "remaining": "bigint",
}

PRODUCT_ENDPOINT = "drugproduct"
INGREDIENT_ENDPOINT = "activeingredient"
ENDPOINT_FIELDS = {
    PRODUCT_ENDPOINT: PRODUCT_FIELDS,
    INGREDIENT_ENDPOINT: INGREDIENT_FIELDS,
}


class Catalog(NamedTuple):
    products: DataFrame
    ingredients: DataFrame
    rejected: DataFrame


def decode_pages(
    pages: DataFrame, record_schema: str = REPORT_RECORD_SCHEMA
) -> DataFrame:
    """Replace ``body`` with a parsed ``page`` struct (envelope fields and ``data``) and a rejection ``cause``.

    ``cause`` is null if the request succeeded and the body is a single complete JSON object. Fields
    not in ``record_schema`` are skipped without being decoded.
    """
    strict_sql = parse_document_sql(
        "json", to_struct_ddl(ENVELOPE_FIELDS | {"data": f"array<{record_schema}>"})
    )
    decode_sql = let_sql(
        quote_decimals_sql("body", "din"),
        "json",
        f"coalesce({strict_sql}, {_lenient_decode_sql(record_schema)})",
    )
    page = expr(f"if(http_status < {FIRST_ERROR_STATUS}, {decode_sql}, NULL)")
    cause = expr(f"""CASE WHEN http_status >= {FIRST_ERROR_STATUS} THEN 'http_error'
                 WHEN NOT has_body THEN 'no_body'
                 WHEN page IS NULL THEN 'not_a_json_object' END""")
    decoded = with_costly_columns(pages, {"page": page, "has_body": isnotnull("body")})
    return decoded.withColumn("cause", cause).drop("body", "has_body")


def _lenient_decode_sql(record_schema: str) -> str:
    """Build fallback SQL that parses a page's ``json``, setting only values with a type mismatch to null."""
    raw_envelope_sql = parse_document_sql(
        "json", to_struct_ddl(dict.fromkeys(ENVELOPE_FIELDS, "string"))
    )
    raw_records_sql = (
        parse_document_sql("json", "struct<data: array<string>>") + ".data"
    )
    envelope_casts = (
        f"try_cast(try_cast(loose.{name} AS double) AS {data_type}) AS {name}"
        for name, data_type in ENVELOPE_FIELDS.items()
    )
    page_sql = f"struct({', '.join(envelope_casts)}, {parse_elements_sql(raw_records_sql, record_schema)} AS data)"
    return let_sql(raw_envelope_sql, "loose", f"if(loose IS NULL, NULL, {page_sql})")


def unusable_pages(decoded_pages: DataFrame) -> DataFrame:
    """Return the invalid pages with their rejection cause."""
    return decoded_pages.where("cause IS NOT NULL").drop("page")


def explode_page_reports(decoded_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per report, with its ``page_id`` and ``position`` in the page."""
    exploded = decoded_pages.selectExpr(
        "page_id", "posexplode(page.data) AS (position, report)"
    )
    return exploded.select("page_id", "position", "report.*")


def decode_catalog(payloads: DataFrame) -> Catalog:
    """Parse catalogue responses into products, ingredients and rejected payloads.

    ``seq`` numbers each endpoint's records in download order. It is the running total of records in
    earlier payloads plus the record's position, so only the per-payload counts need sorting.
    """
    parsed_columns = {
        endpoint: expr(
            f"if(endpoint = '{endpoint}', {parse_records_sql('body', to_struct_ddl(fields))}, NULL)"
        )
        for endpoint, fields in ENDPOINT_FIELDS.items()
    }
    cause = expr(
        f"""CASE WHEN endpoint NOT IN ('{PRODUCT_ENDPOINT}', '{INGREDIENT_ENDPOINT}') THEN 'unknown_endpoint'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN {PRODUCT_ENDPOINT} IS NULL AND {INGREDIENT_ENDPOINT} IS NULL THEN 'not_a_json_array' END"""
    )
    decoded = materialize(
        payloads.withColumns(parsed_columns).withColumn("cause", cause).drop("body")
    )
    record_count_sql = f"coalesce(array_size({PRODUCT_ENDPOINT}), array_size({INGREDIENT_ENDPOINT})) AS size"
    record_counts = OrderedGroups.of(
        decoded.selectExpr("endpoint", "payload_id", record_count_sql),
        ["endpoint"],
        ["payload_id"],
    )
    offsets = materialize(
        record_counts.preceding(sum={"earlier": "size"})
        .rows()
        .select("payload_id", "earlier")
    )

    def explode_records(endpoint: str) -> DataFrame:
        with_offsets = decoded.join(offsets, "payload_id").where(
            f"{endpoint} IS NOT NULL"
        )
        exploded = with_offsets.selectExpr(
            "*", f"posexplode({endpoint}) AS (position, record)"
        )
        return exploded.selectExpr(
            "endpoint",
            "earlier + position + 1 AS seq",
            "payload_id",
            "position",
            "record.*",
        )

    products, ingredients = map(explode_records, ENDPOINT_FIELDS)
    return Catalog(
        products,
        ingredients,
        decoded.where("cause IS NOT NULL").select("payload_id", "endpoint", "cause"),
    )
