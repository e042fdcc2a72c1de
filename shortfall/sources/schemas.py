"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has an incompatible column type."""


@dataclass(frozen=True)
class Table:
    """An input table definition: its file name and its column types in Spark DDL.

    ``optional`` columns are filled with null when missing from the input. ``order_column`` holds the
    download order, which can be inferred from row order for CSV input. ``verbatim`` columns are
    non-nullable strings, so an empty CSV field or ``NA`` is read as a literal value.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    order_column: str | None = None
    verbatim: tuple[str, ...] = ()

    def require_columns(self, actual_columns: list[str]) -> None:
        """Raise ``SchemaError`` if any required column is missing from ``actual_columns``."""
        missing = [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]
        if missing:
            raise SchemaError(
                f"Table {self.name} lacks the needed columns: {', '.join(missing)}"
            )


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL struct type for the given fields."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


# These report fields are objects in API responses and strings in CSV files. Both forms are supported.
NESTED_FIELDS = {
    "type": "struct<label: string>",
    "shortage_reason": "struct<en_reason: string, fr_reason: string>",
}

REPORT_FIELDS = {
    "id": "bigint",
    "din": "string",
    "en_drug_brand_name": "string",
    "company_name": "string",
    "atc_number": "string",
    "atc_description": "string",
    "type": "string",
    "status": "string",
    "shortage_reason": "string",
    "anticipated_start_date": "string",
    "actual_start_date": "string",
    "actual_end_date": "string",
    "resolved": "boolean",
    "avoided": "boolean",
    "tier_3": "boolean",
    "en_comments": "string",
}

PRODUCT_FIELDS = {
    "drug_code": "bigint",
    "drug_identification_number": "string",
    "company_name": "string",
    "class_name": "string",
    "brand_name": "string",
}

INGREDIENT_FIELDS = {
    "drug_code": "bigint",
    "ingredient_name": "string",
    "strength": "string",
    "strength_unit": "string",
}

REPORTS = Table(
    "reports",
    REPORT_FIELDS | {"updated_at": "timestamp"},
    optional=("en_comments", "updated_at"),
)

PRODUCTS = Table(
    "products",
    {"seq": "bigint"} | PRODUCT_FIELDS,
    optional=("seq", "brand_name"),
    order_column="seq",
)

INGREDIENTS = Table(
    "ingredients",
    {"seq": "bigint"} | INGREDIENT_FIELDS,
    optional=("strength", "strength_unit"),
    order_column="seq",
)

REPORT_UPDATES = Table(
    "report_updates",
    {"update_id": "bigint", "received_at": "timestamp"}
    | REPORT_FIELDS
    | NESTED_FIELDS
    | {"updated_at": "timestamp"},
    optional=("en_comments",),
)

REPORT_ARCHIVE = Table(
    "report_archive",
    {"archive_id": "bigint"} | REPORTS.columns,
    optional=("en_comments",),
)

REPORT_FILINGS = Table("report_filings", {"id": "bigint", "filed_at": "timestamp"})

MARKET_PERIODS = Table(
    "market_periods",
    {"drug_code": "bigint", "entered_at": "timestamp", "left_at": "timestamp"},
)

REPORT_PAGES = Table(
    "report_pages",
    {
        "page_id": "bigint",
        "pull_id": "bigint",
        "page_offset": "bigint",
        "page_limit": "int",
        "http_status": "int",
        "body": "string",
    },
)

CATALOG_PAYLOADS = Table(
    "catalog_payloads", {"payload_id": "bigint", "endpoint": "string", "body": "string"}
)

REPORT_FILES = Table(
    "report_files", {"file_id": "bigint", "file_name": "string", "content": "string"}
)

PUBLISHED_SCORES = Table(
    "published_scores",
    {
        "din": "string",
        "brand_name": "string",
        "atc_description": "string",
        "prior_shortage_count": "bigint",
        "manufacturer_count": "double",
        "days_since_last_shortage": "double",
        "risk_score": "double",
    },
    verbatim=("din",),
)

SAVED_MODEL = Table(
    "saved_model",
    {
        "term": "string",
        "position": "int",
        "mean": "double",
        "deviation": "double",
        "coefficient": "double",
        "classes": "array<string>",
    },
    optional=("position", "classes"),
)

DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "search_text": "string",
        "selected_class": "string",
        "min_risk": "int",
    },
)
