"""Parsing of raw shortage reports into typed columns."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shortfall.functions.literals import extract_dict_string
from shortfall.functions.numbers import normalize_din
from shortfall.functions.times import event_start, parse_instant
from shortfall.operators.columns import with_costly_columns

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

IS_SHORTAGE = "report_type = 'shortage'"
IS_DISCONTINUATION = "report_type = 'discontinuance'"

# Maps each flattened column to its source (nested column, field).
_NESTED_FIELD_PATHS = {
    "report_type": ("type", "label"),
    "shortage_reason_label": ("shortage_reason", "en_reason"),
}

# Maps each timestamp column to the date string column it is parsed from.
_DATE_SOURCE_COLUMNS = {
    "actual_start_time": "actual_start_date",
    "anticipated_start_time": "anticipated_start_date",
    "end_time": "actual_end_date",
}


def extract_nested_string(df: DataFrame, column: str, key: str) -> Column:
    """Extract a string field from a nested column, which may be a struct or a stringified dictionary."""
    data_type = df.schema[column].dataType
    if not isinstance(data_type, StructType):
        return extract_dict_string(column, key)
    is_string = (
        key in data_type.names and data_type[key].dataType.typeName() == "string"
    )
    return col(f"{column}.{key}") if is_string else lit(None).cast("string")


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Replace the nested columns with ``report_type`` and ``shortage_reason_label``, leaving the rest unchanged."""
    extracted = {
        column: extract_nested_string(reports, column, key)
        for column, key in _NESTED_FIELD_PATHS.values()
        if column in reports.columns
    }
    return reports.withColumns(extracted).withColumnsRenamed(
        {column: name for name, (column, _) in _NESTED_FIELD_PATHS.items()}
    )


def parse_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Select columns from raw reports, parsing them where needed and returning one row per input row.

    In addition to the raw columns, these derived columns are available:

    - ``din``: the normalized DIN, replacing the raw string
    - ``report_type`` and ``shortage_reason_label``: labels extracted from the nested columns
    - ``start_time``: the actual start, falling back to the anticipated start
    - ``actual_start_time``, ``anticipated_start_time`` and ``end_time``
    """
    decoded = {
        name: expr
        for name in columns
        if (expr := _decode_column(reports, name)) is not None
    }
    return with_costly_columns(reports, decoded).selectExpr(*columns)


def _decode_column(reports: DataFrame, name: str) -> Column | None:
    if name == "din":
        return normalize_din("din")
    if name in reports.columns:
        return None
    if name in _NESTED_FIELD_PATHS:
        return extract_nested_string(reports, *_NESTED_FIELD_PATHS[name])
    if name in _DATE_SOURCE_COLUMNS:
        return parse_instant(_DATE_SOURCE_COLUMNS[name])
    if name == "start_time":
        return event_start("actual_start_date", "anticipated_start_date")
    raise ValueError(f"Reports have no column {name}")


def deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given parsed columns, dropping the exact duplicates caused by overlapping pages."""
    return parse_reports(reports, "id", *columns).distinct()


def get_shortage_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated shortage reports with ``id`` and the given parsed columns."""
    return (
        parse_reports(reports, "id", "report_type", *columns)
        .where(IS_SHORTAGE)
        .drop("report_type")
        .distinct()
    )


def split_by_time(
    df: DataFrame, cutoff: datetime, time_col: str = "start_time"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the cutoff and those at or after it. Null timestamps are excluded from both."""
    return df.where(col(time_col) < cutoff), df.where(col(time_col) >= cutoff)


def label_later_reports(
    drugs: DataFrame, parsed_reports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add ``label`` to ``drugs`` (one row per DIN): 1 if any of its reports starts at or after the cutoff, else 0."""
    _, later_reports = split_by_time(parsed_reports, cutoff)
    positive_labels = later_reports.select("din").distinct().withColumn("label", lit(1))
    return drugs.join(positive_labels, "din", "left").fillna({"label": 0})
