"""Read and write CSV with headers and RFC 4180 quoting: quotes are doubled and backslashes are literal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json

from shortfall.functions.csv_text import parse_cell
from shortfall.operators.ranking import with_row_number_by_run
from shortfall.sources.folders import escape_glob
from shortfall.sources.schemas import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession, path: str, table: Table, position: str | None = None
) -> DataFrame:
    """Read CSV files that share a header, mapping columns to the table schema by name.

    ``position`` names an optional 1-based row number column, with files ordered by name.
    The read fails on mismatched headers; use ``sources.report_files`` for such files.
    """
    header_schema = spark.read.csv(escape_glob(path), **_CSV_OPTIONS).schema
    raw_df = spark.read.csv(
        escape_glob(path),
        header_schema,
        multiLine=True,
        enforceSchema=False,
        **_CSV_OPTIONS
    )
    order_column = position or table.order_column
    if order_column and order_column not in raw_df.columns:
        raw_df = with_row_number_by_run(
            raw_df, col("_metadata.file_path"), order_column
        )
    table.require_columns(raw_df.columns)
    column_exprs = {
        name: (
            parse_cell(name, data_type)
            if name in raw_df.columns
            else lit(None).cast(data_type)
        )
        for name, data_type in table.columns.items()
    }
    column_exprs |= {name: coalesce(name, lit("")) for name in table.verbatim}
    return raw_df.withColumns(column_exprs).select(
        *([position] if position else []), *table.columns
    )


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a CSV directory with headers, serializing nested columns as JSON and preserving row order."""
    json_exprs = {
        name: to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("struct", "array", "map"))
    }
    df.withColumns(json_exprs).write.csv(
        path, mode="overwrite" if overwrite else "error", emptyValue="", **_CSV_OPTIONS
    )
