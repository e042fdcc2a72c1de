"""Read report CSV files whose headers vary between files.

Spark's CSV source applies a single header to a whole directory. This module instead maps each
record to the report schema using the header of its own file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    size,
    when,
    xxhash64,
)

from shortfall.functions.csv_text import (
    parse_cell,
    split_cells,
    split_records,
    unquote_sql,
)
from shortfall.operators.joins import lookup
from shortfall.runtime import materialize
from shortfall.sources.folders import escape_glob
from shortfall.sources.schemas import REPORT_FIELDS

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_RECORD_PREFIX_PATTERN = r"\A\x{FEFF}?(?:\r?\n)*+"


def read_csv_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read CSV files recursively into the ``split_report_files`` output schema. ``file_id`` is a hash of the path.

    Spark's CSV reader streams each file, so there is no file size limit. The schema has a single data
    column, so any record with more fields is captured in full in the corrupt record column.
    """
    raw_df = spark.read.options(
        multiLine=True, escape='"', columnNameOfCorruptRecord="cells"
    ).csv(
        escape_glob(directory),
        "cell string, cells string",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    record_text = expr(
        """coalesce(cells, '"' || replace(cell, '"', '""') || '"', '""')"""
    )
    records = materialize(
        raw_df.select(
            col("_metadata.file_path").alias("file_name"),
            monotonically_increasing_id().alias("row_id"),
            regexp_replace(record_text, _RECORD_PREFIX_PATTERN, "").alias("record"),
        )
    )
    headers = records.groupBy("file_name").agg(
        expr("min(struct(row_id, record)) AS first")
    )
    records_with_layout = lookup(
        records, _with_header_layout(headers, col("first.record")), ["file_name"]
    )
    id_exprs = {
        "file_id": xxhash64("file_name"),
        "record_no": expr("row_id - first.row_id"),
    }
    return _parse_records(records_with_layout.withColumns(id_exprs))


def split_report_files(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with its file, ``record_no`` and ``cells`` or rejection ``cause``.

    ``files`` holds each file's full text in ``content``. ``cells`` holds the report columns as strings
    in schema order. Rejected records retain their raw text in ``record``.
    """
    files_with_layout = _with_header_layout(
        files.withColumn("records", split_records("content")), get("records", 0)
    )
    return _parse_records(
        files_with_layout.selectExpr("*", "posexplode(records) AS (record_no, record)")
    )


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add each header's column count (``width``) and the indices of the report columns in it (``places``)."""
    quoted_names = ", ".join(f"'{name}'" for name in REPORT_FIELDS)
    return (
        files.withColumn("header", split_cells(header))
        .withColumn("header", expr(f"transform(header, cell -> {unquote_sql('cell')})"))
        .withColumn(
            "places",
            expr(
                f"transform(array({quoted_names}), name -> int(array_position(header, name)) - 1)"
            ),
        )
        .withColumn("width", size("header"))
        .drop("header")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    records = (
        records.where("record_no > 0")
        .withColumn("raw_cells", split_cells("record"))
        .withColumn(
            "cells",
            expr(f"transform(places, place -> {unquote_sql('get(raw_cells, place)')})"),
        )
    )
    raw_id = get("cells", list(REPORT_FIELDS).index("id"))
    has_valid_id = isnotnull(
        regexp_substr(raw_id, lit(_INTEGER_PATTERN)).try_cast("bigint")
    )
    rejection_reason = when(expr("size(raw_cells) > width"), "too_many_cells").when(
        ~has_valid_id, "no_integer_id"
    )
    return records.withColumn("cause", rejection_reason).selectExpr(
        "file_id",
        "file_name",
        "record_no",
        "cause",
        "if(cause IS NULL, cells, NULL) AS cells",
        "if(cause IS NULL, NULL, record) AS record",
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return valid records cast to the report schema, with their ``file_id``."""
    valid_df = records.where("cause IS NULL").selectExpr(
        "file_id",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(REPORT_FIELDS)),
    )
    return valid_df.withColumns(
        {name: parse_cell(name, data_type) for name, data_type in REPORT_FIELDS.items()}
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their raw text, source file and rejection reason."""
    return records.where("cause IS NOT NULL").drop("cells")
