"""Read API responses saved as individual JSON files rather than as a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shortfall.operators.ranking import with_global_row_number
from shortfall.sources.folders import escape_glob


def _read_response_bodies(spark: SparkSession, directory: str) -> DataFrame:
    """Read JSON files recursively into ``path`` and ``body`` columns, with a row ``number`` ordered by path."""
    read_options = {
        "path": escape_glob(directory),
        "pathGlobFilter": "*.json",
        "recursiveFileLookup": True,
    }
    path_expr = "_metadata.file_path AS path"
    file_numbers = with_global_row_number(
        spark.read.load(format="binaryFile", **read_options).selectExpr(path_expr),
        ["path"],
        "number",
    )
    bodies = spark.read.load(format="text", wholetext=True, **read_options).selectExpr(
        path_expr, "value AS body"
    )
    # Safe to broadcast: this lookup is smaller than the file listing Spark already holds for the scan.
    return bodies.join(broadcast(file_numbers), "path")


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read report pages, assuming one directory per download and file names that sort in fetch order.

    Offset and page size are parsed from the response body, defaulting to -1 and 0 respectively.
    """
    return _read_response_bodies(spark, directory).selectExpr(
        "number AS page_id",
        "xxhash64(regexp_replace(path, '[^/]*$', '')) AS pull_id",
        "coalesce(try_cast(get_json_object(body, '$.offset') AS bigint), -1) AS page_offset",
        "coalesce(try_cast(get_json_object(body, '$.limit') AS int), 0) AS page_limit",
        "200 AS http_status",
        "body",
    )


def read_payload_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read catalog responses from files prefixed with their endpoint name, such as ``drugproduct-001.json``."""
    return _read_response_bodies(spark, directory).selectExpr(
        "number AS payload_id",
        "regexp_extract(path, '/([a-z]*)[^/]*$') AS endpoint",
        "body",
    )
