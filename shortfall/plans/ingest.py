"""Jobs that ingest raw downloads into tables and run data quality checks on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shortfall.operators.downloads import (
    audit_downloads,
    profile_fields,
    find_resume_offsets,
)
from shortfall.operators.reports import flatten_reports
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently, materialize
from shortfall.sources.output import JobOutput
from shortfall.sources.report_files import (
    get_accepted_records,
    read_csv_folder,
    rejected_records,
    split_report_files,
)
from shortfall.sources.responses import (
    decode_catalog,
    decode_pages,
    explode_page_reports,
    unusable_pages,
)
from shortfall.sources.schemas import INGREDIENTS, PRODUCTS, REPORTS


def ingest_report_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved report API pages into a single reports table, without deduplicating.

    Writes ``reports.csv``. Rejected pages are written to ``unusable_pages.parquet``.
    """
    decoded_pages = materialize(decode_pages(Inputs(spark, data_dir).report_pages))
    reports = explode_page_reports(decoded_pages)
    output = JobOutput(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(output.save_csv, REPORTS.name, reports),
            partial(output.save_table, "unusable_pages", unusable_pages(decoded_pages)),
        ],
    )
    return flatten_reports(reports)


def ingest_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved catalog responses into products and ingredients, numbered in download order.

    Writes ``products.csv``, ``ingredients.csv`` and ``unreadable_payloads.parquet``, and returns
    the union of products and ingredients.
    """
    catalog = decode_catalog(Inputs(spark, data_dir).catalog_payloads)
    output = JobOutput(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(
                output.save_csv,
                PRODUCTS.name,
                catalog.products.select(*PRODUCTS.columns),
            ),
            partial(
                output.save_csv,
                INGREDIENTS.name,
                catalog.ingredients.select(*INGREDIENTS.columns),
            ),
            partial(output.save_table, "unreadable_payloads", catalog.rejected),
        ],
    )
    return catalog.products.unionByName(catalog.ingredients, allowMissingColumns=True)


def load_report_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load report CSV files with differing headers into a single typed table.

    Reads from ``csv_dir`` if given, otherwise from the ``report_files`` table. Records with an
    invalid ID or too many fields are written to ``rejected_records.parquet``.
    """
    inputs = Inputs(spark, data_dir)
    records = materialize(
        read_csv_folder(spark, csv_dir)
        if csv_dir
        else split_report_files(inputs.report_files)
    )
    output = JobOutput(spark, output_dir)
    reports, _ = run_concurrently(
        spark,
        [
            partial(output.save_table, REPORTS.name, get_accepted_records(records)),
            partial(output.save_table, "rejected_records", rejected_records(records)),
        ],
    )
    return reports


def audit_report_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals reported by the API with the records received for each download."""
    return audit_downloads(Inputs(spark, data_dir).report_pages)


def report_pull_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's completion status and, if incomplete, its resume offset."""
    return find_resume_offsets(Inputs(spark, data_dir).report_pages)


def profile_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields returned by the report API to detect schema drift."""
    return profile_fields(Inputs(spark, data_dir).report_pages)
