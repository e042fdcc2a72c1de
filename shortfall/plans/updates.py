"""Incremental jobs that apply report updates to stored tables without a full download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shortfall.operators.reports import (
    deduplicate_reports,
    flatten_reports,
    parse_reports,
)
from shortfall.operators.versions import (
    TRACKED_COLUMNS,
    VERSION_ORDER,
    union_report_versions,
    as_base_versions,
    drug_figures,
    compute_drug_metric_changes,
    build_state_history,
    get_effective_updates,
)
from shortfall.plans.inputs import Inputs
from shortfall.runtime import materialize
from shortfall.sources.output import JobOutput
from shortfall.sources.versioned import DELETED_COLUMN, VersionedTable


def upsert_report_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert report updates into the ``reports`` table and return its contents.

    The first run in an output directory bootstraps the table from the full download. Each run writes
    only versions that supersede the stored ones, so the upsert is idempotent and independent of
    arrival order and batching.
    """
    inputs = Inputs(spark, data_dir)
    updates = flatten_reports(inputs.report_updates).drop("received_at")
    column_types = dict(updates.drop("update_id").dtypes) | {
        "update_id": "bigint",
        "outcome": "string",
    }
    table = VersionedTable(
        spark, JobOutput(spark, output_dir).path("reports"), column_types, ["id"]
    )
    if table.latest_version() is None:
        table.replace(
            as_base_versions(flatten_reports(inputs.reports).distinct()).withColumn(
                "outcome", lit("kept")
            )
        )

    outcome = expr(
        "if(previous IS NULL OR previous.outcome = 'inserted', 'inserted', 'updated')"
    )
    table.merge(
        get_effective_updates(updates, table.read(), "outcome").withColumn(
            "outcome", outcome
        )
    )
    return table.read()


def refresh_drug_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``drug_history`` table and return the added, changed and removed drugs.

    The first run in an output directory bootstraps the table from the full download. Only drugs
    affected by an update are re-aggregated, and rerunning with the same updates is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, output_dir)
    columns = (*VERSION_ORDER, "din", "report_type", "tier_3", "resolved", "start_time")
    updates = parse_reports(inputs.report_updates, "id", *columns)
    reports_table = VersionedTable(
        spark, output.path("counted_reports"), dict(updates.dtypes), ["id"]
    )
    metrics_table = VersionedTable(
        spark, output.path("drug_history"), dict(drug_figures(updates).dtypes), ["din"]
    )

    # The metrics table is written last, so its latest version is the last one committed to both tables.
    if metrics_table.latest_version() is None:
        reports_table.replace(
            deduplicate_reports(as_base_versions(inputs.reports), *columns), 0
        )
        metrics_table.replace(drug_figures(reports_table.read(0)), 0)
    version = metrics_table.latest_version()

    effective_updates = materialize(
        get_effective_updates(updates, reports_table.read(version), "din")
    )
    reports_table.merge(effective_updates, version + 1)
    changes = materialize(
        compute_drug_metric_changes(
            metrics_table.read(version),
            reports_table.read(version + 1),
            effective_updates,
        )
    )
    metrics_table.merge(changes, version + 1)
    return changes.drop(DELETED_COLUMN)


def report_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each report's state history with validity intervals (SCD Type 2) and write ``report_history.parquet``."""
    inputs = Inputs(spark, data_dir)
    history = build_state_history(
        union_report_versions(inputs.reports, inputs.report_updates, *TRACKED_COLUMNS)
    )
    return JobOutput(spark, output_dir).save_table("report_history", history)
