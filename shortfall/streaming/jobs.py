"""Streaming job entry points.

Each job processes the files available in the data directory, then stops and returns its table.
Rerunning with the same ``output_dir`` resumes from the checkpoint and processes only new files.
With ``poll_seconds``, the job keeps polling for files instead, using the catalogue, model and
published scores loaded at startup.

No job uses a watermark, because report versions can arrive years late and must still be processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shortfall.functions.numbers import HIGH_RISK_PERCENT
from shortfall.functions.times import MICROS_PER_DAY, utc_week_start
from shortfall.operators.catalog import enrich_reports
from shortfall.operators.features import history_features, with_manufacturers
from shortfall.operators.joins import lookup
from shortfall.operators.reports import IS_SHORTAGE, flatten_reports, parse_reports
from shortfall.operators.scores import with_risk_percent
from shortfall.operators.versions import get_effective_updates
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently, materialize
from shortfall.sources.responses import decode_pages
from shortfall.sources.schemas import (
    NESTED_FIELDS,
    REPORT_FIELDS,
    REPORT_PAGES,
    REPORT_UPDATES,
    to_struct_ddl,
)
from shortfall.sources.tables import stream_table
from shortfall.sources.versioned import open_score_table
from shortfall.streaming.history import LiveHistory, select_history_columns
from shortfall.streaming.runner import INITIAL_VERSION, StreamRun

LATE_AFTER_DAYS = 7

# Maps each weekly metric to the SQL predicate an update must satisfy to be counted.
DELIVERY_COUNTS = {
    "deliveries": "true",
    "shortage_deliveries": IS_SHORTAGE,
    "tier3_deliveries": "tier_3",
    "late_deliveries": f"unix_micros(received_at) - unix_micros(updated_at) > {LATE_AFTER_DAYS * MICROS_PER_DAY}",
}

# Report fields stored in the current reports table.
_CURRENT_FIELDS = (
    "id",
    "din",
    "en_drug_brand_name",
    "atc_description",
    "type",
    "status",
    "anticipated_start_date",
    "actual_start_date",
    "actual_end_date",
    "resolved",
    "tier_3",
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest report pages, maintaining each report's most recently fetched values and occurrence count.

    Rejected pages are written to the ``unusable_pages`` table. They go through the same
    aggregation, keyed by page id, so that every page is read and decoded only once.
    """
    record_schema = to_struct_ddl(
        {name: (REPORT_FIELDS | NESTED_FIELDS)[name] for name in _CURRENT_FIELDS}
    )
    latest_records = (
        decode_pages(
            stream_table(spark, data_dir, REPORT_PAGES, files_per_batch), record_schema
        )
        .selectExpr(
            "page_id", "cause", "posexplode_outer(page.data) AS (position, report)"
        )
        .where("report.id IS NOT NULL OR cause IS NOT NULL")
        .groupBy("cause", expr("if(cause IS NULL, report.id, page_id) AS key"))
        .agg(
            expr("max(page_id) AS page_id"),
            expr("count(*) AS times_seen"),
            expr("max_by(report, (page_id, position)) AS report"),
        )
    )

    def extract_reports(df: DataFrame) -> DataFrame:
        fields = (f"report.{name}" for name in _CURRENT_FIELDS[1:])
        return flatten_reports(
            df.where("cause IS NULL").selectExpr(
                "report.id", "page_id", "times_seen", *fields
            )
        )

    run = StreamRun(spark, output_dir, poll_seconds)
    reports_table = run.table("reports", extract_reports(latest_records), ["id"])
    rejected_table = run.table(
        "unusable_pages", latest_records.select("page_id", "cause"), ["page_id"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        changes = materialize(batch)
        rejected_table.merge(changes.where("cause IS NOT NULL"), version)
        reports_table.merge(extract_reports(changes), version)

    run.consume(latest_records, process_batch)
    return reports_table.read()


def stream_combined_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each streamed report, enriched with drug attributes from the catalogue."""
    report_versions = parse_reports(
        stream_table(spark, data_dir, REPORT_UPDATES, files_per_batch),
        *(
            "id",
            "update_id",
            "updated_at",
            "din",
            "report_type",
            "status",
            "start_time",
            "resolved",
            "tier_3",
        ),
    )
    dimension = materialize(Inputs(spark, data_dir).dimension)
    run = StreamRun(spark, output_dir, poll_seconds)
    combined_table = run.table(
        "combined", enrich_reports(report_versions, dimension), ["id"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        combined_table.merge(
            enrich_reports(
                get_effective_updates(batch, combined_table.read(version - 1)),
                dimension,
            ),
            version,
        )

    run.consume(report_versions, process_batch)
    return combined_table.read().drop("updated_at")


def stream_drug_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update each drug's history metrics, retracting values superseded by corrections."""
    report_versions = select_history_columns(
        stream_table(spark, data_dir, REPORT_UPDATES, files_per_batch)
    )
    run = StreamRun(spark, output_dir, poll_seconds)
    history = LiveHistory(run, report_versions)
    run.consume(report_versions, history.apply)
    return (
        history.drugs.read()
        .where("din IS NOT NULL")
        .drop("first_report_class", "brand_name", "atc_description")
    )


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count report updates per week and drug class, including how many arrived more than a week late.

    Updates are deduplicated against the ``counted_updates`` table because ``dropDuplicates`` would shuffle
    all copies of an update to one task. Update ids increase, so a batch can skip that table's older files.
    """
    updates = stream_table(spark, data_dir, REPORT_UPDATES, files_per_batch).where(
        "updated_at IS NOT NULL"
    )
    keys = ["week_start", "atc_description"]
    deliveries = (
        parse_reports(
            updates,
            "update_id",
            "received_at",
            "updated_at",
            "atc_description",
            "report_type",
            "tier_3",
        )
        .withColumn("week_start", utc_week_start("updated_at"))
        .selectExpr(
            "update_id",
            *keys,
            *(
                f"bigint(({predicate}) IS TRUE) AS {name}"
                for name, predicate in DELIVERY_COUNTS.items()
            ),
        )
    )
    run = StreamRun(spark, output_dir, poll_seconds)
    seen_ids_table = run.table(
        "counted_updates", deliveries.select("update_id"), ["update_id"]
    )
    weekly_table = run.table("weekly_activity", deliveries.drop("update_id"), keys)

    def process_batch(batch: DataFrame, version: int) -> None:
        deduplicated = materialize(batch.distinct())
        seen_ids = seen_ids_table.read(version - 1).where(
            col("update_id") >= deduplicated.agg(F.min("update_id")).first()[0]
        )
        new_updates = deduplicated.join(seen_ids, "update_id", "left_anti")
        affected_keys = deduplicated.select(*keys).distinct()
        previous_counts = lookup(
            weekly_table.read(version - 1),
            affected_keys,
            keys,
            "left_semi",
            match_nulls=True,
        )
        grouped_counts = previous_counts.unionByName(
            new_updates.drop("update_id")
        ).groupBy(*keys)
        seen_ids_table.merge(new_updates, version)
        weekly_table.merge(
            grouped_counts.agg(
                *(expr(f"sum({name}) AS {name}") for name in DELIVERY_COUNTS)
            ),
            version,
        )

    run.consume(deliveries, process_batch)
    return weekly_table.read()


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Emit one alert per report and drug when a drug with a high published risk score has an unresolved shortage."""
    updates = stream_table(spark, data_dir, REPORT_UPDATES, files_per_batch)
    unresolved = updates.where("resolved IS NOT TRUE AND avoided IS NOT TRUE")
    open_shortages = (
        parse_reports(unresolved, "id", "din", "report_type")
        .where(IS_SHORTAGE)
        .drop("report_type")
    )
    high_risk_drugs = (
        with_risk_percent(Inputs(spark, data_dir).published_scores)
        .where(f"risk_percent > {HIGH_RISK_PERCENT}")
        .select("din", "brand_name", "risk_percent")
    )
    run = StreamRun(spark, output_dir, poll_seconds)
    alerts_table = run.table(
        "alerts", lookup(open_shortages, high_risk_drugs, ["din"]), ["id", "din"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        candidates = lookup(batch.distinct(), high_risk_drugs, ["din"], "inner")
        alerts_table.merge(
            candidates.join(
                alerts_table.read(version - 1), alerts_table.keys, "left_anti"
            ),
            version,
        )

    run.consume(open_shortages, process_batch)
    return alerts_table.read()


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score drugs with the saved model, bootstrapping from the full snapshot and refreshing as updates arrive.

    History is updated only for affected drugs. All drugs are then rescored, because every score depends
    on the global latest start time and medians, and ``published_scores`` is fully overwritten.
    """
    inputs = Inputs(spark, data_dir)
    report_versions = select_history_columns(
        stream_table(spark, data_dir, REPORT_UPDATES, files_per_batch)
    )
    run = StreamRun(spark, output_dir, poll_seconds)
    history = LiveHistory(run, report_versions)
    scores_table = open_score_table(spark, run.folder)
    model, dimension = run_concurrently(
        spark, [lambda: inputs.saved_model, lambda: materialize(inputs.dimension)]
    )

    def publish_scores(version: int) -> None:
        drugs = materialize(with_manufacturers(history.drugs.read(version), dimension))
        scores_table.replace(
            model.score(history_features(drugs, model.classes)), version
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        history.apply(batch, version)
        publish_scores(version)

    if scores_table.latest_version() is None:
        history.load(inputs.reports)
        publish_scores(INITIAL_VERSION)
    run.consume(report_versions, process_batch)
    return scores_table.read().select(
        "din", "prior_shortage_count", "days_since_last_shortage", "risk_score"
    )
