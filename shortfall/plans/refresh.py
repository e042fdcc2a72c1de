"""Resumable end-to-end refresh pipeline, from saved API responses to published scores."""

from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shortfall.model.risk_model import RiskModel
from shortfall.model.training import train_model
from shortfall.operators.catalog import (
    COMBINED_REPORT_COLUMNS,
    build_dimension,
    enrich_reports,
)
from shortfall.operators.features import DrugHistories, Period
from shortfall.operators.reports import DEFAULT_CUTOFF, parse_reports
from shortfall.plans.inputs import Inputs
from shortfall.runtime import run_concurrently, materialize, new_run_path
from shortfall.sources import folders
from shortfall.sources.output import JobOutput
from shortfall.sources.responses import (
    decode_catalog,
    decode_pages,
    explode_page_reports,
    unusable_pages,
)
from shortfall.sources.schemas import (
    CATALOG_PAYLOADS,
    PUBLISHED_SCORES,
    REPORT_PAGES,
    SAVED_MODEL,
)
from shortfall.sources.versioned import open_score_table

# Duplicates of a report may differ across pages, so use the download position as a tiebreaker.
REPORT_ORDER = ("id", "page_id", "position")


def refresh_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run the ingest, combine, train and score stages on saved responses and publish the scores.

    Each stage writes its tables to ``runs/<id>``, where the ID is derived from the cutoff and a
    fingerprint of the input files. A rerun on the same input reuses completed tables. The
    ``published_scores`` table is replaced only after all new scores are written.
    """
    output_dir = output_dir or new_run_path(spark)
    fingerprint = folders.fingerprint_files(
        spark, data_dir, f"{{{REPORT_PAGES.name},{CATALOG_PAYLOADS.name}}}*"
    )
    run = JobOutput(
        spark, f"{output_dir}/runs/{cutoff.astimezone(UTC):%Y%m%dT%H%M%S}-{fingerprint}"
    )
    inputs = Inputs(spark, data_dir)

    reports, dimension = run_concurrently(
        spark,
        [
            partial(stage, run, inputs)
            for stage in (_load_or_build_reports, _load_or_build_dimension)
        ],
    )
    _, scores = run_concurrently(
        spark,
        [
            partial(_combined, run, reports, dimension),
            partial(_load_or_build_scores, run, reports, dimension, cutoff),
        ],
    )
    score_table = open_score_table(spark, output_dir)
    score_table.replace(scores)
    return score_table.read()


def _load_or_build_reports(run: JobOutput, inputs: Inputs) -> DataFrame:
    get_decoded_pages = cache(lambda: materialize(decode_pages(inputs.report_pages)))
    run.resume_table("unusable_pages", lambda: unusable_pages(get_decoded_pages()))
    return run.resume_table(
        "reports", lambda: explode_page_reports(get_decoded_pages())
    ).where("id IS NOT NULL")


def _load_or_build_dimension(run: JobOutput, inputs: Inputs) -> DataFrame:
    get_catalog = cache(lambda: decode_catalog(inputs.catalog_payloads))
    run.resume_table("unreadable_payloads", lambda: get_catalog().rejected)
    products = run.resume_table("products", lambda: get_catalog().products)
    ingredients = run.resume_table("ingredients", lambda: get_catalog().ingredients)
    dimension = build_dimension(
        _deduplicate_keep_first(
            products, "drug_identification_number", "company_name", "class_name"
        ),
        _deduplicate_keep_first(ingredients, "ingredient_name"),
    )
    return run.resume_table("drug_dimension", lambda: dimension)


def _deduplicate_keep_first(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``drug_code`` and ``columns``, keeping the lowest ``seq``.

    Responses can be repeated, and duplicate keys on both sides of a join would cause fan-out.
    """
    return df.groupBy("drug_code", *columns).agg(expr("min(seq) AS seq"))


def _combined(run: JobOutput, reports: DataFrame, dimension: DataFrame) -> DataFrame:
    parsed_reports = parse_reports(
        reports, "page_id", "position", *COMBINED_REPORT_COLUMNS
    )
    return run.resume_table(
        "combined", lambda: enrich_reports(parsed_reports, dimension)
    )


def _load_or_build_scores(
    run: JobOutput, reports: DataFrame, dimension: DataFrame, cutoff: datetime
) -> DataFrame:
    @cache
    def get_histories() -> DrugHistories:
        return DrugHistories(
            reports, dimension, [Period(cutoff)], with_current=True, order=REPORT_ORDER
        )

    model_df = run.resume_table(
        SAVED_MODEL.name,
        lambda: train_model(get_histories().training()).to_table(run.spark),
    )

    def compute_scores() -> DataFrame:
        model = RiskModel.from_table(model_df)
        return model.score(get_histories().current(model.classes)).select(
            *PUBLISHED_SCORES.columns
        )

    return run.resume_table(PUBLISHED_SCORES.name, compute_scores)
