"""Tests for the refresh pipeline from saved API responses to published scores, including resuming after failure."""

import logging
from pathlib import Path

import pytest

from shortfall.model.inputs import SingleLabelError
from shortfall.model.risk_model import RiskModel
from shortfall.plans.inputs import Inputs
from shortfall.plans.refresh import refresh_from_downloads
from shortfall.sources.schemas import PUBLISHED_SCORES
from shortfall.sources.versioned import open_score_table
from tests import exact_model
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    project_columns,
    collect_rows,
    utc,
    collect_sorted_tuples,
    write_part,
    write_tables,
)


def expected_scores(data_dir, temp_dir):
    """Stage the responses as tables with surrogate keys in download order and score them with the reference model."""
    records = [
        row
        for row in run_sql_definition(data_dir, "ingest_report_pages")
        if row["id"] is not None
    ]
    records.sort(key=lambda row: (row["id"], row["page_id"], row["position"]))
    catalog = run_sql_definition(data_dir, "ingest_catalog")
    products = [row for row in catalog if row["endpoint"] == "drugproduct"]
    staging_dir = write_tables(
        temp_dir,
        reports=[
            row | {"id": index, "type": repr({"label": row["report_type"]})}
            for index, row in enumerate(records)
        ],
        products=[row | {"drug_code": row["seq"]} for row in products],
        ingredients=[
            row | {"drug_code": product["seq"]}
            for row in catalog
            for product in products
            if row["endpoint"] == "activeingredient"
            and row["drug_code"] == product["drug_code"] is not None
        ],
    )
    current_features = run_sql_definition(staging_dir, "current_drug_features")
    scores = exact_model.fit(run_sql_definition(staging_dir, "training_set")).scores(
        current_features
    )
    scored = [
        row | {"risk_score": float(score)}
        for row, score in zip(current_features, scores, strict=True)
    ]
    return project_columns(scored, PUBLISHED_SCORES.columns)


def test_scores_from_sample_responses_match_reference(spark, medium_dir, tmp_path):
    assert_same_rows(
        collect_rows(refresh_from_downloads(spark, medium_dir)),
        expected_scores(medium_dir, tmp_path),
        1e-4,
    )


def test_failed_refresh_preserves_previous_scores_and_resumes(
    spark, tmp_path, monkeypatch, caplog
):
    tables = generate_edge_case_tables(seed=1)
    pages = tables["report_pages"]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", **tables | {"report_pages": pages[:60]})
    previous_scores = collect_sorted_tuples(
        refresh_from_downloads(spark, data_dir, output_dir)
    )

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    write_part(data_dir, "report_pages", pages[60:], "part-1")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(RiskModel, "score", simulate_failure)
        refresh_from_downloads(spark, data_dir, output_dir)
    assert (
        collect_sorted_tuples(Inputs(spark, output_dir).published_scores)
        == previous_scores
    )

    completed_files = set(Path(output_dir).glob("runs/*/*/part-*"))
    with caplog.at_level(logging.INFO, "shortfall"):
        resumed_df = refresh_from_downloads(spark, data_dir, output_dir)
    changed_files = completed_files ^ set(Path(output_dir).glob("runs/*/*/part-*"))
    assert {path.parent.name for path in changed_files} == {"published_scores.parquet"}
    assert_same_rows(
        collect_rows(resumed_df), expected_scores(data_dir, tmp_path / "plain"), 1e-4
    )
    for name in (
        "reports",
        "products",
        "ingredients",
        "combined",
        "saved_model",
        "published_scores",
    ):
        assert f"/{name}.parquet" in caplog.text


def test_nothing_is_published_without_both_labels(spark, awkward_dir, tmp_path):
    with pytest.raises(SingleLabelError):
        refresh_from_downloads(
            spark, awkward_dir, str(tmp_path), cutoff=utc(2100, 1, 1)
        )
    assert open_score_table(spark, str(tmp_path)).latest_version() is None
