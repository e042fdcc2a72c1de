"""Tests that on empty input each job returns its fixed row count (zero by default) or raises SingleLabelError."""

import pytest

from shortfall.jobs import JOBS
from shortfall.model.inputs import SingleLabelError

FIXED_ROW_COUNTS = {
    "approx_drugs_affected": 1,
    "approx_feature_quantiles": 30,
    "backtest_risk_model": 3,
    "dashboard_class_options": 1,
    "dashboard_overview": 1,
    "example_overview": 1,
    "feature_ablation": 8,
    "feature_correlations": 21,
    "feature_drift": 6,
    "holdout_evaluation": 1,
    "published_score_auc": 1,
    "published_score_metrics": 1,
    "recurrence_rate": 1,
    "risk_threshold_sweep": 101,
    "shortage_seasonality": 12,
    "table_row_counts": 4,
    "tune_model_penalty": 5,
}
JOBS_REQUIRING_BOTH_LABELS = {
    "challenger_risk_model",
    "feature_importance",
    "new_shortage_forecast",
    "refresh_from_downloads",
    "risk_scores",
    "train_risk_model",
}


@pytest.mark.usefixtures("scalable_plans_only")
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, empty_dir):
        return empty_dir

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, job_results, name):
        if name in JOBS_REQUIRING_BOTH_LABELS:
            with pytest.raises(SingleLabelError):
                job_results[name].result()
        else:
            assert job_results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
