"""End-to-end tests from join to training set, using a catalog and eight reports small enough to verify by hand."""

from datetime import datetime

import pytest

from shortfall.model.inputs import Design
from shortfall.operators.features import DrugHistories, Period
from shortfall.operators.reports import DEFAULT_CUTOFF, split_by_time, parse_reports
from shortfall.plans.catalog import drug_dimension, manufacturer_counts
from shortfall.plans.cleaning import combined_reports
from shortfall.plans.inputs import Inputs
from tests.support import (
    make_ingredients,
    make_product,
    make_report,
    collect_sorted_tuples,
    write_tables,
)


def make_drug_report(
    report_id, din, label, brand, atc, start_date, anticipated_date, resolved, tier_3
):
    drug_fields = {"en_drug_brand_name": brand, "atc_description": atc}
    return make_report(
        report_id,
        din,
        start_date,
        label=label,
        anticipated_start_date=anticipated_date,
        resolved=resolved,
        tier_3=tier_3,
        **drug_fields
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        products=[
            make_product(1, "00000101", "Acme"),
            make_product(3, "00000102", "Cedar", "Veterinary"),
            make_product(2, "00000102", "Birch"),
            make_product(4, "Not Applicable"),
            make_product(5, "00000105", "Acme"),
        ],
        ingredients=make_ingredients(
            (1, None),
            (1, "ALPHA"),
            (1, "BETA"),
            (2, "BETA"),
            (3, "BETA"),
            (4, "GAMMA"),
            (9, "ALPHA"),
            (2, "ALPHA"),
        ),
        reports=[
            make_drug_report(
                1, "00000101", "shortage", None, None, "2023-06-01", None, True, True
            ),
            make_drug_report(
                2,
                "101.0",
                "shortage",
                "AXA",
                "STATINS",
                "2023-12-31T00:00:00-05:00",
                None,
                False,
                None,
            ),
            make_drug_report(
                3,
                "101",
                "discontinuance",
                "AXA",
                "STATINS",
                "2023-12-31T19:00:00-05:00",
                None,
                None,
                False,
            ),
            make_drug_report(
                4,
                "102",
                "discontinuance",
                "BEX",
                "STATINS",
                "unknown",
                "2023-12-01",
                None,
                None,
            ),
            make_drug_report(
                5, "105", None, "COR", "OPIOIDS", "2023-12-22", None, True, False
            ),
            make_drug_report(
                6, None, "shortage", "DOV", "STATINS", "2023-01-01", None, True, False
            ),
            make_drug_report(
                7, "777", "shortage", "ELM", "OPIOIDS", None, None, False, False
            ),
            make_drug_report(
                8, "888", "shortage", "FIR", "OPIOIDS", None, "2024-01-31", False, True
            ),
        ],
    )


@pytest.fixture(scope="module")
def histories(spark, folder):
    inputs = Inputs(spark, folder)
    return DrugHistories(
        inputs.reports,
        inputs.dimension,
        with_current=True,
        with_names=True,
        class_count=1,
    )


def test_manufacturer_counts_include_non_primary_ingredients(spark, folder):
    assert collect_sorted_tuples(manufacturer_counts(spark, folder)) == [
        ("ALPHA", 2, 2),
        ("BETA", 3, 3),
        ("GAMMA", 1, 0),
    ]


def test_drug_dimension_keeps_first_product_per_din(spark, folder):
    assert collect_sorted_tuples(drug_dimension(spark, folder)) == [
        ("101", 1, "Acme", "Human", "ALPHA", 2),
        ("102", 2, "Birch", "Human", "BETA", 3),
        ("105", 5, "Acme", "Human", None, None),
    ]


@pytest.mark.parametrize(
    ("match_null_din", "without_din"), [(False, None), (True, "GAMMA")]
)
def test_null_din_matches_only_when_enabled(spark, folder, match_null_din, without_din):
    combined_df = combined_reports(spark, folder, match_null_din=match_null_din)
    expected_ingredients = [
        "ALPHA",
        "ALPHA",
        "ALPHA",
        "BETA",
        None,
        without_din,
        None,
        None,
    ]
    assert collect_sorted_tuples(combined_df, "id", "primary_ingredient") == list(
        enumerate(expected_ingredients, start=1)
    )


def test_time_split_assigns_cutoff_to_later_period_and_drops_undated_reports(
    spark, folder
):
    before_df, after_df = split_by_time(
        parse_reports(Inputs(spark, folder).reports, "id", "start_time"), DEFAULT_CUTOFF
    )
    assert collect_sorted_tuples(before_df, "id") == [(1,), (2,), (4,), (5,), (6,)]
    assert collect_sorted_tuples(after_df, "id") == [(3,), (8,)]


def test_training_set(histories):
    training_set = histories.training()
    assert training_set.classes == ("STATINS",)
    assert collect_sorted_tuples(training_set.rows.drop("most_recent_date")) == [
        ("101", 2, 0, 1, 2.0, 0.5, "OTHER", "AXA", "STATINS", 0.0, 1),
        ("102", 0, 1, 0, 3.0, 0.0, "STATINS", "BEX", "STATINS", 31.0, 0),
        ("105", 0, 0, 0, 2.5, 1.0, "OTHER", "COR", "OPIOIDS", 10.0, 0),
    ]


def test_class_weights_are_balanced(histories):
    training_df = histories.training().rows
    assert collect_sorted_tuples(
        training_df, "label", Design.measure(training_df).weight()
    ) == [(0, 0.75), (0, 0.75), (1, 1.5)]


def test_current_recency_is_relative_to_latest_start_and_imputes_median_for_nulls(
    histories,
):
    recency = collect_sorted_tuples(
        histories.current(histories.classes()), "din", "days_since_last_shortage"
    )
    assert recency == [("101", 30), ("102", 61), ("105", 40), ("777", 35), ("888", 0)]


def test_rejects_timezone_naive_cutoff(spark, folder):
    inputs = Inputs(spark, folder)
    with pytest.raises(ValueError, match="time zone"):
        DrugHistories(inputs.reports, inputs.dimension, [Period(datetime(2024, 1, 1))])
