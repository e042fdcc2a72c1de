"""Tests for the dashboard filters."""

import pytest

from shortfall.operators.scores import filter_scores, join_filter_settings
from shortfall.plans.dashboard import (
    dashboard_overview,
    dashboard_summaries,
    explore_scores,
)
from shortfall.plans.inputs import Inputs
from tests.support import (
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    drugs = [
        ("1", "ÉTHINYL", "A", 0.7004),
        ("2", "ETHANOL", "a", 0.9),
        ("10", None, None, 0.9),
        ("4", "éther", "A", None),
    ]
    saved_filters = [
        (1, None, None, 70),
        (2, "a{", None, None),
        (3, r"\p{Lu}TH", "A", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("dashboard"),
        published_scores=[
            dict(
                zip(
                    ("din", "brand_name", "atc_description", "risk_score"),
                    drug,
                    strict=True,
                )
            )
            for drug in drugs
        ],
        dashboard_filters=[
            dict(
                zip(
                    ("filter_id", "search_text", "selected_class", "min_risk"),
                    row,
                    strict=True,
                )
            )
            for row in saved_filters
        ],
    )


@pytest.mark.parametrize(
    ("controls", "dins"),
    [
        ({}, ["10", "2", "1"]),
        ({"search": "éth"}, ["1"]),
        ({"search": "."}, ["2", "1"]),
        ({"therapeutic_class": "a"}, ["2"]),
        ({"min_risk": 70.01}, ["10", "2"]),
        ({"search": "no such drug"}, []),
    ],
)
def test_filters_and_ranks_scores(spark, folder, controls, dins):
    assert collect_sorted_tuples(
        explore_scores(spark, folder, **controls), "position", "din"
    ) == list(enumerate(dins, start=1))


def test_display_titles(spark, folder):
    scores_df = explore_scores(spark, folder, display_titles=True)
    assert [(row["Drug"], row["Risk Score (%)"]) for row in scores_df.collect()] == [
        (None, 90),
        ("ETHANOL", 90),
        ("ÉTHINYL", 70),
    ]
    assert len(scores_df.columns) == 6


def test_invalid_regex_raises_in_ad_hoc_filter_and_matches_nothing_in_saved_filter(
    spark, folder
):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        explore_scores(spark, folder, search="(")
    summaries = collect_sorted_tuples(
        dashboard_summaries(spark, folder).drop("average_risk")
    )
    assert summaries == [(1, 3, "83.3%", 2), (2, 0, "—", 0), (3, 1, "70.0%", 0)]


def test_physical_plan_is_independent_of_filter_count(spark, awkward_dir):
    scores_df = Inputs(spark, awkward_dir).published_scores
    plans = []
    for filter_count in (24, 300):
        filter_exprs = (
            "id AS filter_id",
            "string(id) || '|' AS search_text",
            "'All' AS selected_class",
            "0 AS min_risk",
        )
        matched_df = join_filter_settings(
            scores_df, spark.range(filter_count).selectExpr(*filter_exprs)
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans.append(get_physical_plan(matched_df).partition("\n\n")[0])
        assert (
            matched_df.count()
            == filter_count * filter_scores(scores_df, search="|").count()
        )
    assert plans[0] == plans[1]


def test_overview_returns_summary_and_chart_rows_for_ad_hoc_filters(spark, folder):
    assert collect_sorted_tuples(
        dashboard_overview(spark, folder, min_risk=70, count=2)
    ) == [
        (0, 3, pytest.approx(250 / 3), "83.3%", 2, None, None, None),
        (1, None, None, None, None, "10", None, 90),
        (2, None, None, None, None, "2", "ETHANOL", 90),
    ]
    assert collect_sorted_tuples(
        dashboard_overview(spark, folder, search="no such drug")
    ) == [(0, 0, None, "—", 0, *[None] * 3)]
