"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shortfall.operators.statistics import (
    estimate_distinct_cube,
    estimate_frequent_values,
)
from shortfall.plans import estimates
from tests.support import run_sql_definition, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_manufacturer_estimates(spark, folder):
    exact = {
        row["ingredient_name"]: row["manufacturer_count"]
        for row in run_sql_definition(folder, "manufacturer_counts")
    }
    assert dict(
        collect_sorted_tuples(estimates.approx_manufacturer_counts(spark, folder))
    ) == pytest.approx(exact, rel=0.03)


def test_drug_estimates_with_subtotals(spark, folder):
    dins_by_group = defaultdict(set)
    for row in run_sql_definition(folder, "shortages"):
        if None not in (row["din"], row["start_time"], row["atc_description"]):
            for atc_description in (row["atc_description"], None):
                for year in (row["start_time"].year, None):
                    dins_by_group[atc_description, year].add(row["din"])
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(estimates.approx_drugs_affected(spark, folder))
    }
    assert estimated == pytest.approx(
        {group: len(dins) for group, dins in dins_by_group.items()}, rel=0.03
    )


def test_quantile_estimates_are_observed_values_within_rank_error(spark, folder):
    features = run_sql_definition(folder, "current_drug_features")
    estimated = collect_sorted_tuples(estimates.approx_feature_quantiles(spark, folder))
    assert len(estimated) == 30
    for feature, percentile, estimate in estimated:
        values = np.array([row[feature] for row in features])
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * len(
            values
        ) - 1


def test_frequent_values(spark, folder):
    reports = run_sql_definition(folder, "report_rows")
    columns = {"din": "din", "company": "company_name", "class": "atc_description"}
    exact = Counter(
        (name, row[column])
        for row in reports
        for name, column in columns.items()
        if row[column] is not None
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(estimates.approx_most_reported(spark, folder))
    }
    assert {
        value for value, count in exact.items() if count >= 0.005 * len(reports)
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert exact[value] >= 0.004 * len(reports) and abs(
            estimate - exact[value]
        ) <= 0.001 * len(reports)


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id % 2 AS half",
        "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 251 = 1 THEN 'out' ELSE string(id) END AS value",
    )
    assert collect_sorted_tuples(
        estimate_frequent_values(df, {"any": "value"}, 0.0045)
    ) == [("any", "in", pytest.approx(2_000, abs=400))]
    estimated = dict(
        collect_sorted_tuples(estimate_distinct_cube(df, ["half"], "value", "estimate"))
    )
    assert estimated[None] == pytest.approx(
        df.select("value").distinct().count(), rel=0.03
    )


def test_low_min_share_returns_all_values_or_raises(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr("string(id % 20000) AS value")
    assert estimate_frequent_values(df, {"any": "value"}, 0.000046).count() == 20_000
    with pytest.raises(ValueError, match="min_share"):
        estimate_frequent_values(df, {"any": "value"}, 0.00004)
