"""Tests for market concentration and manufacturer counts at shortage start, using hand-computed results."""

import pytest

from shortfall.plans.supply import ingredient_concentration, makers_at_shortage_start
from tests.support import (
    make_ingredients,
    make_product,
    make_report,
    utc,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables where Alpha always markets three salt products and Beta one with salt and iron from 2020 to 2022."""
    start_dates = ["2019-12-31T23:59:59Z", "2020-01-01", "2022-01-01", None]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        products=[
            *(make_product(code, str(code), "Alpha") for code in (1, 2, 3)),
            make_product(4, "4", "Beta"),
            make_product(5, "5"),
        ],
        ingredients=make_ingredients(
            *((code, "salt") for code in (1, 1, 2, 3, 4, 5)), (4, "iron")
        ),
        market_periods=[
            {"drug_code": 4, "entered_at": utc(2020, 1, 1), "left_at": utc(2022, 1, 1)}
        ]
        * 2,
        reports=[
            *(make_report(id, "01", start) for id, start in enumerate(start_dates)),
            make_report(9, "99", "2021-01-01"),
        ]
        * 2,
    )


def test_concentration_counts_each_marketed_product_once(spark, folder):
    assert collect_sorted_tuples(
        ingredient_concentration(spark, folder, utc(2020, 1, 1))
    ) == [
        ("iron", 1, 1, "Beta", 1.0, 1.0),
        ("salt", 4, 2, "Alpha", 0.75, 0.625),
    ]


def test_manufacturer_count_includes_changes_at_exact_start_time(spark, folder):
    manufacturer_counts = collect_sorted_tuples(
        makers_at_shortage_start(spark, folder),
        "id",
        "makers_before",
        "makers_at_start",
    )
    assert manufacturer_counts == [(0, 1, 1), (1, 1, 2), (2, 2, 1)]
