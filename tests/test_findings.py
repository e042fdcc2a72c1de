"""Tests for class over-representation, advance notice and supply timelines, on inputs small enough to check by hand."""

from shortfall.plans.insights import class_over_representation, shortage_advance_notice
from shortfall.plans.supply import ingredient_supply_timeline
from tests.support import (
    make_ingredients,
    make_product,
    make_report,
    utc,
    collect_sorted_tuples,
    write_tables,
)


def test_shortages_are_attributed_to_first_non_null_class_per_drug(spark, tmp_path):
    rows = [
        (1, "1", None),
        (2, "01", "A"),
        (2, "01", "A"),
        (3, "1", "B"),
        (4, "2", "B"),
        (5, "3", None),
        (6, "", "A"),
    ]
    reports = [make_report(id, din, atc_description=name) for id, din, name in rows]
    reports += [
        make_report(id, str(id), label="discontinuance", atc_description=name)
        for id, name in [(7, "B"), (8, "C")]
    ]
    assert collect_sorted_tuples(
        class_over_representation(spark, write_tables(tmp_path, reports=reports))
    ) == [
        ("A", 1, 3, 0.25, 0.75, 3.0),
        ("B", 2, 1, 0.5, 0.25, 0.5),
        ("C", 1, 0, 0.25, 0.0, 0.0),
    ]


def test_advance_notice_is_time_from_filing_to_start(spark, tmp_path):
    filing_times = {
        1: utc(2024, 3, 1),
        2: utc(2024, 3, 9, 12),
        3: utc(2024, 3, 11),
        4: utc(2024, 4, 1),
        5: None,
        9: None,
    }
    data_dir = write_tables(
        tmp_path,
        reports=[
            make_report(id, None, "2024-03-11", tier_3=id == 6 or None)
            for id in (1, 1, 2, 3, 4, 5, 6)
        ],
        report_filings=[
            {"id": id, "filed_at": filed_at} for id, filed_at in filing_times.items()
        ],
    )
    assert collect_sorted_tuples(shortage_advance_notice(spark, data_dir)) == [
        (2024, False, 5, 4, 2, 0.5, 0.75),
        (2024, True, 1, 0, 0, None, None),
    ]


def test_supply_interval_ends_only_when_manufacturer_count_changes(spark, tmp_path):
    year_starts = {None: None} | {
        offset: utc(2000 + offset, 1, 1) for offset in range(10)
    }
    periods = [(1, 1, 4), (2, 2, 5), (3, 5, None), (1, 7, 8), (4, 6, 6)]
    data_dir = write_tables(
        tmp_path,
        products=[
            make_product(code, None, name)
            for code, name in enumerate(["Elm", "Acme", "Acme", "Birch", "Fir", None])
        ],
        ingredients=make_ingredients(
            *((code, "ALPHA") for code in (1, 1, 2, 3, 4, 5)), (0, "BETA"), (9, "GAMMA")
        ),
        market_periods=[
            {
                "drug_code": code,
                "entered_at": year_starts[start],
                "left_at": year_starts[end],
            }
            for code, start, end in periods
        ],
    )
    assert collect_sorted_tuples(ingredient_supply_timeline(spark, data_dir)) == [
        ("ALPHA", 1, None, year_starts[1], 0),
        ("ALPHA", 2, year_starts[1], year_starts[7], 1),
        ("ALPHA", 3, year_starts[7], year_starts[8], 2),
        ("ALPHA", 4, year_starts[8], None, 1),
        ("BETA", 1, None, None, 1),
        ("GAMMA", 1, None, None, 0),
    ]
