"""Tests for resolving company name variants to a canonical name."""

import pytest

from shortfall.plans.catalog import resolve_company_names, resolved_manufacturer_counts
from tests.support import (
    make_ingredients,
    make_product,
    make_report,
    read_parquet_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    manufacturers = ["ACME INC", "ACME INC", "Acme Inc.", "BIRCH LTD", None]
    report_companies = [
        (1, " acme  inc"),
        (1, " acme  inc"),
        (1, " acme  inc"),
        (2, "Birch Limited"),
        (3, "CEDAR"),
        (4, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("companies"),
        products=[
            make_product(code, str(code), name)
            for code, name in enumerate(manufacturers)
        ],
        ingredients=make_ingredients(
            (0, "SOLE"),
            (1, "SOLE"),
            (2, "SOLE"),
            (2, "SHARED"),
            (3, "SHARED"),
            (4, "NO MAKER"),
        ),
        reports=[
            make_report(id, "1", company_name=name) for id, name in report_companies
        ],
    )


def test_most_frequent_variant_is_canonical_and_duplicate_reports_count_once(
    spark, folder
):
    assert collect_sorted_tuples(
        resolve_company_names(spark, folder).drop("company_key")
    ) == [
        (" acme  inc", "ACME INC", 3, 0, 1),
        ("ACME INC", "ACME INC", 3, 2, 0),
        ("Acme Inc.", "ACME INC", 3, 1, 0),
        ("BIRCH LTD", "BIRCH LTD", 2, 1, 0),
        ("Birch Limited", "BIRCH LTD", 2, 0, 1),
        ("CEDAR", "CEDAR", 1, 0, 1),
    ]


def test_name_resolution_identifies_sole_supplier(spark, folder):
    assert collect_sorted_tuples(resolved_manufacturer_counts(spark, folder)) == [
        ("NO MAKER", 0, 0),
        ("SHARED", 2, 2),
        ("SOLE", 2, 1),
    ]


def test_sample_companies_merge_only_on_case_whitespace_and_period_differences(
    spark, medium_dir
):
    def normalize_name(name):
        return " ".join(name.upper().replace(".", "").split())

    canonical_names = dict(
        collect_sorted_tuples(
            resolve_company_names(spark, medium_dir), "company_name", "canonical_name"
        )
    )
    rows = read_parquet_rows(medium_dir, "products") + read_parquet_rows(
        medium_dir, "reports"
    )
    names = {row["company_name"] for row in rows} - {None}
    assert canonical_names.keys() == names
    assert all(
        normalize_name(name) == normalize_name(canonical_names[name]) for name in names
    )
    assert (
        len(set(canonical_names.values()))
        == len(set(map(normalize_name, names)))
        < len(names)
    )
