"""Tests for the point-in-time training set, whose features use only data known at the cutoff."""

import pytest

from shortfall.operators.reports import DEFAULT_CUTOFF
from shortfall.plans.features import leak_free_training_set, training_set
from shortfall.sources.schemas import SchemaError
from tests.support import (
    make_ingredients,
    make_product,
    make_report,
    read_parquet_rows,
    update,
    utc,
    collect_sorted_tuples,
    write_part,
    write_tables,
)

BEFORE, AFTER = utc(2023, 12, 1), utc(2024, 6, 1)
RESOLVED_TIER3_FLAGS = {"resolved": True, "tier_3": True}
CHECKED_COLUMNS = (
    "din",
    "resolved_rate",
    "prior_tier3_count",
    "manufacturer_count",
    "label",
)


def test_reconstructs_cutoff_state_from_snapshot_and_updates_only(spark, tmp_path):
    tables = {
        "reports": [
            # Resolved before the cutoff, then reassigned to another DIN after it.
            make_report(
                1,
                "1",
                "2023-01-01",
                "2023-02-01",
                updated_at=BEFORE,
                **RESOLVED_TIER3_FLAGS
            ),
            # Unresolved at the cutoff, according to an earlier version.
            make_report(
                2,
                "2",
                "2023-01-01",
                "2024-03-01",
                updated_at=AFTER,
                **RESOLVED_TIER3_FLAGS
            ),
            # At the cutoff, report 3 is unresolved and report 4 resolved. Both were updated later and remain Tier 3.
            make_report(
                3,
                "3",
                "2023-01-01",
                "2024-03-01",
                updated_at=AFTER,
                **RESOLVED_TIER3_FLAGS
            ),
            make_report(
                4,
                "4",
                "2023-01-01",
                "2023-02-01",
                updated_at=AFTER,
                **RESOLVED_TIER3_FLAGS
            ),
            # Report 5 is the last filed before the cutoff; report 6 is filed after it with a pre-cutoff start date.
            make_report(5, "5", "2023-11-01", updated_at=BEFORE, resolved=False),
            make_report(6, "6", "2023-01-01", updated_at=AFTER),
        ],
        "report_updates": [
            update(1, 1, "99", AFTER, "2023-01-01"),
            update(2, 2, "2", BEFORE, "2023-01-01", resolved=False, tier_3=False),
            update(3, 7, "5", AFTER, "2024-05-01"),
            # This backdated update must not make report 8 or report 6 count as known at the cutoff.
            update(4, 8, "8", BEFORE, "2023-01-01"),
        ],
        "products": [
            make_product(1, "1", "Acme"),
            make_product(2, "2", "Birch"),
            make_product(3, "77", "Never reported"),
        ],
        "ingredients": make_ingredients((1, "ALPHA"), (2, "ALPHA"), (3, "ALPHA")),
    }
    for name, rows in tables.items():
        write_part(tmp_path, name, rows)
    leak_free_df = leak_free_training_set(spark, str(tmp_path))
    assert leak_free_df.dtypes == training_set(spark, str(tmp_path)).dtypes
    assert collect_sorted_tuples(leak_free_df, *CHECKED_COLUMNS) == [
        ("1", 1.0, 1, 3.0, 0),
        ("2", 0.0, 0, 3.0, 0),
        ("3", 0.0, 1, 3.0, 0),
        ("4", 1.0, 1, 3.0, 0),
        ("5", 0.0, 0, 3.0, 1),
    ]


def test_filings_archive_and_market_periods_take_precedence_when_available(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        reports=[
            make_report(
                id, str(id), "2023-01-01", updated_at=AFTER, **RESOLVED_TIER3_FLAGS
            )
            for id in (1, 2, 4, 5)
        ],
        report_archive=[
            make_report(
                1,
                "1",
                "2023-01-01",
                archive_id=1,
                updated_at=BEFORE,
                resolved=False,
                tier_3=False,
            ),
            # Report 3 was later withdrawn; report 4 is backdated to before its filing time.
            make_report(
                3, "3", "2023-01-01", archive_id=2, updated_at=BEFORE, resolved=True
            ),
            make_report(4, "4", "2023-01-01", archive_id=3, updated_at=BEFORE),
        ],
        report_filings=[
            {"id": id, "filed_at": filed_at}
            for id, filed_at in [(1, BEFORE), (3, BEFORE), (4, DEFAULT_CUTOFF)]
        ],
        products=[
            make_product(1, "1", "Left"),
            make_product(2, "2", "Stayed"),
            make_product(3, "3", "New"),
            make_product(4, "4", "Old"),
        ],
        ingredients=make_ingredients(*((code, "ALPHA") for code in (1, 2, 3, 4))),
        market_periods=[
            {"drug_code": 1, "left_at": DEFAULT_CUTOFF},
            {"drug_code": 2, "entered_at": BEFORE, "left_at": AFTER},
            {"drug_code": 3, "entered_at": AFTER},
        ],
    )
    assert collect_sorted_tuples(
        leak_free_training_set(spark, data_dir), *CHECKED_COLUMNS
    ) == [
        ("1", 0.0, 0, 2.0, 0),
        ("2", 0.0, 1, 2.0, 0),
        ("3", 1.0, 0, 2.0, 0),
    ]


def test_missing_updated_at_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="updated_at"):
        leak_free_training_set(
            spark, write_tables(tmp_path, reports=[make_report(1, "1", "2023-01-01")])
        )


def test_post_cutoff_changes_do_not_leak_into_features(spark, small_dir, tmp_path):
    table_names = "reports report_updates report_archive report_filings products ingredients market_periods".split()
    tables = {name: read_parquet_rows(small_dir, name) for name in table_names}
    reports = tables["reports"]
    future_time = utc(2030, 1, 1)
    id_offset = 10**12
    archived_ids = {
        row["id"]
        for row in tables["report_archive"]
        if (row["updated_at"] or future_time) < DEFAULT_CUTOFF
    }

    def with_flipped_flags(row):
        flags = ("resolved", "tier_3") if row["id"] in archived_ids else ("resolved",)
        updated_since_cutoff = row["updated_at"] and row["updated_at"] >= DEFAULT_CUTOFF
        return (
            row | {flag: not row[flag] for flag in flags}
            if updated_since_cutoff
            else row
        )

    future_rows = {
        "reports": [
            row | {"id": id_offset + row["id"], "updated_at": future_time}
            for row in reports
        ],
        "report_updates": [
            update(id_offset + row["id"], row["id"], "1", future_time, "2020-01-01")
            for row in reports
        ],
        "products": [make_product(id_offset, str(id_offset), "Newcomer")],
        "ingredients": [
            row | {"seq": id_offset + row["seq"], "drug_code": id_offset}
            for row in tables["ingredients"]
        ],
        "market_periods": [{"drug_code": id_offset, "entered_at": future_time}],
    }
    tables["reports"] = list(map(with_flipped_flags, reports))
    future_dir = write_tables(
        tmp_path,
        **{name: rows + future_rows.get(name, []) for name, rows in tables.items()}
    )
    features, future_features = (
        collect_sorted_tuples(leak_free_training_set(spark, data_dir).drop("label"))
        for data_dir in (small_dir, future_dir)
    )
    assert features == future_features != []
