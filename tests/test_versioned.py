"""Tests for VersionedTable and the batch jobs that upsert into it."""

import pytest
from pyspark.sql.functions import expr

from shortfall.definitions import build_query
from shortfall.plans.updates import refresh_drug_history, upsert_report_updates
from shortfall.runtime import create_small_df
from shortfall.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    query_duckdb,
    collect_rows,
    read_parquet_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark,
        str(tmp_path / "table"),
        {"key": "string", "value": "int"},
        ["key"],
        compact_every=3,
    )


@pytest.fixture
def changes(spark):
    """Return a factory that builds a DataFrame of changes from a dict. A None value marks the key as deleted."""
    schema = "key string, value int, deleted boolean"
    return lambda values: create_small_df(
        spark, [(key, value, value is None) for key, value in values.items()], schema
    )


def test_merge_inserts_updates_and_deletes_across_compactions(table, changes):
    assert table.latest_version() is None and collect_sorted_tuples(table.read()) == []
    batches = [
        {"a": 1, None: 2, "x": None},
        {"b": 3},
        {"a": None, None: 4},
        {"a": 5},
        {},
        {None: None, "b": 6},
    ]
    snapshots = [{}]
    for batch in batches:
        table.merge(changes(batch))
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | batch).items()
                if value is not None
            }
        )
    for version, expected in enumerate(snapshots[1:]):
        rows = collect_sorted_tuples(table.read(version))
        assert len(rows) == len(expected) and dict(rows) == expected

    def list_expired(keep_versions):
        return [
            path.rsplit("-", 3)[1:3] for path in table.expired_folders(keep_versions)
        ]

    # Version 3 was compacted, so its change files are no longer needed.
    assert list_expired(keep_versions=4) == [["v3", "changes"]]
    assert list_expired(keep_versions=2) == [
        ["v0", "full"],
        ["v1", "changes"],
        ["v2", "changes"],
        ["v3", "changes"],
    ]


def test_small_merges_into_large_table_keep_read_amplification_bounded(
    spark, table, changes
):
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "-1 AS value")
    )
    first_key = table.read().first().key
    for index in range(12):
        table.merge(
            changes(
                {f"new {index % 5}": index} | ({first_key: None} if index == 1 else {})
            )
        )
        scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert len(scanned_dirs) <= table.compact_every and "-v0-full-" in min(
            scanned_dirs
        )
    assert sorted(
        dict(collect_sorted_tuples(table.read().where("value >= 0"))).values()
    ) == [7, 8, 9, 10, 11]
    assert [table.read(version).count() for version in (1, 4, 12)] == [
        20_001,
        20_003,
        20_004,
    ]


def test_read_by_cluster_key_prunes_buckets(spark, tmp_path, changes):
    table = VersionedTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        cluster_by="value",
    )
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id % 10000) AS value")
    )
    table.merge(changes({"7": 8, "9": 7}))
    pruned_df = table.read(around=changes({"any": 7}))
    assert collect_sorted_tuples(pruned_df.where("value = 7"), "key") == [
        ("10007",),
        ("9",),
    ]
    assert pruned_df.count() < 50 and "EqualTo(_bucket," in get_physical_plan(pruned_df)


def test_failed_write_leaves_table_unchanged(table, changes):
    table.replace(changes({"a": 1}))
    failing_expr = expr("if(key = 'b', raise_error('stop'), value)")
    failing_df = (
        changes({"a": 2, "b": 3}).repartition(2).withColumn("value", failing_expr)
    )
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.merge(changes({"b": 3}))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_replaying_version_is_idempotent(table, changes):
    for version, values in [(1, {"a": 1}), (1, {"a": 1}), (2, {"b": 2}), (2, {"b": 2})]:
        table.merge(changes(values), version)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_overwriting_version_discards_later_versions_and_gaps_are_rejected(
    table, changes
):
    for version, values in [(0, {"a": 1}), (1, {"b": 2}), (2, {"c": 3}), (1, {"d": 4})]:
        table.merge(changes(values), version)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read(2))
        == [("a", 1), ("d", 4)]
    )
    with pytest.raises(ValueError, match="missing"):
        table.merge(changes({}), 3)


@pytest.fixture
def deliveries(awkward_dir, tmp_path):
    """Return input directories for two overlapping update batches, in the order later, earlier, later (replayed)."""
    reports = read_parquet_rows(awkward_dir, "reports")
    updates = sorted(
        read_parquet_rows(awkward_dir, "report_updates"),
        key=lambda row: row["update_id"],
    )
    later_dir = write_tables(
        tmp_path / "late", reports=reports, report_updates=updates[150:]
    )
    return [
        later_dir,
        write_tables(tmp_path / "early", reports=reports, report_updates=updates[:200]),
        later_dir,
    ]


def test_upsert_result_is_independent_of_batching(
    spark, awkward_dir, deliveries, tmp_path
):
    for data_dir in deliveries:
        upserted_df = upsert_report_updates(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(upserted_df),
        run_sql_definition(awkward_dir, "upsert_report_updates"),
    )


def test_incremental_history_refresh_matches_full_rebuild(
    spark, awkward_dir, deliveries, tmp_path
):
    change_counts = [
        refresh_drug_history(spark, data_dir, str(tmp_path / "out")).count()
        for data_dir in deliveries
    ]
    assert change_counts[0] > 0 and change_counts[1] > 0 and change_counts[2] == 0
    expected = query_duckdb(
        awkward_dir,
        f"""SELECT din, count(*) AS report_count, count(*) FILTER (report_type = 'shortage') AS shortage_count,
                count(*) FILTER (report_type = 'discontinuance') AS discontinuation_count,
                count(*) FILTER (tier_3) AS tier3_count, count(*) FILTER (resolved) AS resolved_count,
                max(start_time) AS most_recent_date
            FROM ({build_query("winning_versions")}) WHERE din IS NOT NULL GROUP BY din""",
    )
    schema = dict.fromkeys(expected.column_names, "bigint") | {
        "din": "string",
        "most_recent_date": "timestamp",
    }
    history_table = VersionedTable(
        spark, str(tmp_path / "out/drug_history"), schema, ["din"]
    )
    assert_same_rows(collect_rows(history_table.read()), expected.to_pylist())
