"""Tests for query plan properties that affect performance on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct

from shortfall.jobs import JOBS
from shortfall.operators.joins import lookup, salted_lookup
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.timeline import compute_prior_history
from shortfall.plans.dashboard import dashboard_top_risk, top_risk_per_class
from shortfall.plans.insights import recurrence_rate
from shortfall.plans.supply import daily_drugs_in_shortage
from tests.support import (
    read_csv_rows,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

# Make Spark plan a few thousand rows as it would tables too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("inner", False), ("left_semi", True)]
)
def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, how, match_nulls):
    with settings(spark, LARGE_SCALE_CONF):
        skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
            "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS text"
        )
        lookup_df = (
            spark.range(60_000).selectExpr("string(id) AS key").groupBy("key").count()
        )
        joined_df = lookup(skewed_df, lookup_df, ["key"], how, match_nulls).agg(
            count("text"), F.max(struct("*"))
        )
        assert joined_df.collect()[0][0] == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_evenly_without_aqe(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        pages_df = spark.range(30_000).selectExpr(
            "if(id % 3 = 0, id % 50, 0) AS pull_id", "id * 100 AS page_offset"
        )
        joined_df = salted_lookup(
            pages_df,
            pages_df.groupBy("pull_id").count(),
            ["pull_id"],
            by="page_offset",
            how="inner",
        )
        assert largest_partition_share(joined_df) < 0.1


def test_page_to_pull_joins_are_salted(spark, small_dir):
    with settings(spark, LARGE_SCALE_CONF):
        join_keys = re.findall(
            r"Left keys.*",
            get_physical_plan(JOBS["report_pull_restart_points"](spark, small_dir)),
        )
    assert len(join_keys) > 2 and all("_salt" in keys for keys in join_keys[:-1])


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every subsequent checkpoint, collect and write."""
    df_class, plans = type(spark.range(1)), []

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("training_set", 1),
        ("current_drug_features", 1),
        ("train_risk_model", 1),
        ("risk_scores", 2),
    ],
)
def test_reports_are_scanned_once_per_feature_set(
    spark, small_dir, plans_run, name, scans
):
    JOBS[name](spark, small_dir).collect()
    assert (
        len(re.findall(r"Location: .*/reports\.parquet", "".join(plans_run))) == scans
    )


def test_catalog_response_bodies_are_not_shuffled(spark, small_dir, plans_run):
    JOBS["ingest_catalog"](spark, small_dir).collect()
    assert not re.findall(r"Exchange\nInput .*body#", "".join(plans_run))


def test_scores_csv_is_sorted_by_rank_without_broadcast_joins(
    spark, small_dir, tmp_path
):
    with settings(spark, LARGE_SCALE_CONF):
        ranked = collect_sorted_tuples(
            JOBS["risk_scores"](spark, small_dir, str(tmp_path)), "risk_rank", "din"
        )
    assert (
        list(
            enumerate(
                (
                    row["din"]
                    for row in read_csv_rows(tmp_path / "published_scores.csv")
                ),
                start=1,
            )
        )
        == ranked
    )


def test_single_group_is_distributed_across_partitions(spark, many_partitions):
    df = spark.range(40_000).selectExpr("'hot' AS key", "id")
    totals_df = (
        OrderedGroups.of(df, ["key"], ["id"]).preceding(sum={"before": "1"}).rows()
    )
    assert largest_partition_share(totals_df.where("before = id")) < 0.2


def test_reports_with_same_din_and_start_time_are_distributed_across_partitions(
    spark, many_partitions
):
    reports_df = spark.range(40_000).selectExpr(
        "id",
        "'1' AS din",
        "timestamp_seconds(0) AS start_time",
        "'shortage' AS report_type",
        "true AS tier_3",
    )
    history_df = compute_prior_history(reports_df).where("prior_shortage_count = 0")
    assert history_df.count() == 40_000
    assert largest_partition_share(history_df) < 0.35


@pytest.mark.parametrize("job", [dashboard_top_risk, top_risk_per_class])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert "row_number(), 15, Partial" in get_physical_plan(job(spark, small_dir))


def test_scans_prune_unused_columns(spark, small_dir):
    assert re.findall(
        "ReadSchema: (.*)", get_physical_plan(recurrence_rate(spark, small_dir))
    ) == ["struct<id:bigint,din:string,type:string>"]


def test_filters_do_not_duplicate_json_parsing(spark, small_dir):
    assert (
        get_physical_plan(daily_drugs_in_shortage(spark, small_dir)).count("from_json")
        == 1
    )
