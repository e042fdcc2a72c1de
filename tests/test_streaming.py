"""The streaming jobs give the same result however their input is batched, and wherever they are stopped."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shortfall.sources.versioned import VersionedTable
from shortfall.streaming import jobs
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    update,
    collect_sorted_tuples,
    write_part,
    write_tables,
)

STREAMED_TABLES = {
    jobs.stream_page_ingest: "report_pages",
    jobs.stream_combined_reports: "report_updates",
    jobs.stream_drug_history: "report_updates",
    jobs.stream_weekly_activity: "report_updates",
    jobs.stream_high_risk_alerts: "report_updates",
    jobs.stream_risk_scores: "report_updates",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_stop_after_a_write_change_nothing(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=2)
    streamed = STREAMED_TABLES[job]
    rows = random.Random(0).sample(tables[streamed], len(tables[streamed]))
    folder = write_tables(tmp_path / "in", **tables | {streamed: rows[0::3]})
    output = str(tmp_path / "out")
    assert_same_rows(
        collect_rows(job(spark, folder, output)),
        run_sql_definition(folder, job.__name__),
    )

    write_part(folder, streamed, rows[1::3], "part-1")
    write_part(folder, streamed, rows[2::3], "part-2")
    os.utime(tmp_path / f"in/{streamed}.parquet/part-2.parquet", times=(1e9, 1e9))
    merge = VersionedTable.merge

    def merge_then_stop(*arguments):
        merge(*arguments)
        raise RuntimeError("stopped before the progress was saved")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(VersionedTable, "merge", merge_then_stop)
        job(spark, folder, output, files_per_batch=1)

    assert_same_rows(
        collect_rows(job(spark, folder, output, files_per_batch=1)),
        run_sql_definition(folder, job.__name__),
    )


def test_page_ingest_sets_unusable_pages_aside_and_idles_without_new_files(
    spark, awkward_dir, tmp_path
):
    first, second = (
        collect_sorted_tuples(
            jobs.stream_page_ingest(spark, awkward_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first == second
    unusable = VersionedTable(
        spark, str(tmp_path / "unusable_pages"), {"page_id": "bigint"}, ["page_id"]
    )
    usable = [
        (row["page_id"],) for row in run_sql_definition(awkward_dir, "usable_pages")
    ]
    assert sorted(collect_sorted_tuples(unusable.read()) + usable) == [
        (page_id,) for page_id in range(120)
    ]
    assert unusable.latest_version() == 1


def test_a_polling_stream_takes_files_as_they_land(spark, tmp_path):
    scores = [{"din": "1", "risk_score": 0.9}]
    folder = write_tables(
        tmp_path / "in",
        published_scores=scores,
        report_updates=[update(1, 10, "1", None)],
    )
    alerts = VersionedTable(
        spark, str(tmp_path / "out/alerts"), {"id": "bigint"}, ["id"]
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while alerts.latest_version() != version:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            jobs.stream_high_risk_alerts,
            spark,
            folder,
            str(tmp_path / "out"),
            poll_seconds=1,
        )
        try:
            wait_for_version(1)
            write_part(
                folder,
                "report_updates",
                [update(2, 10, "1", None), update(3, 11, "01", None)],
                "part-1",
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(running.result(), "id", "din") == [
        (10, "1"),
        (11, "1"),
    ]
