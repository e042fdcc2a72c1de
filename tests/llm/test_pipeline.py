import struct

import pytest

import corpus_pipeline
from shortfall.llm.queries import DOCUMENTS
from shortfall.runtime import create_small_df
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, settings, collect_sorted_tuples

MIN_LONG = -(2**63)
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, MIN_LONG, 5, 6, 6, 7, 7],
    "near_dedup": [None, MIN_LONG, 1, 4, 5, 6, 7, 7],
    "decontamination": [None, MIN_LONG, 1, 2, 3, 4, 5, 6, 6, 7, 7],
    "secret_scan": [None, MIN_LONG, 1, 2, 3, 4, 5, 6, 6, 7, 7],
    "packing": [None, MIN_LONG, 1, 2, 3, 4, 5, 6, 6, 7, 7],
}


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, token_ids):
    benchmark_text = generate_text("item", 25)
    long_text = generate_text("long", 4000)
    pages = {doc_id: generate_text(doc_id, 30) for doc_id in range(8)}
    rows = [
        *((doc_id, f"{text}\nAll rights reserved") for doc_id, text in pages.items()),
        (10, "too short"),
        (11, long_text),
        (12, long_text),
        (13, f"{long_text} more"),
        (14, f"{generate_text(14, 30)} {benchmark_text}"),
        # This password is fake test data.
        (15, f"{generate_text(15, 30)} password=xxxxxxxx"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    token_ids_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)
        )
    expected_texts = pages | {
        11: long_text,
        15: f"{generate_text(15, 30)} password=[REDACTED]",
    }
    assert token_ids_by_doc == {
        doc_id: [*token_ids(text), 2] for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    result_df = stage(
        spark,
        with_clashing_columns(make_documents(spark, make_edge_case_rows())),
        small_dir,
    )
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.columns == list(DOCUMENTS.columns)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")
    ] == EXPECTED_EDGE_CASE_IDS[name]
    assert collect_rows(stage(spark, make_documents(spark, []), small_dir)) == []


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    stage_calls = []

    def first_stage(spark, docs_df, sf_dir):
        stage_calls.append("first")
        return docs_df.where("doc_id > 0")

    def second_stage(spark, docs_df, sf_dir):
        stage_calls.append("second")
        return (
            docs_df.where("raise_error('stopped') IS NULL")
            if stage_calls == ["first", "second"]
            else docs_df
        )

    def run_and_collect_texts():
        return collect_sorted_tuples(
            corpus_pipeline.run(spark, f"{tmp_path}/data", f"{tmp_path}/work [1]"),
            "text",
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    make_documents(spark, ["a", "b"]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_texts()
    assert run_and_collect_texts() == [("b",)] and stage_calls[2:] == ["second"]
    make_documents(spark, [(2, "c")]).write.parquet(
        f"{tmp_path}/data/documents.parquet", mode="append"
    )
    assert run_and_collect_texts() == [("b",), ("c",)] and stage_calls[3:] == [
        "first",
        "second",
    ]


def test_cli_writes_sequences_and_preserves_arrow_batch_size(
    spark, tmp_path, monkeypatch, token_ids
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    make_documents(spark, ["one text"]).write.parquet(f"{tmp_path}/documents.parquet")
    argv = [str(tmp_path), f"{tmp_path}/sequences"]
    with settings(spark, {corpus_pipeline.ARROW_BATCH_SETTING: "4096"}):
        corpus_pipeline.main(argv)
        assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "4096"
    [(packed_ids,)] = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/sequences"), "ids"
    )
    assert struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids) == (
        *token_ids("one text"),
        2,
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
