"""Tests for reading and writing tables, CSV files and saved API responses. Malformed inputs are synthetic."""

import csv
import io
import logging
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortfall.functions.csv_text import MISSING_VALUE_TOKENS
from shortfall.plans import cleaning, dashboard, ingest
from shortfall.plans.catalog import drug_dimension
from shortfall.sources.output import JobOutput
from shortfall.sources.schemas import (
    PRODUCTS,
    PUBLISHED_SCORES,
    REPORT_FIELDS,
    REPORTS,
    SchemaError,
    Table,
)
from shortfall.sources.tables import conform_to_schema, read_table
from shortfall.streaming.jobs import stream_high_risk_alerts
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    run_sql_definition,
    project_columns,
    collect_rows,
    read_parquet_rows,
    update,
    utc,
    collect_sorted_tuples,
    write_tables,
)


def test_read_errors_identify_missing_table_missing_column_and_wrong_type(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="products.parquet"):
        read_table(spark, str(tmp_path), PRODUCTS)
    columns = {
        "drug_code": [1],
        "drug_identification_number": ["1"],
        "company_name": ["A"],
    }
    pq.write_table(pa.table(columns), tmp_path / "products.parquet")
    with pytest.raises(SchemaError, match="class_name"):
        read_table(spark, str(tmp_path), PRODUCTS)
    pq.write_table(
        pa.table(columns | {"class_name": ["Human"], "drug_code": ["one"]}),
        tmp_path / "products.parquet",
    )
    with pytest.raises(SchemaError, match="drug_code .* string"):
        read_table(spark, str(tmp_path), PRODUCTS)


def test_read_table_resolves_columns_by_name_and_widens_types(spark, tmp_path):
    columns = {
        "extra": [0],
        "class_name": [None],
        "company_name": ["A"],
        "drug_identification_number": [101],
    }
    pq.write_table(
        pa.table(columns | {"drug_code": pa.array([1], pa.int32())}),
        tmp_path / "products.parquet",
    )
    products_df = read_table(spark, str(tmp_path), PRODUCTS)
    assert dict(products_df.dtypes) == PRODUCTS.columns
    assert collect_sorted_tuples(products_df) == [(None, 1, "101", "A", None, None)]


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS seen")
    assert collect_sorted_tuples(
        conform_to_schema(df, Table("visits", {"seen": "timestamp"}))
    ) == [(utc(2024, 3, 10, 2, 30, 0, 1),)]


def test_csv_catalog_preserves_file_order(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "class_name,drug_code,drug_identification_number,company_name\nHuman,9,00000101,Acme\nHuman,2.0,101.0,Birch\n"
    )
    (tmp_path / "ingredients.csv").mkdir()
    (tmp_path / "ingredients.csv/a.csv").write_text(
        "drug_code,ingredient_name\n9,N/A\n9,ZINC\n"
    )
    (tmp_path / "ingredients.csv/b.csv").write_text(
        "drug_code,ingredient_name\n9,ALUM\n2,ZINC\n2,ALUM\n"
    )
    assert collect_sorted_tuples(drug_dimension(spark, str(tmp_path))) == [
        ("101", 9, "Acme", "Human", "ZINC", 2)
    ]


def test_score_export_round_trip_preserves_values_and_order(
    spark, awkward_dir, many_partitions, tmp_path
):
    edge_case_strings = [
        'a,"b"',
        '"',
        '""',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        "  é😀 ",
        "\t",
        "#x",
        "a\0b",
        "\ufeffa",
        " NA",
    ]
    scores = read_parquet_rows(awkward_dir, "published_scores")
    scores += [
        scores[0] | {"din": f"9{index:04d}", "brand_name": text}
        for index, text in enumerate([*edge_case_strings, *MISSING_VALUE_TOKENS])
    ]
    data_dir = write_tables(tmp_path / "in", published_scores=scores)
    dashboard.export_ranked_scores(spark, data_dir, str(tmp_path / "out"))
    exported_df = dashboard.export_ranked_scores(spark, data_dir, str(tmp_path / "out"))

    normalized_rows = [
        {
            name: None if value != value or value in MISSING_VALUE_TOKENS else value
            for name, value in row.items()
        }
        for row in scores
    ]
    ranked_rows = sorted(
        normalized_rows,
        key=lambda row: (
            row["risk_score"] is None,
            -(row["risk_score"] or 0),
            row["din"],
        ),
    )
    assert_same_rows(
        collect_rows(exported_df),
        [{"position": rank} | row for rank, row in enumerate(ranked_rows, start=1)],
        tolerance=0,
    )
    csv_rows = read_csv_rows(tmp_path / "out/ranked_scores.csv")
    assert list(csv_rows[0]) == list(PUBLISHED_SCORES.columns)
    assert [row["din"] for row in csv_rows] == [row["din"] for row in ranked_rows]


def test_exported_din_is_never_parsed_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, published_scores=[{"din": token} for token in MISSING_VALUE_TOKENS]
    )
    exported_rows = collect_sorted_tuples(
        dashboard.export_ranked_scores(spark, data_dir), "position", "din"
    )
    assert exported_rows == list(enumerate(sorted(MISSING_VALUE_TOKENS), start=1))


def load_with_python(files):
    """Parse files with Python's CSV reader and return the valid reports and the rejected record count."""
    valid_reports, rejected_count = [], 0
    for file in files:
        header, *records = [
            record
            for record in csv.reader(io.StringIO(file["content"], newline=""))
            if record
        ] or [[]]
        for record in records:
            cells = {
                name: cell
                for name, cell in zip(header, record, strict=False)
                if cell not in MISSING_VALUE_TOKENS
            }
            if len(record) > len(header) or not re.fullmatch(
                r"\d{1,18}", cells.get("id", "")
            ):
                rejected_count += 1
                continue
            flags = {
                name: {"true": True, "false": False}.get(cells.get(name, "").lower())
                for name in ("resolved", "avoided", "tier_3")
            }
            raw_fields = {name: cells.get(name) for name in REPORT_FIELDS}
            valid_reports.append(
                {"file_id": file["file_id"]}
                | raw_fields
                | flags
                | {"id": int(cells["id"])}
            )
    return valid_reports, rejected_count


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_load_report_files_matches_python_csv_reader(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected, rejected_count = load_with_python(
        read_parquet_rows(data_dir, "report_files")
    )
    assert_same_rows(
        collect_rows(ingest.load_report_files(spark, data_dir, str(tmp_path))), expected
    )
    assert len(read_parquet_rows(tmp_path, "rejected_records")) == rejected_count > 0


def test_csv_directory_load_matches_python_csv_reader(
    spark, awkward_dir, medium_dir, tmp_path
):
    files = read_parquet_rows(awkward_dir, "report_files") + read_parquet_rows(
        medium_dir, "report_files"
    )
    files.append({"file_id": 0, "content": "id\n1\n\n2"})
    files.append(
        {
            "file_id": 0,
            "content": "id,en_comments\n" + f'7,"{"line, two\n" * 5000}"\n' * 80,
        }
    )
    (tmp_path / "csv").mkdir()
    for index, file in enumerate(files):
        (tmp_path / f"csv/{index}.csv").write_bytes(file["content"].encode())
    expected, rejected_count = load_with_python(files)
    reports_df = ingest.load_report_files(
        spark, str(tmp_path), str(tmp_path), csv_dir=str(tmp_path / "csv")
    )
    assert_same_rows(
        collect_rows(reports_df.drop("file_id")),
        project_columns(expected, REPORT_FIELDS),
    )
    assert len(read_parquet_rows(tmp_path, "rejected_records")) == rejected_count


def test_csv_directory_load_parses_edge_cases_and_rejects_malformed_records(
    spark, tmp_path
):
    long_comment = 'line "one",\r\n' * 10_000
    escaped_comment = long_comment.replace('"', '""')
    files = {
        "a.csv": '\ufeffid,din,en_comments\r\n\r\n1,101,"'
        + escaped_comment
        + '"\r\n2,5" vial\r\n3,1,x,extra\r\n',
        "b.csv": '\n"en_comments",id\n"a"b,4\nno id,\n"",5',
        "notes.txt": "id\n6\n",
    }
    (tmp_path / "csv").mkdir()
    for name, content in files.items():
        (tmp_path / "csv" / name).write_bytes(content.encode())
    reports_df = ingest.load_report_files(
        spark, str(tmp_path), str(tmp_path), csv_dir=str(tmp_path / "csv")
    )
    assert collect_sorted_tuples(reports_df, "id", "din", "en_comments") == [
        (1, "101", long_comment),
        (2, '5" vial', None),
        (4, None, "ab"),
        (5, None, None),
    ]
    rejected_rows = read_parquet_rows(tmp_path, "rejected_records")
    assert sorted(
        (row["file_name"][-5:], row["record"], row["cause"]) for row in rejected_rows
    ) == [
        ("a.csv", "3,1,x,extra", "too_many_cells"),
        ("b.csv", "no id,", "no_integer_id"),
    ]


def test_page_ingest_rejects_invalid_pages_and_tolerates_type_mismatches(
    spark, tmp_path, caplog
):
    responses = [
        (200, '{"data": [{"id": 1, "din": 101, "type": {"label": "shortage"}}]}'),
        (
            200,
            '{"total": "many", "data": [{"id": 2, "resolved": "yes", "type": "shortage", "din": " 7"}, 5]}',
        ),
        (200, '{"data": {"id": 3}}'),
        (500, '{"data": [{"id": 4}]}'),
        (200, None),
        (200, '{"data": [{"id": 5}, {"id"'),
        (200, '{"data": [{"id": 6, "din": 22429630.0}, {"id": 7, "din": "2.5E7"}]}'),
        (200, '{"data":[{"id":1}]}],"x":[1'),
        (200, r'{"data":"[{\"id\":2}]"}'),
    ]
    pages = [
        {
            "page_id": index,
            "pull_id": 1,
            "page_offset": 0,
            "page_limit": 5,
            "http_status": status,
            "body": body,
        }
        for index, (status, body) in enumerate(responses)
    ]
    with caplog.at_level(logging.INFO, "shortfall"):
        reports_df = ingest.ingest_report_pages(
            spark, write_tables(tmp_path / "in", report_pages=pages), str(tmp_path)
        )
    assert collect_sorted_tuples(
        reports_df, "page_id", "position", "id", "din", "report_type"
    ) == [
        (0, 0, 1, "101", "shortage"),
        (1, 0, 2, " 7", None),
        (1, 1, None, None, None),
        (6, 0, 6, "22429630.0", None),
        (6, 1, 7, "2.5E7", None),
    ]
    causes = {
        row["page_id"]: row["cause"]
        for row in read_parquet_rows(tmp_path, "unusable_pages")
    }
    assert causes == {
        3: "http_error",
        4: "no_body",
        5: "not_a_json_object",
        7: "not_a_json_object",
    }
    assert f"Saved 5 rows to {tmp_path}/reports.csv" in caplog.text


def test_ingest_output_is_readable_by_downstream_jobs(spark, awkward_dir, tmp_path):
    reports_df = ingest.ingest_report_pages(spark, awkward_dir, str(tmp_path))
    catalog_df = ingest.ingest_catalog(spark, awkward_dir, str(tmp_path))
    columns = ["id", "report_type", "shortage_reason_label", "tier_3"]
    assert collect_sorted_tuples(
        cleaning.combined_reports(spark, str(tmp_path)), *columns
    ) == collect_sorted_tuples(reports_df, *columns)
    assert Counter(
        row["en_comments"] for row in read_csv_rows(tmp_path / "reports.csv")
    ) == Counter(row["en_comments"] or "" for row in collect_rows(reports_df))
    rows_by_endpoint = {
        "drugproduct": read_csv_rows(tmp_path / "products.csv"),
        "activeingredient": read_csv_rows(tmp_path / "ingredients.csv"),
    }
    saved_order = sorted(
        (endpoint, int(row["seq"]))
        for endpoint, rows in rows_by_endpoint.items()
        for row in rows
    )
    assert saved_order == collect_sorted_tuples(catalog_df, "endpoint", "seq")
    causes = {
        row["cause"] for row in read_parquet_rows(tmp_path, "unreadable_payloads")
    }
    assert causes == {"unknown_endpoint", "no_body", "not_a_json_array"}


def test_validation_splits_valid_and_quarantined_reports_unchanged(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shortfall"):
        cleaning.validate_reports(spark, awkward_dir, str(tmp_path))
    quarantined = read_parquet_rows(tmp_path, "quarantined_reports")
    valid = read_parquet_rows(tmp_path, "valid_reports")
    source_by_id = {row["id"]: row for row in read_parquet_rows(awkward_dir, "reports")}
    assert_same_rows(
        [{name: row[name] for name in REPORTS.columns} for row in quarantined + valid],
        list(source_by_id.values()),
    )
    violations = run_sql_definition(awkward_dir, "validate_reports")
    assert_same_rows(
        [
            {"id": row["id"], "rule": rule}
            for row in quarantined
            for rule in row["rules"]
        ],
        violations,
    )
    for rule, count in Counter(row["rule"] for row in violations).items():
        assert f"{count} reports break the rule {rule}" in caplog.text


def test_save_table_overwrites_previous_output_but_not_input(spark, tmp_path):
    output = JobOutput(spark, write_tables(tmp_path, reports=[{"id": 1}]))
    output.save_table("result", spark.range(5))
    assert output.save_table("result", spark.range(2)).count() == 2
    with pytest.raises(FileExistsError):
        output.save_table("reports", spark.range(2))
    assert len(read_parquet_rows(tmp_path, "reports")) == 1


def test_json_responses_load_in_filename_order(spark, tmp_path):
    files = {
        "report_pages/monday/0.json": '{"offset": 0, "limit": 2, "remaining": 1,\n"data": [{"id": 1}, {"id": 2}]}',
        "report_pages/monday/1.json": '{"offset": 2, "limit": 2, "remaining": 0, "data": [{"id": 3}]}',
        "report_pages/tuesday/0.json": '{"offset": 0, "limit": 2, "remaining": 2, "data": [{"id": 1}, {"id": 2}]}',
        "report_pages/tuesday/1.json": '{"offset": 2, "limit": 2, "remaining": 0, "data": [{"id": 3}, {"id"',
        "catalog_payloads/activeingredient.json": '[{"drug_code": 7, "ingredient_name": "ZINC"}]',
        "catalog_payloads/drugproduct-1.json": '[{"drug_code": 9}, {"drug_code": 7}]',
        "catalog_payloads/drugproduct-2.json": '[{"drug_code": 8}]',
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    data_dir = str(tmp_path)
    assert collect_sorted_tuples(
        ingest.ingest_report_pages(spark, data_dir), "page_id", "id"
    ) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 2),
    ]
    assert collect_sorted_tuples(
        ingest.report_pull_restart_points(spark, data_dir).drop("pull_id")
    ) == [
        (False, 2, 1, 2),
        (True, None, 2, 3),
    ]
    assert collect_sorted_tuples(
        ingest.ingest_catalog(spark, data_dir), "endpoint", "seq", "drug_code"
    ) == [
        ("activeingredient", 1, 7),
        ("drugproduct", 1, 9),
        ("drugproduct", 2, 7),
        ("drugproduct", 3, 8),
    ]


def test_directory_names_are_not_treated_as_globs(spark, tmp_path):
    tables = {
        "published_scores": [{"din": "1", "risk_score": 0.9}],
        "report_updates": [update(1, 7, "1", None)],
    }
    data_dir = write_tables(tmp_path / "run [1] {é,*} 5%", **tables)
    assert collect_sorted_tuples(
        dashboard.export_ranked_scores(spark, data_dir, data_dir), "position", "din"
    ) == [(1, "1")]
    assert collect_sorted_tuples(
        stream_high_risk_alerts(spark, data_dir, data_dir), "id", "din"
    ) == [(7, "1")]
    for _ in range(2):
        assert (
            JobOutput(spark, data_dir)
            .resume_table("numbers", lambda: spark.range(3))
            .count()
            == 3
        )


def test_job_output_records_row_counts_including_empty_results(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    output.save_csv("some", spark.range(7).orderBy("id"))
    output.save_table(
        "none",
        spark.range(7)
        .groupBy("id")
        .count()
        .where("count > 1")
        .join(spark.range(3), "id"),
    )
    assert output.saved_rows == {"some": 7, "none": 0}
