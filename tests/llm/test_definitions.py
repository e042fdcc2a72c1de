"""Check that corpus jobs with a SQL definition return exactly the same rows as that query."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortfall.llm.definitions import QUALITY_VERDICTS_SQL, REPEATED_PASSAGES_SQL
from shortfall.llm.queries import quality_verdicts, repeated_passages
from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(medium_dir, tmp_path_factory):
    """Write the sample documents plus rows with a null source: blank texts and pages that share a footer."""
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    texts = [
        None,
        "",
        " \n\t",
        *(
            f"{generate_text(page, page)}\n Page  {page} OF the site"
            for page in range(5, 15)
        ),
    ]
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)],
        sample.schema,
    )
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.concat_tables([sample, extra_docs]), path / "documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("job", "sql", "removals"),
    [
        pytest.param(
            repeated_passages,
            REPEATED_PASSAGES_SQL,
            "n_removed",
            id="repeated_passages",
        ),
        pytest.param(
            quality_verdicts,
            QUALITY_VERDICTS_SQL,
            "n_removed_lines",
            id="quality_verdicts",
        ),
    ],
)
def test_job_matches_sql_definition(spark, folder, job, sql, removals):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(sql)).to_pylist()
    assert any(row[removals] for row in expected)
    assert_same_rows(collect_rows(job(spark, folder)), expected)
