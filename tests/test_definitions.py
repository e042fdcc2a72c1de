"""Tests that each job with a SQL definition returns the same rows and column types as that definition."""

import pyarrow as pa
import pytest

from shortfall.definitions import has_sql, build_query
from shortfall.jobs import JOBS
from tests.support import assert_same_rows, query_duckdb


class DefinitionChecksMixin:
    @pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
    def test_job(self, job_results, folder, name):
        actual = job_results[name].result()
        expected = query_duckdb(folder, build_query(name))
        assert expected.num_rows > 0
        assert column_types(actual) == column_types(expected)
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


class TestOnSampleTables(DefinitionChecksMixin):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, small_dir):
        return small_dir


@pytest.mark.usefixtures("many_partitions", "scalable_plans_only")
class TestOnAwkwardTables(DefinitionChecksMixin):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, awkward_dir):
        return awkward_dir


def column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
