"""Test helpers for building input tables, running the SQL definitions, and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shortfall.definitions import build_query
from shortfall.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.NESTED_FIELDS["type"]: pa.struct({"label": pa.string()}),
    schemas.NESTED_FIELDS["shortage_reason"]: pa.struct(
        {"en_reason": pa.string(), "fr_reason": pa.string()}
    ),
}

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_report(id, din, start=None, end=None, label="shortage", **columns):
    """Build a row for the reports table. Unspecified columns are null."""
    dates = {"actual_start_date": start, "actual_end_date": end}
    return {"id": id, "din": din, "type": repr({"label": label})} | dates | columns


def update(update_id, id, din, updated_at, start=None, label="shortage", **columns):
    """Build an incoming report update row. Unspecified columns are null."""
    update_fields = {
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": utc(2026, 6, 1),
        "type": {"label": label},
    }
    return make_report(id, din, start) | update_fields | columns


def make_product(drug_code, din, company_name=None, class_name="Human"):
    return {
        "drug_code": drug_code,
        "drug_identification_number": din,
        "company_name": company_name,
        "class_name": class_name,
    }


def make_ingredients(*pairs):
    """Build ingredient rows from (drug code, name) pairs given in download order."""
    return [
        {"seq": seq, "drug_code": code, "ingredient_name": name}
        for seq, (code, name) in enumerate(pairs)
    ]


def write_part(data_dir, table_name, rows, part="part-0"):
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].columns.items()
        }
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{part}.parquet")


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to a data directory and return its path. Unspecified tables are empty."""
    for name in TABLES:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_parquet_rows(data_dir, table_name) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_csv_rows(csv_dir) -> list[dict]:
    """Read the rows of every CSV file in a directory, in filename order."""
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def query_duckdb(data_dir, sql) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir, name) -> list[dict]:
    """Run the named SQL definition against a data directory and return its rows."""
    return query_duckdb(data_dir, build_query(name)).to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )


def project_columns(rows: list[dict], columns) -> list[dict]:
    """Return the rows with only the given columns."""
    return [{name: row[name] for name in columns} for row in rows]


def get_physical_plan(df) -> str:
    """Return the physical plan, including the final adaptive (AQE) plan if the DataFrame has been collected."""
    # ``explain`` prints to stdout, which cannot be captured reliably while jobs run concurrently.
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Floats may differ by the tolerance; naive datetimes are treated as UTC."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _to_sorted_tuples(rows):
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def floats_last_key(values):
        return _sort_key([values[index] for index in column_order])

    tuples = [tuple(map(to_naive_utc, row.values())) for row in rows]
    column_order = sorted(
        range(len(tuples[0])),
        key=lambda index: any(isinstance(values[index], float) for values in tuples),
    )
    return sorted(tuples, key=floats_last_key)


def _sort_key(values):
    return [(value is not None, value) for value in values]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
