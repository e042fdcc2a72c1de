"""Readers that locate input tables in a data directory and resolve their columns by name."""

from pyspark.sql import DataFrame, SparkSession

from shortfall.runtime import create_small_df
from shortfall.sources import folders
from shortfall.sources.csv_files import scan_csv
from shortfall.sources.schemas import NESTED_FIELDS, SchemaError, Table, to_schema_ddl

# Maps each expected type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint", "bigint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "string": ("int", "bigint", "double"),
}


def read_table(
    spark: SparkSession, data_dir: str, table: Table, missing_ok: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv``. Either may be a file or a directory.

    Extra columns are dropped, NaN becomes null, and timestamps without a time zone are treated as UTC.
    With ``missing_ok``, a missing table is returned as an empty DataFrame.
    """
    base_path = f"{data_dir}/{table.name}"
    if folders.exists(spark, path := f"{base_path}.parquet"):
        return conform_to_schema(spark.read.parquet(folders.escape_glob(path)), table)
    if folders.exists(spark, path := f"{base_path}.csv"):
        return scan_csv(spark, path, table)
    if missing_ok:
        return create_small_df(spark, [], to_schema_ddl(table.columns))
    raise FileNotFoundError(f"Neither {base_path}.parquet nor {base_path}.csv exists")


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, picking up new files as they arrive."""
    # By default Spark ignores a new file whose modification time is over a week older than the latest file's.
    reader = spark.readStream.schema(to_schema_ddl(table.columns)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{folders.escape_glob(data_dir)}/{{{table.name}.parquet}}")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's declared columns, raising ``SchemaError`` if the schema is incompatible."""
    table.require_columns(df.columns)
    actual_types = dict(df.dtypes)

    def build_cast_sql(name: str, expected_type: str) -> str:
        actual_type = actual_types.get(name, "void")
        if actual_type == "void":
            return f"CAST(NULL AS {expected_type})"
        if name in NESTED_FIELDS and actual_type.startswith(("string", "struct")):
            return name
        if (actual_type, expected_type) == ("timestamp_ntz", "timestamp"):
            return f"CAST({name} || 'Z' AS timestamp)"
        if actual_type != expected_type and actual_type not in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            raise SchemaError(
                f"Column {name} of table {table.name} is {actual_type}, but must be {expected_type}"
            )
        return (
            f"nanvl(CAST({name} AS double), NULL)"
            if expected_type == "double"
            else f"CAST({name} AS {expected_type})"
        )

    return df.selectExpr(
        *(
            f"{build_cast_sql(name, data_type)} AS {name}"
            for name, data_type in table.columns.items()
        )
    )
