"""Expressions that parse a column of CSV text into records, cells and typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all

from shortfall.functions.numbers import parse_integer
from shortfall.functions.sql_text import matches_sql
from shortfall.functions.times import parse_instant

# Strings that spreadsheets and pandas use to represent missing values.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote is special only at the start of a cell. Possessive quantifiers prevent stack overflows on long cells.
_QUOTED_CONTENT = r'[^"]*(?:""[^"]*)*+'
_CELL = rf'(?>(?:"{_QUOTED_CONTENT}"?)?[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+)'
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"

_BOOLEAN = r"(?i)^(?:true|false)\z"


def split_records(content: Column | str) -> Column:
    """Split CSV content into records, header first. Quoted line breaks are preserved and blank lines are skipped."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def split_cells(record: Column | str) -> Column:
    """Split a record into cells without unquoting them."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def unquote_sql(cell: str) -> str:
    """Build SQL that strips a cell's enclosing quotes and unescapes doubled quotes."""
    unquoted = f"""regexp_replace({cell}, '^"({_QUOTED_CONTENT})"?', '$1')"""
    return f"""if(startswith({cell}, '"'), replace({unquoted}, '""', '"'), {cell})"""


def parse_cell(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``. Missing and unparseable values become null."""
    if data_type == "boolean":
        return expr(
            f"CASE WHEN {matches_sql(column, _BOOLEAN)} THEN boolean({column}) END"
        )
    if data_type in ("bigint", "int"):
        return parse_integer(column).try_cast(data_type)
    if data_type == "double":
        return expr(f"nanvl(try_cast({column} AS double), NULL)")
    if data_type == "timestamp":
        return parse_instant(column)
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    return expr(f"CASE WHEN {column} NOT IN ({null_tokens}) THEN {column} END")
