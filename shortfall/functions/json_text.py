"""SQL expression builders for strict JSON parsing of a column or another expression."""

from shortfall.functions.sql_text import text_sql, let_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def parse_document_sql(text: str, data_type: str) -> str:
    """Build SQL that parses exactly one complete JSON document of the given type, or yields null.

    ``from_json`` alone returns partial results for malformed documents and ignores trailing
    content. Parsing the input inside a wrapper document detects both cases. The wrapper's keys
    include a hash of the input, so the input cannot close the wrapper and inject a matching one.
    """
    open_key, close_key = (
        f"'{prefix}' || xxhash64({text})" for prefix in ("open", "close")
    )
    wrapped = f"""'{{"parts":{{"' || {open_key} || '":[' || {text} || '],"' || {close_key} || '":null}}}}'"""
    parsed = f"from_json({wrapped}, 'parts map<string, array<{data_type}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    documents = "get(map_values(outcome.parts), 0)"
    is_wrapper_intact = f"map_keys(outcome.parts) = array({open_key}, {close_key})"
    is_valid = (
        f"outcome.corrupt IS NULL AND {is_wrapper_intact} AND size({documents}) = 1"
    )
    return let_sql(parsed, "outcome", f"if({is_valid}, {documents}[0], NULL)")


def quote_decimals_sql(text: str, key: str) -> str:
    """Build SQL that quotes JSON decimals under ``key``, which Spark would otherwise reformat, e.g. with exponents."""
    decimal_pattern = (
        rf'("{key}"\s*:\s*)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
    )
    return f"""regexp_replace({text}, {text_sql(decimal_pattern)}, '$1"$2"')"""


def parse_elements_sql(elements: str, record_type: str) -> str:
    """Build SQL that parses an array of JSON strings into structs. A type mismatch nulls only that field or element."""
    return f"transform({elements}, element -> from_json(element, '{record_type}'))"


def parse_records_sql(text: str, record_type: str) -> str:
    """Build SQL that parses a complete JSON array into structs, or yields null.

    A type mismatch nulls only the affected field or element. Arrays containing a mismatch
    are parsed a second time, element by element.
    """
    fallback = parse_elements_sql(
        parse_document_sql(text, "array<string>"), record_type
    )
    return f"coalesce({parse_document_sql(text, f'array<{record_type}>')}, {fallback})"
