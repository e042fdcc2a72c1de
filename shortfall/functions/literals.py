"""Extract values from dictionaries that a CSV export serialized as Python literals.

These cells are not valid JSON: a single ``None``, ``True`` or Python-only escape makes ``from_json``
reject the whole cell. A regex fast path handles nearly all of them, and the rest are converted
to JSON before parsing.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shortfall.functions.json_text import parse_document_sql
from shortfall.functions.sql_text import matches_sql, text_sql, let_sql

_CHARACTER_CODE = r"x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:10|0\p{XDigit})\p{XDigit}{4}"
_ESCAPE = rf"\\(?:[^xuU]|{_CHARACTER_CODE})"
_IN_SINGLE_QUOTES = rf"[^'\\\r\n]*(?:{_ESCAPE}[^'\\\r\n]*)*+"
_IN_DOUBLE_QUOTES = rf'[^"\\\r\n]*(?:{_ESCAPE}[^"\\\r\n]*)*+'
_STRING = rf"""(?>'{_IN_SINGLE_QUOTES}'|"{_IN_DOUBLE_QUOTES}")"""
_NUMBER = r"[+-]?(?:(?:\d++\.\d*+|\.\d++|\d++(?=[eE]))(?:[eE][+-]?\d++)?|0++|[1-9]\d*+)"
_CONSTANT = rf"(?:None|True|False|{_NUMBER})"
_SCALAR = rf"(?:{_STRING}|{_CONSTANT})"
_FLAT_TUPLE = rf"\(\s*+(?:{_SCALAR}\s*+(?:,\s*+|(?=\))))*+\)"
_SET = rf"\{{\s*+(?:(?:{_SCALAR}|{_FLAT_TUPLE})\s*+(?:,\s*+|(?=\}})))++\}}"
_LEADING_COMMA = r"[\[({]\s*+,"

# A trailing comma is tokenized together with the closing bracket that follows it.
_PUNCTUATION = r"(?:,\s*+[\])}]|[\[\](){},:\s])"

# Lists and tuples map to different JSON structures so that mismatched brackets fail to parse.
_JSON_BRACKETS = """map('[', '[[', ']', ']]', '(', '{"":[', ')', ']}')"""

# Python's single-character escape codes and the characters they represent.
_ESCAPE_LETTERS = "\\'\"abfnrtv"
_ESCAPED_CHARACTERS = "\\'\"\a\b\f\n\r\t\v"


def extract_dict_string(column: str, key: str) -> Column:
    """Extract the string value of a top-level ``key`` from cells such as ``{'id': 1, 'label': 'x'}``.

    Return null if the cell is malformed or not a dictionary, or if the value is missing or not a string.
    """
    may_have_key = matches_sql(column, rf"(?s){re.escape(key)}.\s*:\s*{_STRING}.*\}}")
    raw = f"coalesce({_extract_with_regex(column, key)}, if({may_have_key}, {_extract_with_json(column, key)}, NULL))"
    backslash = text_sql("\\")
    return expr(
        let_sql(
            raw,
            "text",
            f"if(contains(text, {backslash}), {_unescape_sql('text')}, text)",
        )
    )


def _extract_with_regex(cell: str, key: str) -> str:
    """Validate and extract in one regex match. Handles the common case: simple keys and at most one nesting level."""
    key_prefix = r"""(?:'\w*'|"\w*"): """
    scalar = rf"(?>0|[1-9]\d*|{_STRING}|None|True|False)"
    nested_dict = rf"\{{{key_prefix}{scalar}(?:, {key_prefix}{scalar})*+\}}"
    other_entry = rf"(?!.{re.escape(key)}){key_prefix}(?:{scalar}|{nested_dict})"
    quoted_value = rf"""(['"])((?<='){_IN_SINGLE_QUOTES}|(?<="){_IN_DOUBLE_QUOTES})\1"""
    target_entry = rf"""(?:'{re.escape(key)}'|"{re.escape(key)}"): {quoted_value}"""
    cell_pattern = rf"^\{{(?:{other_entry}, )*+{target_entry}(?:, {other_entry})*+\}}\z"
    return f"get(regexp_extract_all({cell}, {text_sql(cell_pattern)}, 2), 0)"


def _extract_with_json(cell: str, key: str) -> str:
    """Convert the cell to JSON and extract the value with Spark's JSON parser.

    Strings are hex-encoded. This avoids translating their escape sequences and doubles as a
    type check: a value that fails to hex-decode was not a string.
    """
    json_replacements = {
        _STRING: """'"' || hex(substr(token, 2, len(token) - 2)) || '"'""",
        f"(?:{_CONSTANT}|{_SET})": """'"constant"'""",
        _LEADING_COMMA: "'malformed'",
        _PUNCTUATION: f"coalesce({_JSON_BRACKETS}[right(token, 1)], right(token, 1))",
        "(?s:.)": "'malformed'",
    }
    hex_key = key.encode().hex().upper()
    document = parse_document_sql(
        _replace_tokens_sql(cell, json_replacements), f"struct<`{hex_key}`: string>"
    )
    return f"string(unhex({document}.`{hex_key}`))"


def _unescape_sql(text: str) -> str:
    utf32_digits = (
        r"replace(replace(replace(token, r'\x', '000000'), r'\u', '0000'), r'\U', '')"
    )
    replacements = {
        # Prepend a space so the decoder does not strip a leading byte order mark.
        rf"(?:\\(?:{_CHARACTER_CODE}))++": f"substr(decode(unhex('00000020' || {utf32_digits}), 'UTF-32'), 2)",
        r"\\[0-7]{1,3}": "decode(unhex(lpad(conv(substr(token, 2), 8, 16), 8, '0')), 'UTF-32')",
        rf"\\[{re.escape(_ESCAPE_LETTERS)}]": (
            f"translate(right(token, 1), {text_sql(_ESCAPE_LETTERS)}, {text_sql(_ESCAPED_CHARACTERS)})"
        ),
        r"\\?[^\\]++": "token",
    }
    return _replace_tokens_sql(text, replacements)


def _replace_tokens_sql(text: str, replacements: Mapping[str, str]) -> str:
    """Build SQL that tokenizes text by regex and replaces each match with its pattern's expression over ``token``."""
    tokens = f"regexp_extract_all({text}, {text_sql('|'.join(replacements))}, 0)"
    cases = " ".join(
        f"WHEN {matches_sql('token', '^' + pattern)} THEN {sql}"
        for pattern, sql in replacements.items()
    )
    return f"array_join(transform({tokens}, token -> CASE {cases} END), '')"
