"""Tests for column expressions, using Python's parsers as the reference. Malformed inputs are synthetic."""

import ast
import json
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, get, lit

from shortfall.functions.json_text import parse_document_sql, parse_records_sql
from shortfall.functions.literals import extract_dict_string
from shortfall.functions.names import company_key
from shortfall.functions.numbers import (
    format_mean_percent,
    is_high_risk,
    normalize_din,
    risk_percent,
)
from shortfall.functions.sql_text import double_sql, text_sql
from shortfall.functions.times import (
    days_between,
    event_start,
    parse_instant,
    utc_date,
    utc_week_start,
)
from shortfall.runtime import create_small_df
from tests.support import collect_rows, utc


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        # Coalesce stops the optimizer from evaluating the expression locally, so the generated code is tested.
        return [
            row["result"]
            for row in collect_rows(
                df.coalesce(1).select(column_fn("value").alias("result"))
            )
        ]

    return evaluate_expression


def assert_maps(evaluate, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(column_fn, expected, data_type), strict=True))
        == expected
    )


def test_din_variants_normalize_to_same_key(evaluate):
    variants = [
        "101",
        "00000101",
        "101.0",
        "101.",
        " 101 ",
        "+101",
        "0" * 50 + "101." + "0" * 50,
        "1.01e2",
        "1010E-1",
    ]
    invalid = [
        None,
        "",
        " ",
        "pending",
        "12.5",
        "101.0000000000000000000001",
        "1 01",
        "101\n",
        "\t101",
        "١٠١",
        "1e30",
        ".",
    ]
    invalid += ["NaN", "0x10", "101L", "1_0", "--1", "1.5e0", str(2**63)]
    invalid += ["1e-25", "1.00000000000000000001e0", "1e", "e1", "+", "1e9999"]
    variants += ["0." + "0" * 40 + "101e43", "101" + "0" * 40 + "e-40"]
    edge_cases = {
        "0": "0",
        "-0.0": "0",
        ".0": "0",
        "-7": "-7",
        str(2**63 - 1): str(2**63 - 1),
        str(-(2**63)): str(-(2**63)),
    }
    edge_cases |= {
        text: str(int(Decimal(text)))
        for text in ("0e-25", "-2.5e3", ".1e19", "2.242963E7")
    }
    assert_maps(
        evaluate,
        normalize_din,
        dict.fromkeys(variants, "101") | dict.fromkeys(invalid) | edge_cases,
    )


def test_parse_instant_applies_offsets_and_rejects_invalid_formats(evaluate):
    valid = {
        "2024-01-01": utc(2024, 1, 1),
        " 2024-02-29 ": utc(2024, 2, 29),
        "2024-01-01 10:20:30": utc(2024, 1, 1, 10, 20, 30),
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        "2023-12-31T19:00:00-05:00": utc(2024, 1, 1),
        "2023-12-31T23:30:00-00:30": utc(2024, 1, 1),
        "2024-01-01T05:30:00.5+05:30": utc(2024, 1, 1, 0, 0, 0, 500_000),
        "2024-01-01T00:00:00.123456789Z": utc(2024, 1, 1, 0, 0, 0, 123_456),
        "1582-10-10": utc(1582, 10, 10),
        "9999-12-31T23:59:59Z": utc(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "TBD",
        "2024",
        "2024-01",
        "2024-1-1",
        "10:20:30",
        "01/02/2024",
        "2024-01-01T10:20",
        "2024-01-01Z",
    ]
    invalid += [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01\n",
    ]
    invalid += [
        "2024-01-01T00:00:00+0500",
        "2024-01-01T00:00:00+05:60",
        "2024-01-01T00:00:00 UTC",
        "now",
    ]
    assert_maps(evaluate, parse_instant, valid | dict.fromkeys(invalid))


def test_event_start_falls_back_when_actual_start_is_unparseable(evaluate):
    expected = {
        "2020-01-01": utc(2020, 1, 1),
        "unknown": utc(2021, 1, 1),
        None: utc(2021, 1, 1),
    }
    assert_maps(
        evaluate,
        lambda actual_start: event_start(actual_start, "'2021-01-01'"),
        expected,
    )


def test_days_between_floors_elapsed_days(evaluate):
    expected = {
        utc(2023, 12, 31, 5): 0,
        utc(2023, 12, 31): 1,
        utc(2024, 1, 1): 0,
        utc(2024, 1, 1, 1): -1,
        None: None,
    }
    assert_maps(
        evaluate,
        lambda start: days_between(start, lit(utc(2024, 1, 1))),
        expected,
        "timestamp",
    )


def test_calendar_dates_are_in_utc(evaluate):
    assert evaluate(
        utc_date, [utc(2024, 1, 1), utc(1969, 12, 31, 23)], "timestamp"
    ) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(
        utc_week_start, [utc(2024, 1, 8), utc(2024, 1, 7, 23)], "timestamp"
    ) == [
        date(2024, 1, 8),
        date(2024, 1, 1),
    ]


def reference_label(literal):
    try:
        value = ast.literal_eval(literal)
    except (ValueError, SyntaxError):
        return None
    return (
        value["label"]
        if isinstance(value, dict) and isinstance(value.get("label"), str)
        else None
    )


def test_extract_dict_string_matches_literal_eval(evaluate):
    literals = [
        "{'x': None, 'label': 'None of it'}",
        '{"label": "l\'a", "on": True}',
        r"{'label': 'a\'b\"c\\xa0\xa0\n\u2028'}",
        r"{'label': '\ufeff\a\101\U0001f600\ufffe'}",
        r"{'label': 'x', 'path': 'C:\users'}",
        r"{'label': '\xZZ'}",
        r"{'label': '\U00110000'}",
        "{'label': ''}",
        "{'label': '{\"a\": [1]}', 'x': [[]]}",
        "{'label': {'label': 'inner'}}",
        "{'inner': {'label': 'x'}}",
        "{'note': \"'label': 'x'\"}",
        "{'label': 'first', 'label': 'last'}",
        "{'label': 'first', 'label': None}",
        " { 'label' : 'spaced' , } ",
        "{1: (2, -3.5e-07), None: (), 'label': '(x,)'}",
        "{'label': 5}",
        *(
            f"{{'label': 'shortage', 'x': {value}}}"
            for value in ("(1, 2]", "[1, 2)", "[(1])", "[,]", "(,)", "{,}")
        ),
        *(
            f"{{'label': 'shortage', 'x': {value}}}"
            for value in ("007", "00", "007.5", "01e2", "1e", "[1,,]", "[1,]")
        ),
        *(
            f"{{'label': 'shortage', 'x': {value}}}"
            for value in ("{1, 2}", "{'a', (1, 'b'),}", "{1 2}", "{1, 2: 3}")
        ),
        "{'label': 'shortage', 'x': [1)",
        "{'label': {'shortage'}}",
        "{'label': ['a']}",
        "{'Label': 'x'}",
        "{'label': 'x', 'y': null}",
        "{'label': 'x'} junk",
        "{'label': 'x'}}",
        "{'label': 'x'}, {'label': 'y'}",
        "{'label': 'x'}, 'y': 1",
        "{'label': 'x' 'y': 1}",
        "[{'label': 'x'}]",
        "{label: 'x'}",
        "'label'",
        "{}",
        "",
        repr(
            {"note": "a'b\"" * 20_000, "list": [None] * 20_000, "label": "\\" * 20_000}
        ),
    ]
    assert_maps(
        evaluate,
        lambda column: extract_dict_string(column, "label"),
        {literal: reference_label(literal) for literal in literals},
    )


def test_surrogate_and_unknown_escapes_do_not_raise(evaluate):
    literals = [
        r"{'label': '\ud83d\ude00'}",
        r"{'label': 'a\ud800b'}",
        r"{'label': 'a\qb'}",
    ]
    assert evaluate(lambda column: extract_dict_string(column, "label"), literals) == [
        "😀",
        "a?b",
        r"a\qb",
    ]


TEXTS = st.text(
    st.sampled_from("'\"\\{}[](),: xuUN\n\xa0\U000e0001")
    | st.characters(codec="utf-8"),
    max_size=6,
)
KEYS = st.sampled_from(["label", "id", "None"]) | TEXTS
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | TEXTS | TEXTS,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(KEYS, inner, max_size=2),
    max_leaves=4,
)


@settings(max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(st.dictionaries(KEYS, VALUES, max_size=3), TEXTS),
        min_size=10,
        max_size=20,
    )
)
def test_extract_dict_string_matches_literal_eval_on_generated_dicts_and_fragments(
    evaluate, samples
):
    dict_reprs = [
        repr(value)
        for entries, text in samples
        for value in (entries, entries | {"label": text})
    ]
    literals = [
        fragment
        for literal in dict_reprs
        for offset in range(len(literal))
        for fragment in (literal[:offset], literal[offset:])
        if fragment[:1] == "{"
    ]
    assert_maps(
        evaluate,
        lambda column: extract_dict_string(column, "label"),
        {literal: reference_label(literal) for literal in literals},
    )


def test_accepts_only_single_complete_json_document(evaluate):
    invalid = [
        None,
        "",
        "null",
        "[]",
        "1",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]}',
        '{"a": 1},{"a": 1}',
    ]
    invalid += ["{'a': 1}", '{"a": 1,}', '{"a": 1, "b": NaN}', '{"a": 1, "b": [1, }']
    expected = dict.fromkeys(invalid) | {
        ' {\n"b": [{}], "a": 1}\n': {"a": 1},
        "{}": {"a": None},
    }
    assert_maps(
        evaluate,
        lambda column: expr(parse_document_sql(column, "struct<a: int>")),
        expected,
    )


def test_json_type_mismatch_nulls_only_affected_value(evaluate):
    body = json.dumps([{"a": 1, "b": "x"}, {"a": "one", "b": 2}, 3, None])
    [records] = evaluate(
        lambda column: expr(parse_records_sql(column, "struct<a: int, b: string>")),
        [body],
    )
    assert [(record or {}).get("a") for record in records] == [1, None, None, None]
    assert [(record or {}).get("b") for record in records] == ["x", "2", None, None]


def test_risk_percent_matches_numpy_rounding_on_ties(evaluate):
    scores = np.arange(2001) / 2000
    assert (
        evaluate(risk_percent, scores.tolist(), "double")
        == (scores * 100).round(1).tolist()
    )


def test_high_risk_threshold_uses_rounded_percentage(evaluate):
    assert evaluate(is_high_risk, [0.7004, 0.7006, None, float("nan")], "double") == [
        False,
        True,
        False,
        False,
    ]


def test_format_mean_percent_rounds_half_to_even(evaluate):
    pairs = [(total, count) for count in (1, 2, 3, 4) for total in range(0, 30)] + [
        (841 * 10**15 + 1, 2 * 10**15)
    ]
    expected = [
        f"{(Decimal(total) / count / 10).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}%"
        for total, count in pairs
    ]
    actual = evaluate(
        lambda pair: format_mean_percent(get(pair, 0), get(pair, 1)),
        [*pairs, (None, 0)],
        "array<bigint>",
    )
    assert actual == [*expected, "—"]


def test_company_key_merges_name_variants_but_not_distinct_companies(evaluate):
    companies = [
        [
            "SANTÉ VERTE LTÉE",
            " santé  verte ltée.",
            "SANTE\u0301 VERTE LTE\u0301E",
            "Sante-Verte Limited",
        ],
        ["ACME & CO., LLC", "Acme and Company L.L.C."],
        ["ACME INC", "Acme, Incorporated"],
        ["ACME LTD"],
        ["ACNE INC"],
        ["武田", "武田。"],
        ["?"],
        ["-"],
    ]
    keys = [set(evaluate(company_key, variants)) for variants in companies]
    assert [len(group) for group in keys] == [1] * len(companies)
    assert len(set.union(*keys)) == len(companies)


def test_sql_literals_round_trip(spark):
    texts = ["", "it's \\ ${env:HOME} `β` 😀\n"]
    numbers = [0.1 + 0.2, 5e-324, -1e308, float("inf")]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text_sql, texts), *map(double_sql, numbers))
            .first()
        )
        == texts + numbers
    )
