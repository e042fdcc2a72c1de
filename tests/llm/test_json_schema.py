import json

import pytest
from pyspark.sql.functions import col, parse_json, to_json

from shortfall.llm.json_schema import (
    compile_schema,
    parse_json_strict,
    schema_violations,
)
from shortfall.runtime import create_small_df
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

# The schemas and arguments in this file are synthetic test data.
TRIP_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"], "minLength": 2, "maxLength": 3},
        "prices": {"additionalProperties": {"type": "number"}},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "required": ["days"],
                "properties": {"days": {"type": "integer", "minimum": 1, "maximum": 9}},
            },
        },
    },
}
TRIP_CASES = [
    ({"stops": [{"days": 2.0}], "mode": None, "note": None, "prices": {"a": 1.5}}, []),
    ({"stops": [{"days": 9, "more": 1}, 5], "mode": 2, "note": "é😀"}, []),
    ({}, ["$.stops: required"]),
    ([], ["$: type"]),
    (
        {"stops": [], "mode": "2", "other": 1},
        ["$.mode: enum", "$.other: not allowed", "$.stops: minItems"],
    ),
    (
        {"stops": "[1]", "note": 12, "prices": {"a": "1"}},
        ["$.note: type", "$.prices.a: type", "$.stops: type"],
    ),
    (
        {"stops": [{"days": 0}, {}]},
        ["$.stops[0].days: minimum", "$.stops[1].days: required"],
    ),
    (
        {"stops": [{"days": 10}, {"days": 1.5}]},
        ["$.stops[0].days: maximum", "$.stops[1].days: type"],
    ),
    (
        {"stops": [{"days": True}], "note": "x"},
        ["$.note: minLength", "$.stops[0].days: type"],
    ),
    ({"stops": [1, 2, 3], "note": "long"}, ["$.note: maxLength", "$.stops: maxItems"]),
]
TREE_SCHEMA = {
    "$ref": "#/$defs/a~1node",
    "$defs": {
        "a/node": {
            "properties": {
                "size": {"minimum": 0},
                "parts": {"items": {"$ref": "#/$defs/a~1node"}},
            }
        }
    },
}
NULLABLE_CODES_SCHEMA = {
    "items": {"anyOf": [{"type": "string", "pattern": "^[A-Z]{2}$"}, {"type": "null"}]}
}
ONE_OF_MULTIPLES_SCHEMA = {"items": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}}
INTEGER_EXCEPT_ONE_SCHEMA = {"allOf": [{"type": "integer"}, {"not": {"const": 1}}]}
NESTED_COMBINATORS_SCHEMA = {
    "items": {"not": {"anyOf": [{"const": None}, INTEGER_EXCEPT_ONE_SCHEMA]}}
}

CASES = [
    *((TRIP_SCHEMA, value, expected) for value, expected in TRIP_CASES),
    (
        TREE_SCHEMA,
        {"size": 1, "parts": [{}, {"parts": [{"size": -1}]}]},
        ["$.parts[1].parts[0].size: minimum"],
    ),
    (NULLABLE_CODES_SCHEMA, ["CA", None, "ca", 7], ["$[2]: anyOf", "$[3]: anyOf"]),
    (ONE_OF_MULTIPLES_SCHEMA, [4, 9, 6, 5], ["$[2]: oneOf", "$[3]: oneOf"]),
    (NESTED_COMBINATORS_SCHEMA, [1, "x", None, 2], ["$[2]: not", "$[3]: not"]),
    (
        {"allOf": [{"required": ["a"]}, {"required": ["a", "b"]}]},
        {},
        ["$.a: required", "$.b: required"],
    ),
    ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, 1, ["$: type"]),
    ({"$ref": "#/$defs/absent"}, 1, ["$: unknown schema"]),
    ({"items": {"multipleOf": 0.1}}, [0.3, 0.35, "0.35"], ["$[1]: multipleOf"]),
    ({"items": {"exclusiveMinimum": 0}}, [0, 0.5], ["$[0]: exclusiveMinimum"]),
    ({"items": {"exclusiveMaximum": 1}}, [0.5, 1], ["$[1]: exclusiveMaximum"]),
    (
        {"prefixItems": [{"type": "string"}, True], "items": False},
        [1, 2, 3],
        ["$[0]: type", "$[2]: not allowed"],
    ),
    (
        {"items": {"uniqueItems": True}},
        [[1, "1"], [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}]],
        ["$[1]: uniqueItems"],
    ),
    ({"items": {"minProperties": 1}}, [{}, {"a": 1}, []], ["$[0]: minProperties"]),
    ({"maxProperties": 1}, {"a": 1, "b": 2}, ["$: maxProperties"]),
    ({"items": {"pattern": "b+"}}, ["abba", "a", 1], ["$[1]: pattern"]),
    (
        {"properties": {"type": {"const": "a"}, "pattern": {}}},
        {"type": "b", "pattern": "x"},
        ["$.type: const"],
    ),
    (
        {
            "items": {
                "pattern": "(",
                "multipleOf": 0,
                "exclusiveMinimum": True,
                "anyOf": [],
            }
        },
        ["x", 1],
        [],
    ),
    (False, {}, ["$: not allowed"]),
    ({}, None, []),
]


def test_strict_parsing_returns_null_for_malformed_json(spark):
    malformed = [
        "{} x",
        "1]",
        "1}",
        "1,2",
        '1,"b":2',
        '{"a":1,"a":2}',
        "{'a':1}",
        "",
        None,
    ]
    texts_df = create_small_df(
        spark,
        enumerate(['{"b": 1.50, "a": "\\u00e9"}', " [1] ", *malformed]),
        "id int, text string",
    )
    parsed_df = texts_df.select("id", to_json(parse_json_strict(col("text"))))
    assert [text for _, text in collect_sorted_tuples(parsed_df)] == [
        '{"a":"é","b":1.5}',
        "[1]",
        *[None] * 9,
    ]


def test_reports_schema_violations_at_every_nesting_level(spark):
    rows = [
        (i, json.dumps(schema), json.dumps(value))
        for i, (schema, value, _) in enumerate(CASES)
    ]
    cases_df = create_small_df(
        spark, rows, "id int, schema string, value string"
    ).repartition(2)
    compiled_df = cases_df.withColumn("rules", compile_schema(parse_json("schema")))
    violations_df = compiled_df.select(
        "id", schema_violations(parse_json("value"), col("rules"))
    )
    assert [violations for _, violations in collect_sorted_tuples(violations_df)] == [
        expected for *_, expected in CASES
    ]
