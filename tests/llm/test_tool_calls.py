import json
import random

import pytest

from shortfall.llm.tool_calls import link_tool_calls
from shortfall.runtime import create_small_df
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import collect_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

# The tools and chat turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
}


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }


def make_assistant_turn(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_turn(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, turns):
    schemas = [
        ("weather", json.dumps(WEATHER_SCHEMA)),
        ("weather", None),
        *[("any", "{}")] * 2,
        (None, "{}"),
        ("bad", "{"),
    ]
    tools_df = create_small_df(spark, schemas, "name string, parameters string")
    return link_tool_calls(
        with_clashing_columns(create_small_df(spark, turns, TURN_SCHEMA)),
        with_clashing_columns(tools_df),
    )


def test_orders_and_serialises_conversation(spark):
    nested_call = {
        "id": "w",
        "function": {
            "name": "weather",
            "arguments": '{ "days": 2.50, "city": "Z\\u00fcrich" }',
        },
    }
    turns = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        make_assistant_turn(1, make_tool_call("s", "w"), nested_call),
        make_tool_turn(2, "s", "dry"),
        (1, 3, "assistant", "Done.", None, None),
        make_tool_turn(4, "w", "sunny"),
    ]
    assert collect_sorted_tuples(
        run_link_tool_calls(spark, turns), "position", "problems", "json"
    ) == [
        (0, [], '{"content":"Say \\"hi\\"\\n","role":"user"}'),
        (1, [], '{"role":"assistant"}'),
        (
            2,
            [],
            '{"arguments":{"city":"Zürich","days":2.5},"id":"w","name":"weather","role":"tool_call"}',
        ),
        (
            3,
            [],
            '{"content":"sunny","name":"weather","role":"tool","tool_call_id":"w"}',
        ),
        (4, [], '{"arguments":{},"id":"s","name":"any","role":"tool_call"}'),
        (5, [], '{"content":"dry","name":"any","role":"tool","tool_call_id":"s"}'),
        (6, [], '{"content":"Done.","role":"assistant"}'),
    ]


def test_reports_all_validation_errors(spark):
    turns = [
        make_assistant_turn(
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("a", "later"),
            make_tool_call("a"),
            make_tool_call(None, "absent", name="bad"),
        ),
        make_tool_turn(1, "a"),
        make_tool_turn(2, "a", "again"),
        make_tool_turn(3, None),
        make_assistant_turn(
            4,
            make_tool_call("later", "a", name="weather"),
            make_tool_call("m", arguments="{broken"),
        ),
        (1, 5, "assistant", "", "[{", None),
        make_tool_turn(0, "a", conv_id=2),
    ]
    rows = collect_sorted_tuples(
        run_link_tool_calls(spark, turns),
        "conv_id",
        "position",
        "kind",
        "call_id",
        "problems",
    )
    assert [row[2:] for row in rows] == [
        ("message", None, []),
        ("call", "a", ["unmet_dependency"]),
        ("call", "a", ["duplicate_id"]),
        ("call", None, ["missing_id", "unmet_dependency", "unknown_tool"]),
        ("result", "a", []),
        ("call", "x", ["unanswered", "cyclic"]),
        ("call", "y", ["unanswered", "cyclic"]),
        ("result", "a", ["duplicate_result"]),
        ("result", None, ["orphan"]),
        ("message", None, []),
        ("call", "later", ["unanswered", "$.city: required"]),
        ("call", "m", ["unanswered", "malformed_arguments"]),
        ("message", None, ["malformed_calls"]),
        ("result", "a", ["orphan"]),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_long_conversation_with_random_dependencies_is_topologically_sorted(spark):
    rng = random.Random(1)
    turns = []
    dependencies = {}
    for turn in range(150):
        call_ids = [f"{turn}-{index}" for index in range(rng.randint(1, 7))]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-6:], min(len(dependencies), rng.randrange(3))
            )
        rng.shuffle(call_ids)
        turns += [
            make_assistant_turn(
                turn,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
            )
        ]
        turns += [make_tool_turn(rng.randrange(150), call_id) for call_id in call_ids]
    rows = collect_rows(run_link_tool_calls(spark, turns))
    assert sorted(row["position"] for row in rows) == list(
        range(150 + 2 * len(dependencies))
    )
    assert not any(row["problems"] for row in rows)
    positions = {(row["kind"], row["call_id"]): row["position"] for row in rows}
    for call_id, dep_ids in dependencies.items():
        assert (
            max((positions["result", dep_id] for dep_id in dep_ids), default=-1)
            < positions["call", call_id]
            < positions["result", call_id]
        )


def test_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    turns = [
        *[
            (None,) * 6,
            make_assistant_turn(1, make_tool_call("a"), conv_id=None),
            make_tool_turn(None, "a", long_text, conv_id=None),
        ]
        * 2,
        (1, 0, "user", "tie", "null", None),
        (1, 0, "user", "", "[]", "ignored"),
        (2, 0, "assistant", None, "[null, 7]", None),
    ]
    rows = collect_sorted_tuples(
        run_link_tool_calls(spark, turns),
        "conv_id",
        "position",
        "kind",
        "problems",
        "json",
    )
    assert [row[:4] for row in rows] == [
        *(
            (None, position, kind, [])
            for position, kind in enumerate(["message", "message", "call", "result"])
        ),
        *[(1, 0, "message", []), (1, 1, "message", []), (2, 0, "message", [])],
        *((2, position, "call", ["missing_id", "unknown_tool"]) for position in (1, 2)),
    ]
    assert rows[0][4] == "{}" and json.loads(rows[3][4])["content"] == long_text


def test_empty_tables_and_chats_without_tools(spark):
    assert collect_rows(run_link_tool_calls(spark, [])) == []
    turns_df = create_small_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    empty_tools_df = create_small_df(spark, [], "name string, parameters string")
    assert collect_sorted_tuples(link_tool_calls(turns_df, empty_tools_df), "json") == [
        ('{"content":"hi","role":"user"}',)
    ]
