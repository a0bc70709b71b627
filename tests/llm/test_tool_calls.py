"""Tests for tool call linking and validation. All conversations and tools are synthetic."""

import json
import random

from pyspark.sql.functions import col, lit, parse_json, try_parse_json

from rxtrends.llm.json_schema import find_schema_violations
from rxtrends.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    sort_calls_topologically,
    link_tool_calls,
)
from rxtrends.session import create_local_dataframe
from tests.llm.corpus import get_physical_plan, uses_python_udf

WEATHER = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "near": {
            "type": ["array", "null"],
            "items": {"properties": {"km": {"type": "number"}}, "required": ["km"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = [
    ("weather", json.dumps(WEATHER)),
    ("any", "{}"),
    ("any", "{}"),
    ("cut", "{"),
    (None, None),
]


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(turn, *calls, text=None, conv_id=1):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_message(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows, tools=TOOLS):
    schema = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}"
    messages_df = create_local_dataframe(spark, rows, f"{schema}, tool_call_id string")
    conflicting_columns = dict.fromkeys(
        ["name", "step", "call_id", "problems", "content"], lit("clash")
    )
    tools_df = create_local_dataframe(spark, tools, "name string, parameters string")
    return link_tool_calls(
        messages_df.withColumns(conflicting_columns),
        tools_df.withColumn("turn", lit(0)),
    )


def collect_problems(df):
    return sorted(
        ((r.turn, r.step, r.call_id, r.problems) for r in df.collect()), key=str
    )


def test_links_calls_into_expected_transcript(spark):
    arguments = '{ "near": [{"z": true, "km": 1.50}],\n "city": "K\\u00f6ln" }'
    rows = [
        make_tool_message(3, "a", 'first "result"'),
        (1, 0, "user", "Hi\n", None, None),
        make_assistant_message(
            1,
            call("b", "a"),
            call("a", name="weather", arguments=arguments),
            text="Wait.",
        ),
        make_tool_message(2, "b"),
        make_assistant_message(4, text="Done."),
    ]
    result_df = run_link_tool_calls(spark, rows)
    sorted_rows = sorted(result_df.collect())
    assert [row.message for row in sorted_rows] == [
        '{"content":"Hi\\n","role":"user"}',
        '{"content":"Wait.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"city":"Köln","near":[{"km":1.5,"z":true}]},'
        '"id":"a","name":"weather"}}',
        '{"content":"first \\"result\\"","name":"weather","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{},"depends_on":["a"],'
        '"id":"b","name":"any"}}',
        '{"content":"ok","name":"any","role":"tool","tool_call_id":"b"}',
        '{"content":"Done.","role":"assistant"}',
    ]
    assert not any(row.problems for row in sorted_rows)
    assert not uses_python_udf(result_df) and "SortMergeJoin" not in get_physical_plan(
        result_df
    )


def test_topological_sort_matches_reference_on_random_graphs(spark):
    rng = random.Random(16)
    ids = [str(n) for n in range(8)]
    graphs = [
        [call(i, *rng.sample(ids, rng.choice([0, 0, 1, 2]))) for i in ids]
        for _ in range(60)
    ]
    df = create_local_dataframe(
        spark, [(graph,) for graph in graphs], f"calls {TOOL_CALLS_SCHEMA}"
    )
    orders = df.select(sort_calls_topologically(col("calls"))).collect()
    for graph, (order,) in zip(graphs, orders, strict=True):
        pending, expected = {c["id"]: set(c["depends_on"]) for c in graph}, []
        while ready := [i for i, deps in pending.items() if deps.isdisjoint(pending)]:
            expected += [(i, False) for i in ready]
            pending = {i: deps for i, deps in pending.items() if i not in ready}
        assert [(e.call.id, e.is_blocked) for e in order] == expected + [
            (i, True) for i in pending
        ]


def test_schema_violations(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "near": null}': [],
        '{"days": 2.5}': ["$.city: required", "$.days: type"],
        '{"city": "O", "days": 0}': ["$.city: minLength", "$.days: minimum"],
        '{"city": "Kristiansand", "days": 8}': ["$.city: maxLength", "$.days: maximum"],
        '{"city": null, "days": "9"}': ["$.city: type", "$.days: type"],
        '{"city": "Oslo", "unit": "0", "x": {}}': ["$.unit: enum", "$.x: unexpected"],
        '{"city": "Oslo", "near": [{"km": 1}, {}, {"km": true}]}': [
            "$.near[1].km: required",
            "$.near[2].km: type",
        ],
        "[]": ["$: type"],
        None: [],
    }
    df = create_local_dataframe(spark, [(text,) for text in cases], "value string")
    violations = find_schema_violations(
        try_parse_json("value"), parse_json(lit(json.dumps(WEATHER)))
    )
    assert dict(df.select("value", violations).collect()) == cases


def test_reports_all_problems_without_dropping_rows(spark):
    late_call = call("late", "lost", name="weather", arguments=None)
    rows = [
        make_assistant_message(
            1,
            call("lost"),
            call("odd", name="cut", arguments="{no"),
            call("early", "late"),
        ),
        make_assistant_message(2, call("x", "y"), call("y", "x"), late_call),
        *(
            make_tool_message(5, call_id)
            for call_id in ("odd", "early", "x", "y", "y", "stray")
        ),
        make_tool_message(0, "late"),
        make_tool_message(5, "lost", conv_id=2),
    ]
    assert collect_problems(run_link_tool_calls(spark, rows)) == [
        (1, 1, "lost", ["missing_result"]),
        (1, 3, "odd", ["unknown_tool", "malformed_arguments"]),
        (1, 4, "odd", []),
        (1, 5, "early", ["missing_dependency"]),
        (1, 6, "early", []),
        (2, 1, "late", ["$.city: required"]),
        (2, 2, "late", ["result_before_call"]),
        (2, 3, "x", ["dependency_cycle"]),
        (2, 4, "x", []),
        (2, 5, "y", ["dependency_cycle"]),
        (2, 6, "y", ["duplicate_result"]),
        (2, 6, "y", ["duplicate_result"]),
        (5, 0, "lost", ["orphan_result"]),
        (5, 0, "stray", ["orphan_result"]),
    ]


def test_handles_nulls_duplicate_ids_and_long_results(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, None, None, None),
        make_assistant_message(1, call(None, None), None),
        make_tool_message(2, None),
    ]
    rows += [
        make_assistant_message(3, call("a")),
        make_assistant_message(3, call("a")),
        make_tool_message(4, "a", long_text),
    ]
    rows += [
        make_assistant_message(5, call("b"), conv_id=None),
        make_tool_message(6, "b", None, conv_id=None),
    ]
    result_df = run_link_tool_calls(spark, rows)
    assert collect_problems(result_df) == [
        (1, 1, None, ["missing_id", "missing_result"]),
        (2, 0, None, ["orphan_result"]),
        (3, 1, "a", ["duplicate_id"]),
        (3, 1, "a", ["duplicate_id"]),
        (3, 2, "a", []),
        (5, 1, "b", ["missing_result"]),
        (6, 0, "b", ["orphan_result"]),
        (None, 0, None, ["missing_role", "missing_turn"]),
    ]
    assert long_text in [
        json.loads(row.message).get("content") for row in result_df.collect()
    ]


def test_empty_tables(spark):
    assert run_link_tool_calls(spark, []).collect() == []
    rows = [make_assistant_message(1, call("a")), make_tool_message(2, "a")]
    assert collect_problems(run_link_tool_calls(spark, rows, [])) == [
        (1, 1, "a", ["unknown_tool"]),
        (1, 2, "a", []),
    ]
