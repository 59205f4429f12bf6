"""Linking, ordering and validation of tool calls.  All transcripts are made up for these tests."""

from __future__ import annotations

import json

from salesmart.llm.tool_calls import canonical_calls

SCHEMAS = {"add": {"required": ["a"], "properties": {"a": {"type": "number"}, "note": {"type": "string"}}}}


def call(name: str, id_: str, **arguments) -> str:
    return json.dumps({"tool_calls": [{"id": id_, "name": name, "arguments": arguments}]})


def test_links_orders_and_validates(spark):
    rows = [
        (1, 0, "user", "please add"),
        (1, 1, "assistant", call("add", "x", note="b", a=1.5)),
        (1, 2, "tool", json.dumps({"tool_call_id": "x", "content": {"z": 1, "b": [2]}})),
        (1, 3, "assistant", call("add", "y", a="${x}")),
        # A call that uses a later one, and two that use each other.
        (2, 1, "assistant", call("add", "p", a=1, note="${q}")),
        (2, 2, "assistant", call("add", "q", a=1)),
        (2, 3, "assistant", call("add", "r", a=1, note="${p}")),
        (3, 1, "assistant", call("other", "u", a="${v}")),
        (3, 2, "assistant", call("add", "v", note="${u}")),
        (4, 1, "assistant", '{"tool_calls": broken'),
        (4, 2, None, None),
        (None, 1, "assistant", call("add", "n", a=1)),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["call_id"]): r for r in canonical_calls(spark, messages, SCHEMAS).collect()}
    assert set(got) == {(1, "x"), (1, "y"), (2, "p"), (2, "q"), (2, "r"), (3, "u"), (3, "v")}
    assert got[1, "x"]["json"] == '{"arguments":{"a":1.5,"note":"b"},"id":"x","name":"add","result":{"b":[2],"z":1}}'
    assert (got[1, "x"]["valid"], got[1, "x"]["result_turn"]) == (True, 2)
    assert (got[1, "y"]["valid"], got[1, "y"]["errors"], got[1, "y"]["result_turn"]) == (False, ["a"], None)
    assert [got[2, c]["level"] for c in "pqr"] == [1, 0, 1]
    assert [got[3, c]["level"] for c in "uv"] == [None, None]
    assert got[3, "u"]["errors"] == ["unknown tool"]


def test_repeated_identifiers_keep_every_call(spark):
    answer = lambda id_, content: json.dumps({"tool_call_id": id_, "content": content})
    rows = [
        (1, 0, "tool", answer("call_0", "before any call")),
        (1, 1, "assistant", call("add", "call_0", a=1)), (1, 2, "tool", answer("call_0", "one")), (1, 3, "tool", answer("call_0", "again")),
        (1, 4, "assistant", call("add", "call_0", a=2, note="${call_0}")),
        (1, 5, "assistant", call("add", "call_0", a=3, note="${call_0} ${late}")), (1, 6, "tool", answer("call_0", "three")),
        (1, 7, "assistant", call("add", "late", a=4)), (1, 8, "assistant", call("add", "call_0", a=5, note="${call_0}")),
    ]
    rows += rows[1:3]  # rows that occur twice
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["turn"]: (json.loads(r["json"])["arguments"]["a"], json.loads(r["json"]).get("result"), r["level"]) for r in canonical_calls(spark, messages, SCHEMAS).collect()}
    assert got == {1: (1, "one", 0), 4: (2, None, 0), 5: (3, "three", 1), 7: (4, None, 0), 8: (5, None, 1)}


def test_nested_schemas(spark):
    place = {"type": "object", "required": ["city"], "properties": {"city": {"type": "string"}}, "additionalProperties": False}
    schema = {
        "required": ["unit"],
        "properties": {"unit": {"enum": ["km", 1]}, "places": {"type": "array", "items": place}, "to": place},
        "additionalProperties": False,
    }
    cases = [
        ({"unit": "km", "places": [{"city": "Oslo"}], "to": {"city": "Rome"}}, []),
        ({"unit": 1, "places": []}, []),
        ({"unit": "m", "places": [{"city": "Oslo"}, {"city": 3}]}, ["places", "unit"]),
        ({"to": {"town": "Rome", "city": "Rome"}, "places": [{}]}, ["places", "to", "unit"]),
        ({"unit": "km", "to": {}, "zoom": 1, "angle": None}, ["to", "angle", "zoom"]),
    ]
    rows = [(1, i, "assistant", call("route", str(i), **arguments)) for i, (arguments, _) in enumerate(cases)]
    got = canonical_calls(spark, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), {"route": schema}).collect()
    assert {r["turn"]: r["errors"] for r in got} == {i: errors for i, (_, errors) in enumerate(cases)}


def test_empty_table(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert canonical_calls(spark, messages, SCHEMAS).count() == 0
