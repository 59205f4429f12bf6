"""Linking of tool calls and results in chat transcripts, as DataFrame expressions.

An assistant message may carry ``{"tool_calls": [{"id", "name", "arguments"}, ...]}``
and a tool message ``{"tool_call_id", "content"}``.  Calls and results are joined by
identifier, put in an order in which every call follows the calls whose results it
uses, checked against the tools' schemas, and written as canonical JSON: keys sorted,
no white space.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.runtime import stored

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:variant>>>"
RESULT = "struct<tool_call_id:string,content:variant>"
REFERENCE = r"\$\{([^}]+)\}"
# Types of JSON Schema and the type names that a parsed value can have.
TYPES = {
    "string": r"STRING",
    "integer": r"BIGINT",
    "number": r"BIGINT|DOUBLE|DECIMAL\(.*",
    "boolean": r"BOOLEAN",
    "array": r"ARRAY<.*",
    "object": r"OBJECT<.*",
}


def member(value: Column, name: str) -> Column:
    """A member of an object, null if it has none of that name."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def members(value: Column) -> Column:
    """Names of an object's members."""
    return F.coalesce(F.json_object_keys(F.to_json(value)), F.array().cast("array<string>"))


def breaks(value: Column, rule: dict) -> Column:
    """Whether a value breaks its schema, nested values included; null if there is no value.

    Knows ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties: false`` and ``items``.
    """
    wrong = F.lit(False)
    if "type" in rule:
        wrong = ~F.schema_of_variant(value).rlike(f"^({TYPES[rule['type']]})$")
    if "enum" in rule:
        wrong = wrong | ~F.to_json(value).isin([json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in rule["enum"]])
    for name, inner in rule.get("properties", {}).items():
        wrong = wrong | F.coalesce(breaks(member(value, name), inner), F.lit(name in rule.get("required", ())))
    if rule.get("additionalProperties") is False:
        wrong = wrong | (F.size(F.array_except(members(value), F.array(*map(F.lit, rule["properties"])))) > 0)
    if "items" in rule:
        wrong = wrong | F.coalesce(F.exists(F.try_variant_get(value, "$", "array<variant>"), lambda item: breaks(item, rule["items"])), F.lit(False))
    return F.when(value.isNotNull(), wrong)


def schema_errors(arguments: Column, schema: dict) -> Column:
    """Names of the arguments that are missing, break their rule or, where the schema forbids others, are unknown."""
    known, required = schema["properties"], schema.get("required", ())
    found = [F.when(F.coalesce(breaks(member(arguments, name), rule), F.lit(name in required)), F.lit(name)) for name, rule in sorted(known.items())]
    errors = F.array_compact(F.array(F.lit(None).cast("string"), *found))
    if schema.get("additionalProperties") is False:
        errors = F.concat(errors, F.array_sort(F.array_except(members(arguments), F.array(*map(F.lit, known)))))
    return errors


def linked_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: its conversation, identifier, place, tool, arguments, result and errors.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Messages that are not
    of the two forms, null ones and those without a conversation hold no call.  An identifier may
    occur again in its conversation: a result belongs to the latest earlier call with its
    identifier, and a call keeps its first result.  A call without a result has null ``result`` and
    ``result_turn``.  Repeated rows count once.
    """
    said = messages.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    calls = (
        said.where((F.col("role") == "assistant") & F.col("text").contains('"tool_calls"') & F.try_parse_json("text").isNotNull())
        .select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call"))
        .where("call.id IS NOT NULL")
        .select("conv_id", F.col("call.id").alias("call_id"), "turn", "place", F.col("call.name").alias("name"), F.to_json("call.arguments").alias("arguments"))
        .distinct()
    )
    results = (
        said.where((F.col("role") == "tool") & F.col("text").contains('"tool_call_id"') & F.try_parse_json("text").isNotNull())
        .select("conv_id", "turn", F.from_json("text", RESULT).alias("result"))
        .select("conv_id", F.col("result.tool_call_id").alias("call_id"), "turn", F.to_json("result.content").alias("result"))
    )
    # A call's first result stands between it and the next turn that calls with the same identifier.
    events = calls.withColumn("is_call", F.lit(1)).unionByName(results.withColumn("is_call", F.lit(0)), allowMissingColumns=True)
    later = Window.partitionBy("conv_id", "call_id").orderBy(F.col("turn").desc(), F.col("is_call"), F.col("result").desc(), F.col("place").desc())
    answer = F.when(F.col("is_call") == 0, F.struct(F.col("turn").alias("result_turn"), "result"))
    events = events.withColumn("event", F.coalesce(answer, F.struct(F.lit(None).cast("int").alias("result_turn"), F.lit(None).cast("string").alias("result"))))
    linked = events.withColumn("next", F.lag("event").over(later)).where("is_call = 1")
    linked = linked.select("conv_id", "call_id", "turn", "place", "name", "arguments", "next.result_turn", "next.result")
    arguments = F.try_parse_json("arguments")
    errors = F.array(F.lit("unknown tool"))
    for name, schema in schemas.items():
        errors = F.when(F.col("name") == name, schema_errors(arguments, schema)).otherwise(errors)
    return linked.withColumn("errors", errors)


def ordered_calls(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """Add ``level``, such that sorting by ``level``, ``turn``, ``place`` puts each call after those it uses.

    An argument uses call ``x`` by holding the text ``${x}``: the latest earlier call of that
    identifier or, if there is none, the first later one.  Names of calls that
    do not exist are ignored.  Where all calls use earlier ones, as in a transcript
    kept in order, every level is 0 and no further round is needed.  Otherwise a call
    that uses a later one rises a level above it, which its own users follow in
    rounds of joins.  Calls in a cycle, and calls that use them, get a null level.
    """
    at = F.struct("turn", "place", "call_id", F.xxhash64("name", "arguments").alias("content"))
    calls = stored(spark, calls.withColumn("at", at), "calls")
    names = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("name")
    uses = calls.select("conv_id", "at", names).withColumn("target", F.lit(None).cast(calls.schema["at"].dataType))
    targets = calls.select("conv_id", "at", F.col("call_id").alias("name"), F.col("at").alias("target"))
    of_name = Window.partitionBy("conv_id", "name").orderBy("at", F.col("target").isNotNull())
    earlier = F.last("target", ignorenulls=True).over(of_name.rowsBetween(Window.unboundedPreceding, -1))
    # The first later call is the last one met when the same rows are read backwards.
    backwards = Window.partitionBy("conv_id", "name").orderBy(F.col("at").desc(), F.col("target").isNull())
    later = F.last("target", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    used = F.coalesce("earlier", "later")
    uses = uses.union(targets).withColumns({"earlier": earlier, "later": later}).where("target IS NULL")
    uses = uses.select("conv_id", "at", used.alias("used"), (used >= F.col("at")).cast("int").alias("late")).where("used IS NOT NULL")
    uses = stored(spark, uses, "uses")
    # A path without a cycle rises once for each late use at most.
    most = stored(spark, uses.groupBy("conv_id").agg(F.sum("late").alias("most")).where("most > 0"), "most")
    raised = risen = stored(spark, uses.where("late = 1").select("conv_id", "at", F.lit(1).cast("long").alias("level")).distinct(), "raised")
    while not risen.isEmpty():
        above = uses.join(risen.withColumnRenamed("at", "used"), ["conv_id", "used"]).join(most, "conv_id")
        above = above.groupBy("conv_id", "at").agg(F.max(F.least(F.col("level") + F.col("late"), F.col("most") + 1)).alias("level"))
        before = raised.withColumnRenamed("level", "before")
        risen = above.join(before, ["conv_id", "at"], "left").where("before IS NULL OR level > before").drop("before")
        risen = stored(spark, risen.where("level > 0"), "risen")
        raised = stored(spark, raised.union(risen).groupBy("conv_id", "at").agg(F.max("level").alias("level")), "raised")
    level = F.when(F.col("level") > F.col("most"), None).otherwise(F.coalesce("level", F.lit(0)))
    return calls.join(raised, ["conv_id", "at"], "left").join(most, "conv_id", "left").withColumn("level", level).drop("most", "at")


def canonical_calls(spark: SparkSession, messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every tool call with its order, validity and canonical JSON.

    Sorting a conversation's calls by ``level``, ``turn`` and ``place`` puts each
    after those it uses.  ``valid`` is true if the arguments fit the tool's schema.
    """
    calls = ordered_calls(spark, linked_calls(messages, schemas))
    record = F.to_json(
        F.struct(
            F.try_parse_json("arguments").alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.try_parse_json("result").alias("result"),
        )
    )
    return calls.select(
        "conv_id", "call_id", "level", "turn", "place", "result_turn", "name", (F.size("errors") == 0).alias("valid"), "errors", record.alias("json")
    )
