"""Chat formatting: tool calls and their results as ordered, canonical JSON messages.

Calls and results carry an identifier and are linked by it, wherever the log put them.  A call may
build on the result of an earlier one; such chains are put in order whatever order they were logged
in.  Arguments are checked against the tool's declared parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm.tables import stored

# JSON types by the first word of the type that Spark reports for a value.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
              "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys, no white space and plain numbers; null if it does not parse."""
    return F.to_json(F.try_parse_json(text))


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth``: how many calls each one builds on, directly or not; null on a cycle.

    Every step doubles the distance that each call looks ahead along ``after_id``, so a chain of n
    calls takes about log2(n) steps.  A call that builds on an unknown one starts a chain.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("ahead"), F.lit(True).alias("known"))
    at = calls.select("conv_id", "call_id", F.col("after_id").alias("ahead")).join(ids, ["conv_id", "ahead"], "left")
    at = stored(at.select("conv_id", "call_id", F.when(F.col("known"), F.col("ahead")).alias("ahead"),
                          F.when(F.col("known"), 1).otherwise(0).cast("bigint").alias("depth")), "call-depths")
    size, open_calls, reach = at.count(), at.where("ahead is not null").count(), 1
    while open_calls and reach <= size:
        jump = at.select("conv_id", F.col("call_id").alias("ahead"), F.col("ahead").alias("next"), F.col("depth").alias("more"))
        at = stored(at.join(jump, ["conv_id", "ahead"], "left").select(
            "conv_id", "call_id", F.col("next").alias("ahead"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "call-depths")
        open_calls, reach = at.where("ahead is not null").count(), reach * 2
    return at.select("conv_id", "call_id", F.when(F.col("ahead").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Sorted messages on arguments (JSON object text) that break ``parameters``.

    ``parameters`` maps names to ``struct<type, required>`` with JSON type names; an integer is also a
    number.  Null parameters mean that the tool is not declared.
    """
    given = F.from_json(arguments, "map<string,variant>")
    names = F.map_keys(parameters)

    def json_type(value: Column) -> Column:
        kinds = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
        return F.coalesce(F.get(F.map_values(F.map_filter(kinds, lambda k, _: k == F.regexp_extract(
            F.schema_of_variant(value), "^[A-Z]+", 0))), F.lit(0)), F.lit("null"))

    def wrong_type(name: Column, value: Column) -> Column:
        want, have = parameters[name]["type"], json_type(value)
        return (have != want) & ~((want == "number") & (have == "integer"))

    missing = F.transform(F.filter(names, lambda n: parameters[n]["required"] & ~F.map_contains_key(given, n)),
                          lambda n: F.concat(F.lit("missing "), n))
    unknown = F.transform(F.filter(F.map_keys(given), lambda n: ~F.map_contains_key(parameters, n)),
                          lambda n: F.concat(F.lit("unknown "), n))
    wrong = F.transform(F.map_keys(F.map_filter(given, lambda n, v: F.map_contains_key(parameters, n) & wrong_type(n, v))),
                        lambda n: F.concat(F.lit("wrong type "), n))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull() | canonical_json(arguments).isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.sort_array(F.concat(missing, unknown, wrong))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call with its result, place, argument errors and canonical message.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), after_id (call it builds on, or
    null).  ``results``: conv_id, call_id, content.  ``tools``: tool, parameters (see
    ``argument_errors``).  Other columns are ignored.

    A conversation's messages are in order when sorted by ``depth, turn, call_id``: a call comes after
    all it builds on.  ``depth`` is null on a cycle.  Repeated rows count once; of different results or
    calls under one identifier the least in sort order counts.  Calls without an identifier or
    conversation cannot be linked and are left out; a call without a result has a null one.
    """
    keys = ["conv_id", "call_id"]
    calls = (calls.where("conv_id is not null and call_id is not null").groupBy(*keys)
             .agg(F.min(F.struct("turn", "tool", "arguments", "after_id")).alias("c")).select(*keys, "c.*"))
    calls = stored(calls, "tool-calls")
    results = results.groupBy(*keys).agg(F.min("content").alias("content"))
    tools = tools.groupBy("tool").agg(F.first("parameters").alias("parameters"))
    linked = (calls.join(call_depths(calls), keys).join(results, keys, "left").join(tools, "tool", "left")
              .withColumn("errors", argument_errors(F.col("arguments"), F.col("parameters"))))
    message = F.to_json(F.struct(  # fields in the order of their names
        F.coalesce(F.try_parse_json("arguments"), F.try_parse_json(F.lit("null"))).alias("arguments"),
        F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return linked.select("conv_id", "call_id", "turn", "depth", "tool", F.col("content").isNotNull().alias("answered"),
                         "errors", message.alias("message"))
