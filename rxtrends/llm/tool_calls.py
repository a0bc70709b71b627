"""Convert tool-use chat logs to ordered, validated, canonical JSON using only Spark SQL.

In the logs, an assistant message lists its calls in arbitrary order, and results arrive in
completion order. For training, each call must follow its dependencies and be followed by its result.

Rows are never grouped by conversation alone. Calls and results are matched with hash joins on
``(conv_id, call_id)`` whose build side has one row per key, so even a very large conversation is
distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from rxtrends.llm.expressions import let
from rxtrends.llm.json_schema import find_schema_violations
from rxtrends.session import broadcast_if_small, checkpointed

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_KEYS = ["conv_id", "call_id"]


def sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm, returning ``(call, is_blocked)`` structs.

    Each iteration emits the calls with no pending dependencies, in their original order. Calls
    left pending by a dependency cycle come last and are flagged as blocked.
    """

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def has_pending_dependency(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(True)

            ready = F.filter(
                state["waiting"], lambda call: ~has_pending_dependency(call)
            )
            return struct(
                concat(state["done"], ready).alias("done"),
                F.filter(state["waiting"], has_pending_dependency).alias("waiting"),
            )

        is_finished = size(state["waiting"]) == 0
        return when(is_finished, state).otherwise(
            let(state["waiting"]["id"], split_pending)
        )

    def with_blocked_flag(call_array: Column, is_blocked: bool) -> Column:
        flag = lit(is_blocked).alias("is_blocked")
        return transform(call_array, lambda call: struct(call.alias("call"), flag))

    initial_state = struct(array(), calls).cast(
        f"struct<done: {TOOL_CALLS_SCHEMA}, waiting: {TOOL_CALLS_SCHEMA}>"
    )
    return aggregate(
        calls,
        initial_state,
        emit_ready_calls,
        lambda acc: concat(
            with_blocked_flag(acc["done"], False),
            with_blocked_flag(acc["waiting"], True),
        ),
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise fields as a compact JSON object with sorted keys, omitting nulls."""
    sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "true"})


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _hash_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left join using a shuffle hash join.

    Checkpoint ``lookup_df`` beforehand so that Spark can split skewed join keys.
    """
    return df.join(lookup_df.hint("shuffle_hash"), join_keys, "left")


def _explode_calls(messages: DataFrame) -> DataFrame:
    exploded_calls = posexplode(sort_calls_topologically(col("tool_calls"))).alias(
        "place", "entry"
    )
    depends_on = sort_array(array_distinct(array_compact("entry.call.depends_on")))
    return messages.select("conv_id", "turn", exploded_calls).select(
        "conv_id",
        "turn",
        (2 * col("place") + 1).alias("step"),
        col("entry.call.id").alias("call_id"),
        "entry.call.name",
        "entry.call.arguments",
        depends_on.alias("depends_on"),
        "entry.is_blocked",
    )


def _find_calls_with_missing_dependencies(
    calls: DataFrame, first_calls: DataFrame
) -> DataFrame:
    """Return calls with a dependency that does not appear in the same turn or an earlier one."""
    dependency_id = explode("depends_on").alias("call_id")
    dependencies = calls.select(
        "conv_id", "turn", col("call_id").alias("needed_by"), dependency_id
    )
    return (
        _hash_join(dependencies, first_calls, _CALL_KEYS)
        .where(isnull("first_call") | (col("first_call.turn") > col("turn")))
        .select("conv_id", col("needed_by").alias("call_id"))
        .distinct()
        .withColumn("lacks_dependency", lit(True))
    )


def _build_call_events(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    arguments = try_parse_json(coalesce("arguments", lit("{}")))
    problems = _collect_problems(
        missing_id=isnull("call_id"),
        duplicate_id=col("n_calls") > 1,
        missing_result=isnull("n_results"),
        missing_dependency=col("lacks_dependency"),
        dependency_cycle=col("is_blocked"),
        unknown_tool=isnull("parameters"),
        malformed_arguments=isnull(arguments),
    )
    call = struct(
        coalesce(arguments, col("arguments").cast("variant")).alias("arguments"),
        when(size("depends_on") > 0, col("depends_on")).alias("depends_on"),
        col("call_id").alias("id"),
        "name",
    )
    return calls.join(schemas, "name", "left").select(
        "conv_id",
        "turn",
        "step",
        lit("assistant").alias("role"),
        "call_id",
        _to_canonical_json(role=lit("assistant"), tool_call=call).alias("message"),
        concat(
            problems, find_schema_violations(arguments, try_parse_json("parameters"))
        ).alias("problems"),
    )


def _build_result_events(results: DataFrame) -> DataFrame:
    call = col("first_call")
    message = _to_canonical_json(
        content=col("content"),
        name=call["name"],
        role=col("role"),
        tool_call_id=col("call_id"),
    )
    problems = _collect_problems(
        orphan_result=call.isNull(),
        duplicate_result=col("n_results") > 1,
        result_before_call=col("turn") < call["turn"],
    )
    return results.select(
        "conv_id",
        when(call.isNull(), col("turn")).otherwise(call["turn"]).alias("turn"),
        coalesce(call["step"] + 1, lit(0)).alias("step"),
        "role",
        "call_id",
        message.alias("message"),
        problems.alias("problems"),
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return ``(conv_id, turn, step, role, call_id, message, problems)`` per text, call and result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (:data:`TOOL_CALLS_SCHEMA`) and ``tool_call_id``; results have the role ``tool``. ``tools`` has
    ``name`` and ``parameters``, a JSON Schema. Other columns are ignored.

    Sort by ``conv_id, turn, step`` to get the transcripts: a message's text at step 0, then its
    calls in dependency order, each followed by its result. ``message`` is compact JSON with sorted
    keys, including within the arguments. Invalid rows are kept, and ``problems`` lists their errors:

    - for a call: ``missing_id``, ``duplicate_id``, ``missing_result``, ``missing_dependency``,
      ``dependency_cycle``, ``unknown_tool``, ``malformed_arguments`` (kept as a raw string),
      and each schema violation as ``path: keyword``;
    - for a result: ``orphan_result`` (keeps its original turn), ``duplicate_result``,
      ``result_before_call``;
    - for a text: ``missing_role``;
    - for any row: ``missing_turn``.

    Null text is treated as empty, and empty text produces no row if the message has calls. Null
    arguments default to ``{}``. A null ``conv_id`` or call ID never matches. Duplicate rows are
    preserved and count as duplicates; a result is matched to the earliest call with its ID. If a
    tool has several well-formed schemas, the lexicographically smallest is used. An empty
    ``messages`` table produces no rows, and an empty ``tools`` table makes every tool unknown.
    """
    messages = messages.select(
        "conv_id",
        "turn",
        "role",
        coalesce("text", lit("")).alias("content"),
        coalesce(array_compact("tool_calls"), array()).alias("tool_calls"),
        col("tool_call_id").alias("call_id"),
    )
    is_result = col("role").eqNullSafe("tool")
    calls = checkpointed(_explode_calls(messages))
    results = messages.where(is_result)
    first_calls = checkpointed(
        calls.groupBy(*_CALL_KEYS).agg(
            F.min(struct("turn", "step", "name")).alias("first_call"),
            count("*").alias("n_calls"),
        )
    )
    result_counts = checkpointed(
        results.groupBy(*_CALL_KEYS).agg(count("*").alias("n_results"))
    )
    call_summary = first_calls.join(
        result_counts.hint("shuffle_hash"), _CALL_KEYS, "full"
    )
    call_summary = checkpointed(
        _hash_join(
            call_summary,
            _find_calls_with_missing_dependencies(calls, first_calls),
            _CALL_KEYS,
        )
    )
    schemas = broadcast_if_small(
        tools.where(try_parse_json("parameters").isNotNull())
        .groupBy("name")
        .agg(F.min("parameters").alias("parameters")),
        max_rows=10_000,
    )
    has_text_event = (col("content") != "") | (size("tool_calls") == 0)
    text_events = messages.where(~is_result & has_text_event).select(
        "conv_id",
        "turn",
        lit(0).alias("step"),
        "role",
        lit(None).cast("string").alias("call_id"),
        _to_canonical_json(content=col("content"), role=col("role")).alias("message"),
        _collect_problems(missing_role=isnull("role")).alias("problems"),
    )
    return (
        text_events.unionByName(
            _build_call_events(_hash_join(calls, call_summary, _CALL_KEYS), schemas)
        )
        .unionByName(
            _build_result_events(_hash_join(results, call_summary, _CALL_KEYS))
        )
        .withColumn(
            "problems",
            concat("problems", _collect_problems(missing_turn=isnull("turn"))),
        )
    )
