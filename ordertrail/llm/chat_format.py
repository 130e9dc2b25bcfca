"""Format conversations with tool calls as canonical training JSON, using only built-in functions.

A turn has `conv_id`, `turn`, `role` and `text`. For two roles, the text is a JSON payload:

    tool_call   {"id": "c2", "name": "convert", "arguments": {...}, "depends_on": ["c1"]}
    tool        {"call_id": "c2", "content": ...}

Turns are logged in arrival order, so a result may be far from its call, and a call may precede its
dependencies. In the output, every result follows its call and every call follows its dependencies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ordertrail.llm.corpus import materialize_and_clean_shuffles
from ordertrail.llm.json_schema import find_violations
from ordertrail.operators.frames import compute_once, union_by_name
from ordertrail.operators.sequence import in_short_sequence

CALL, RESULT = "tool_call", "tool"

_CALL_KEY = ["conversation", "call_id"]


def format_conversations(
    turns: DataFrame, tool_schemas: Mapping[str, Mapping], messages_per_part: int = 1000
) -> DataFrame:
    """Serialize each `conv_id` to `json`, with `n_messages`, `n_calls`, `problems` and `valid`.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. The output JSON is
    compact, with sorted keys. A conversation longer than `messages_per_part` is split across rows,
    numbered by `part` from 0, so no conversation has to fit in a single task.

    Invalid messages are kept and annotated with their problems: `malformed_call`,
    `malformed_result`, `unknown_tool`, each schema violation, `duplicate_call`, `duplicate_result`,
    `unanswered_call`, `orphan_result`, `unknown_dependency` and `dependency_cycle`. Identical rows
    are deduplicated. Null text becomes empty, a null role becomes `unknown`, and null ids form one
    conversation. Null turns sort last, and ties are broken by role and text hash.
    """
    text = coalesce(turns["text"], lit(""))
    role = coalesce(turns["role"], lit("unknown"))
    log_order = struct(
        isnull(turns["turn"]).alias("last"),
        turns["turn"].alias("turn"),
        role.alias("role"),
        xxhash64(text).alias("text_hash"),
    )
    df = turns.select(
        struct(turns["conv_id"].alias("conv_id")).alias("conversation"),
        log_order.alias("logged"),
        text.alias("text"),
    )
    is_tool_turn = col("logged.role").isin(CALL, RESULT)
    text_messages = _build_messages(
        df.filter(~is_tool_turn).distinct(), _logged_sort_key(), [], content=df.text
    )
    messages = materialize_and_clean_shuffles(
        union_by_name(
            [
                text_messages,
                _tool_messages(df.filter(is_tool_turn).distinct(), tool_schemas),
            ]
        )
    )

    numbered = in_short_sequence(messages, "conversation", ["place"])
    part = floor((col("position") - 1) / messages_per_part).alias("part")
    parts = numbered.groupBy("conversation", part).agg(
        sort_array(collect_list(struct("position", "json"))).alias("messages"),
        count_if("is_call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )
    messages_json = concat(
        lit('{"messages":['), array_join("messages.json", ","), lit("]}")
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        messages_json.alias("json"),
        size("messages").alias("n_messages"),
        "n_calls",
        "problems",
        (size("problems") == 0).alias("valid"),
    )


def _build_messages(
    df: DataFrame, sort_key: Column, problems: list[Column], **fields: Column
) -> DataFrame:
    """Serialize each row's role, `fields` and problems to canonical `json`, and add a sort key."""
    all_problems = array_compact(concat(array().cast("array<string>"), *problems))
    fields |= {"role": col("logged.role"), "problems": nullif("problems", array())}
    sorted_fields = struct(*[fields[name].alias(name) for name in sorted(fields)])
    return compute_once(df, "problems", all_problems).select(
        "conversation",
        sort_key.alias("place"),
        to_json(sorted_fields, {"ignoreNullFields": "true"}).alias("json"),
        _is_call().alias("is_call"),
        "problems",
    )


def _sort_key(anchor_col: str, steps: Column, call_col: str, slot: int) -> Column:
    """Build a key that sorts `steps` after an anchor turn. A call has slot 0 and its result 1."""
    fields = {
        "behind": col(anchor_col),
        "steps": steps,
        "call": col(call_col),
        "slot": lit(slot),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _logged_sort_key() -> Column:
    return _sort_key("logged", lit(0), "logged", slot=0)


def _is_call() -> Column:
    return col("logged.role") == CALL


def _flag_problem(condition: Column, problem: str) -> Column:
    return array(when(condition, problem))


def _with_body(df: DataFrame) -> DataFrame:
    return compute_once(df, "body", try_parse_json("text"))


def _tool_messages(df: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    call_id = when(_is_call(), _body_field("id", "string")).otherwise(
        _body_field("call_id", "string")
    )
    df = materialize_and_clean_shuffles(
        _with_body(df).withColumn("call_id", call_id).drop("body")
    )
    with_id = df.filter("call_id IS NOT NULL")
    missing_id = df.filter("call_id IS NULL")
    linked = _with_body(
        with_id.join(
            _link_calls_to_results(with_id).hint("shuffle_hash"), _CALL_KEY, "left"
        )
    )
    malformed_flags = [
        _flag_problem(_is_call(), "malformed_call"),
        _flag_problem(~_is_call(), "malformed_result"),
    ]
    return union_by_name(
        [
            _call_messages(linked.filter(_is_call()), tool_schemas),
            _result_messages(linked.filter(~_is_call())),
            _build_messages(
                missing_id, _logged_sort_key(), malformed_flags, content=col("text")
            ),
        ]
    )


def _link_calls_to_results(df: DataFrame) -> DataFrame:
    """Return each call id's first `called` and `answered` turns and its topological position."""
    depends_on = min_by(_body_field("depends_on", "array<string>"), "logged").alias(
        "depends_on"
    )
    calls = _with_body(df.filter(_is_call())).groupBy(_CALL_KEY)
    ordered = _sort_calls_topologically(
        materialize_and_clean_shuffles(
            calls.agg(F.min("logged").alias("called"), depends_on)
        )
    )
    results = (
        df.filter(~_is_call()).groupBy(_CALL_KEY).agg(F.min("logged").alias("answered"))
    )
    return materialize_and_clean_shuffles(
        ordered.join(results.hint("shuffle_hash"), _CALL_KEY, "left")
    )


def _call_messages(calls: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    is_first = col("logged") == col("called")
    problems = [
        _flag_problem(~is_first, "duplicate_call"),
        _flag_problem(is_first & isnull("answered"), "unanswered_call"),
        _flag_problem(is_first & col("dangling"), "unknown_dependency"),
        _flag_problem(is_first & col("circular"), "dependency_cycle"),
        _argument_problems(tool_schemas),
    ]
    return _build_messages(
        compute_once(calls, "arguments", _arguments()),
        _linked_sort_key(is_first, slot=0),
        problems,
        id=col("call_id"),
        name=_body_field("name"),
        arguments=col("arguments"),
        depends_on=_body_field("depends_on"),
    )


def _result_messages(results: DataFrame) -> DataFrame:
    # Null for a result with no matching call.
    is_first = col("logged") == col("answered")
    problems = [
        _flag_problem(isnull("called"), "orphan_result"),
        _flag_problem(~is_first, "duplicate_result"),
    ]
    sort_key = _linked_sort_key(is_first, slot=1)
    return _build_messages(
        results,
        sort_key,
        problems,
        call_id=col("call_id"),
        content=_body_field("content"),
    )


def _linked_sort_key(is_first: Column, slot: int) -> Column:
    """Build a sort key that pairs an id's first call and first result. Others keep log order."""
    paired_key = _sort_key("behind", col("steps"), "called", slot)
    return when(is_first, paired_key).otherwise(_logged_sort_key())


def _body_field(name: str, data_type: str = "variant") -> Column:
    return try_variant_get("body", f"$.{name}", data_type)


def _arguments() -> Column:
    """Parse a call's arguments, defaulting to `{}`. Many APIs send them as a JSON-encoded string."""
    decoded = try_parse_json(_body_field("arguments", "string"))
    return coalesce(decoded, _body_field("arguments"), parse_json(lit("{}")))


def _argument_problems(tool_schemas: Mapping[str, Mapping]) -> Column:
    name = _body_field("name", "string")
    checks = [
        when(name == tool, find_violations(col("arguments"), tool_schemas[tool]))
        for tool in tool_schemas
    ]
    return coalesce(*checks, array(lit("unknown_tool")))


def _sort_calls_topologically(calls: DataFrame) -> DataFrame:
    """Compute a topological order of the calls, preserving log order where possible.

    A call is placed `steps` after its latest logged direct or transitive dependency. Each iteration
    moves only the calls that precede a dependency that just moved, so a correctly ordered log takes
    one iteration regardless of dependency depth. Each call tracks the `chain` that moved it and is
    never moved by itself, so cycles also terminate. Calls that close a cycle are marked `circular`.
    """
    edges = calls.select(
        *_CALL_KEY, explode(array_distinct("depends_on")).alias("needed")
    )
    initial_position = struct(
        col("called").alias("behind"),
        lit(0).alias("steps"),
        array("call_id").alias("chain"),
    )
    updates = positions = calls.select(*_CALL_KEY, initial_position.alias("at"))

    def join_dependencies(dependency_positions: DataFrame, how: str) -> DataFrame:
        dependencies = dependency_positions.toDF("conversation", "needed", "other")
        return edges.join(dependencies, ["conversation", "needed"], how).join(
            positions, _CALL_KEY
        )

    new_position = struct(
        "other.behind",
        (col("other.steps") + 1).alias("steps"),
        array_append("other.chain", col("call_id")).alias("chain"),
    )
    is_out_of_order = struct("at.behind", "at.steps") <= struct(
        "other.behind", "other.steps"
    )
    should_move = is_out_of_order & ~array_contains("other.chain", col("call_id"))
    while True:
        candidates = join_dependencies(updates, "inner").filter(should_move)
        updates = materialize_and_clean_shuffles(
            candidates.groupBy(_CALL_KEY).agg(F.max(new_position).alias("at"))
        )
        if updates.isEmpty():
            break
        positions = materialize_and_clean_shuffles(
            union_by_name([positions, updates])
            .groupBy(_CALL_KEY)
            .agg(F.max("at").alias("at"))
        )

    dependency_flags = (
        join_dependencies(positions, "left")
        .groupBy(_CALL_KEY)
        .agg(
            bool_or(isnull("other")).alias("dangling"),
            bool_or(isnotnull("other") & is_out_of_order).alias("circular"),
        )
    )
    ordered = calls.join(positions, _CALL_KEY).join(dependency_flags, _CALL_KEY, "left")
    return ordered.select(
        *_CALL_KEY, "called", "at.behind", "at.steps", "dangling", "circular"
    )
