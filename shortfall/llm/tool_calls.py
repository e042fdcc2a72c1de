"""Format tool-use conversations: link results to calls, order and validate them, and emit canonical JSON."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    to_json,
    transform,
    trim,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from shortfall.llm.frames import index_range, let
from shortfall.llm.json_schema import (
    compile_schema,
    parse_json_strict,
    schema_violations,
)
from shortfall.operators.grouping import union_all
from shortfall.operators.joins import lookup
from shortfall.operators.ordered import OrderedGroups
from shortfall.runtime import materialize

RESULT_ROLE = "tool"
CALL_ROLE = "tool_call"

_CALL_KEYS = ["conv_id", "call_id"]
_MAX_DEPENDENCY_LEVEL = 2**31 - 1


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, call and result, with its conversation ``position`` and canonical ``json``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn may have ``tool_calls``, a JSON
    array of objects with ``id``, ``name``, ``arguments`` (an object or a JSON-encoded object) and
    ``depends_on``, the IDs of the calls whose results it needs. Name and arguments may also be nested
    under ``function``. A turn with the role ``tool`` is the result of the call ``tool_call_id``.
    ``tools`` has each tool's ``name`` and ``parameters``, the JSON Schema of its arguments.

    Positions follow topological order. Calls come after their turn, grouped by dependency level,
    and each level is followed by its results regardless of where they were logged. The JSON is
    compact, with sorted keys and no null fields outside the arguments. The other output columns are
    ``conv_id``, ``turn``, ``kind``, ``call_id`` and ``problems``, which lists schema violations and:

    - for a message, ``malformed_calls`` if ``tool_calls`` is not a JSON array;
    - for a call, ``missing_id``, ``duplicate_id`` (an ID resolves to its first call), ``unanswered``,
      ``cyclic`` (sorted last in its turn), ``unmet_dependency`` (the dependency is missing or in a
      later turn), ``unknown_tool`` (includes tools without a parseable schema) and ``malformed_arguments``;
    - for a result, ``orphan`` or ``duplicate_result`` (only the first result is linked). These stay
      at their original turn.

    Rows that are identical in all these columns are deduplicated; nothing else is dropped or
    truncated. Null turns sort first, a content hash breaks ties on ``turn``, and rows with a null
    ``conv_id`` form one conversation. If a tool has multiple schemas, the one that sorts last is
    used. Other columns are ignored. Conversations are never collected into a single task, and the
    texts are shuffled once.
    """
    keyed_turns = _with_source_key(turns)
    turn_metadata = materialize(keyed_turns.drop("text").distinct())
    calls = materialize(_validate_calls(_explode_calls(turn_metadata), tools))
    results = turn_metadata.where(col("role") == RESULT_ROLE)
    links = materialize(_link_calls_to_results(calls, results))

    entry_dfs = [
        _message_entries(turn_metadata),
        _call_entries(calls, links),
        _result_entries(results, links),
    ]
    entries = materialize(union_all(entry_dfs))
    numbered = (
        OrderedGroups.of(entries, ["conv_id"], ["place"])
        .preceding(sum={"position": "1"})
        .rows()
    )

    texts = keyed_turns.select("source", "text").dropDuplicates(["source"])
    message = struct(
        col("text").alias("content"),
        "name",
        "role",
        col("call_id").alias("tool_call_id"),
    )
    call = struct("arguments", col("call_id").alias("id"), "name", "role")
    canonical_json = when(col("kind") == "call", to_json(call)).otherwise(
        to_json(message)
    )
    return numbered.join(texts, "source").select(
        "conv_id",
        "position",
        "source.turn",
        "kind",
        "call_id",
        "problems",
        canonical_json.alias("json"),
    )


def _with_source_key(turns: DataFrame) -> DataFrame:
    """Add a ``source`` key that identifies and orders the turns."""
    content_cols = [
        col(name) for name in ("role", "text", "tool_calls", "tool_call_id")
    ]
    digest = xxhash64(*content_cols, *(column.isNull() for column in content_cols))
    is_result = col("role").eqNullSafe(RESULT_ROLE)
    return _add_missing_columns(
        turns, tool_calls="string", tool_call_id="string"
    ).select(
        "conv_id",
        struct("conv_id", "turn", digest.alias("digest")).alias("source"),
        "role",
        "text",
        when(~is_result, col("tool_calls")).alias("tool_calls"),
        when(is_result, col("tool_call_id")).alias("call_id"),
    )


def _parse_tool_calls() -> Column:
    return parse_json_strict(col("tool_calls")).try_cast("array<variant>")


def _explode_calls(turn_metadata: DataFrame) -> DataFrame:
    def parse_call(call: Column, index: Column) -> Column:
        def get_string_field(name: str) -> Column:
            return coalesce(
                *(
                    try_variant_get(call, f"{root}.{name}", "string")
                    for root in ("$", "$.function")
                )
            )

        dependencies = coalesce(
            try_variant_get(call, "$.depends_on", "array<string>"), array()
        )
        return struct(
            index.alias("index"),
            get_string_field("id").alias("call_id"),
            get_string_field("name").alias("name"),
            parse_json_strict(coalesce(get_string_field("arguments"), lit("{}"))).alias(
                "arguments"
            ),
            array_compact(dependencies).alias("needs"),
        )

    def with_dependency_levels(calls: Column) -> Column:
        return zip_with(
            calls,
            _assign_dependency_levels(calls),
            lambda call, level: call.withField("wave", level),
        )

    parsed_calls = let(
        transform(_parse_tool_calls(), parse_call), with_dependency_levels
    )
    return turn_metadata.where("tool_calls IS NOT NULL").select(
        "conv_id", "source", inline(parsed_calls)
    )


def _assign_dependency_levels(calls: Column) -> Column:
    """Run Kahn's algorithm on one turn, assigning each level to the calls with no pending dependencies."""

    def assign_level(levels: Column, level: Column) -> Column:
        pending_ids = zip_with(
            calls,
            levels,
            lambda call, assigned: when(
                assigned == _MAX_DEPENDENCY_LEVEL, call["call_id"]
            ),
        )

        def assign_ready_calls(ids: Column) -> Column:
            return zip_with(
                calls,
                levels,
                lambda call, assigned: least(
                    assigned, when(~arrays_overlap(call["needs"], ids), level)
                ),
            )

        should_continue = (level == 0) | array_contains(levels, level - 1)
        return when(
            should_continue, let(array_compact(pending_ids), assign_ready_calls)
        ).otherwise(levels)

    return aggregate(
        index_range(array_size(calls)),
        array_repeat(lit(_MAX_DEPENDENCY_LEVEL), array_size(calls)),
        assign_level,
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    parsed = tools.groupBy("name").agg(
        parse_json_strict(F.max("parameters")).alias("schema")
    )
    schemas = parsed.withColumn("schema", compile_schema(col("schema")))
    violations = (
        when(
            col("arguments").try_cast("map<string, variant>").isNull(),
            lit(["malformed_arguments"]),
        )
        .when(col("schema").isNull(), lit(["unknown_tool"]))
        .otherwise(schema_violations(col("arguments"), col("schema")))
    )
    return (
        lookup(calls, schemas, ["name"])
        .withColumn("violations", violations)
        .drop("schema")
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call key, with its first call (``owner``) and its first result's source (``answer``)."""
    first_call = F.min(struct("source", "index", "wave", "name")).alias("owner")
    first_calls = (
        calls.where("call_id IS NOT NULL")
        .groupBy(struct(*_CALL_KEYS).alias("id"))
        .agg(first_call)
    )
    first_results = results.groupBy(struct(*_CALL_KEYS).alias("id")).agg(
        F.min("source").alias("answer")
    )
    return first_calls.join(first_results, "id", "left").select(
        "id.*", "owner", "answer"
    )


def _message_entries(turn_metadata: DataFrame) -> DataFrame:
    messages = turn_metadata.where(~col("role").eqNullSafe(RESULT_ROLE))
    problems = _true_condition_names(
        {
            "malformed_calls": ~trim("tool_calls").isin("", "null")
            & _parse_tool_calls().isNull()
        }
    )
    return _build_entries(messages, "message", _sort_key(col("source")), problems)


def _call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select(
        "conv_id", "source", "index", explode("needs").alias("call_id")
    )
    unmet = lookup(dependencies, links, _CALL_KEYS, match_nulls=True).where(
        "owner IS NULL OR owner.source > source"
    )
    blocked = unmet.select("source", "index", lit(True).alias("is_blocked")).distinct()
    linked = lookup(calls, links, _CALL_KEYS, match_nulls=True).join(
        blocked, ["source", "index"], "left"
    )
    is_first_call = expr("owner.source = source AND owner.index = index")
    checks = {
        "missing_id": isnull("call_id"),
        "duplicate_id": ~is_first_call,
        "unanswered": is_first_call & isnull("answer"),
        "cyclic": col("wave") == _MAX_DEPENDENCY_LEVEL,
        "unmet_dependency": col("is_blocked"),
    }
    sort_key = _sort_key(col("source"), col("wave"), col("index"))
    all_problems = concat(_true_condition_names(checks), "violations")
    return _build_entries(
        linked.withColumn("role", lit(CALL_ROLE)), "call", sort_key, all_problems
    )


def _result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_first_result = col("answer") == col("source")
    after_call_key = _sort_key(
        col("owner.source"), col("owner.wave"), col("owner.index"), is_result=True
    )
    sort_key = when(is_first_result, after_call_key).otherwise(_sort_key(col("source")))
    linked = lookup(results, links, _CALL_KEYS, match_nulls=True).withColumn(
        "name", col("owner.name")
    )
    return _build_entries(
        linked,
        "result",
        sort_key,
        _true_condition_names(
            {"orphan": isnull("owner"), "duplicate_result": ~is_first_result}
        ),
    )


def _sort_key(
    source: Column,
    level: Column | int = -1,
    index: Column | int = 0,
    is_result: bool = False,
) -> Column:
    fields = {"source": source, "wave": level, "is_result": is_result, "index": index}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _build_entries(
    df: DataFrame, kind: str, sort_key: Column, problems: Column
) -> DataFrame:
    annotated = df.withColumns(
        {"kind": lit(kind), "place": sort_key, "problems": problems}
    )
    entries = _add_missing_columns(annotated, name="string", arguments="variant")
    return entries.select(
        "conv_id",
        "place",
        "source",
        "kind",
        "role",
        "call_id",
        "name",
        "arguments",
        "problems",
    )


def _add_missing_columns(df: DataFrame, **dtypes: str) -> DataFrame:
    """Add any of the given columns that are missing, filled with typed nulls."""
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in dtypes.items()
            if name not in df.columns
        }
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
