"""Strict JSON parsing and JSON Schema validation, implemented as column expressions over variants.

A schema is compiled once into typed rules keyed by JSON pointer. A value is then traversed
breadth-first, checking each node against the rules that apply to it. Each branch of a combinator such
as ``anyOf`` collects violations in its own scope, and combinators are resolved last, innermost first.
"""

from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    least,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_count,
    replace,
    rlike,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_mod,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
    xxhash64,
)

from shortfall.llm.frames import let

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_VIOLATION = "struct<scope: bigint, text: string>"
_CHOICE = (
    f"struct<scopes: array<bigint>, least: int, most: int, violation: {_VIOLATION}>"
)
_ROOT_SCOPE = 0

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1000

# Maps each limit keyword to the measure it constrains and an operator. op(limit, measure) is true on a violation.
_LIMITS = {
    "minimum": ("number", gt),
    "maximum": ("number", lt),
    "exclusiveMinimum": ("number", ge),
    "exclusiveMaximum": ("number", le),
    "minLength": ("length", gt),
    "maxLength": ("length", lt),
    "minItems": ("items", gt),
    "maxItems": ("items", lt),
    "minProperties": ("properties", gt),
    "maxProperties": ("properties", lt),
}

# Minimum and maximum number of branches that may match for each combinator.
_COMBINATOR_BOUNDS = {"anyOf": (1, 2**31 - 1), "oneOf": (1, 1), "not": (0, 0)}


def parse_json_strict(text: Column) -> Column:
    """Parse text into a variant. Return null unless it is exactly one JSON value with no duplicate object keys."""
    # Spark ignores trailing content, so parse inside both an array and an object: no trailing content passes both.
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(in_array.isNotNull(), try_variant_get(in_object, "$.value", "variant"))


def compile_schema(schema: Column) -> Column:
    """Compile a schema variant into rules for ``schema_violations``. Return null for a null schema."""

    def expand_level(state: Column, _: Column) -> Column:
        next_level = flatten(transform(state["level"], _subschemas))
        return _struct(level=next_level, passed=concat(state["passed"], state["level"]))

    root = array(_struct(pointer="#", schema=schema))
    initial_state = _struct(level=root, passed=F.slice(root, 1, 0))
    parts = aggregate(
        array_repeat(lit(0), _depth_upper_bound(schema)), initial_state, expand_level
    )["passed"]
    rules = transform(
        parts,
        lambda part: struct(
            part["pointer"], _compile_rule(part["pointer"], part["schema"])
        ),
    )
    return when(schema.isNotNull(), map_from_entries(rules))


def schema_violations(value: Column, rules: Column) -> Column:
    """Validate a variant against a compiled schema, returning sorted messages like ``$.filters[0].year: maximum``.

    The following keywords are checked at any depth:

    - ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref`` (may be recursive);
    - ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum`` and ``multipleOf``;
    - ``minLength``, ``maxLength`` and ``pattern`` (ignored if it is not a valid Java regex);
    - ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
    - ``properties``, ``additionalProperties``, ``required``, ``minProperties`` and ``maxProperties``.

    Other keywords are ignored. A reference that does not resolve within the same schema yields ``unknown schema``.
    """

    def visit_level(state: Column, _: Column) -> Column:
        def merge_results(results: Column) -> Column:
            merged = {
                name: concat(flatten(results[name]), state[name])
                for name in ("found", "choices")
            }
            return _struct(nodes=flatten(results["nodes"]), **merged)

        results = transform(state["nodes"], lambda node: _visit_node(node, rules))
        return when(size(state["nodes"]) > 0, let(results, merge_results)).otherwise(
            state
        )

    def resolve_combinator(violations: Column, combinator: Column) -> Column:
        match_count = size(array_except(combinator["scopes"], violations["scope"]))
        is_satisfied = match_count.between(combinator["least"], combinator["most"])
        return when(is_satisfied, violations).otherwise(
            concat(violations, array(combinator["violation"]))
        )

    def finish(state: Column) -> Column:
        violations = aggregate(state["choices"], state["found"], resolve_combinator)
        return sort_array(
            array_distinct(
                F.filter(violations, lambda v: v["scope"] == _ROOT_SCOPE)["text"]
            )
        )

    root = _node(
        lit("$"),
        value,
        lit("#"),
        lit(_ROOT_SCOPE).cast("bigint"),
        _empty_array("string"),
    )
    initial_state = _struct(
        nodes=array(root), found=_empty_array(_VIOLATION), choices=_empty_array(_CHOICE)
    )
    return aggregate(
        array_repeat(lit(0), _depth_upper_bound(value) * (size(rules) + 1)),
        initial_state,
        visit_level,
        finish,
    )


def _subschemas(part: Column) -> Column:
    """Return the children of a schema node that can be or contain subschemas: objects, arrays and booleans."""

    def make_child(key: Column, schema: Column) -> Column:
        return _struct(pointer=_child_pointer(part["pointer"], key), schema=schema)

    members = transform(
        map_entries(part["schema"].try_cast(_OBJECT)),
        lambda kv: make_child(kv["key"], kv["value"]),
    )
    elements = transform(
        part["schema"].try_cast(_ARRAY),
        lambda element, i: make_child(i.cast("string"), element),
    )
    return F.filter(
        coalesce(members, elements, array()),
        lambda x: to_json(x["schema"]).rlike(r"^[{\[tf]"),
    )


def _compile_rule(pointer: Column, schema: Column) -> Column:
    """Compile one schema's keywords into typed struct fields, replacing subschemas with JSON pointers."""

    def get_keyword(name: str, data_type: str = "variant") -> Column:
        return try_variant_get(schema, f"$.{name}", data_type)

    def get_pointer(name: str) -> Column:
        return when(get_keyword(name).isNotNull(), concat(pointer, lit(f"/{name}")))

    def get_element_pointers(name: str) -> Column:
        return transform(
            get_keyword(name, _ARRAY),
            lambda _, i: concat_ws("/", pointer, lit(name), i),
        )

    def compile_combinator(name: str, min_matches: int, max_matches: int) -> Column:
        pointers = (
            array_compact(array(get_pointer(name)))
            if name == "not"
            else get_element_pointers(name)
        )
        return _struct(
            keyword=name, pointers=pointers, least=min_matches, most=max_matches
        )

    combinators = array(
        *(
            compile_combinator(name, *bounds)
            for name, bounds in _COMBINATOR_BOUNDS.items()
        )
    )
    pattern = get_keyword("pattern", "string")
    single_type = get_keyword("type", "string")
    return _struct(
        forbidden=to_json(schema) == "false",
        types=coalesce(
            get_keyword("type", "array<string>"),
            when(single_type.isNotNull(), array(single_type)),
        ),
        enum=transform(get_keyword("enum", _ARRAY), lambda allowed: to_json(allowed)),
        const=to_json(get_keyword("const")),
        multipleOf=get_keyword("multipleOf", "decimal(38, 18)"),
        # Convert an invalid regex to null, since matching against it would fail the job.
        pattern=try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern),
        uniqueItems=get_keyword("uniqueItems", "boolean").eqNullSafe(True),
        required=array_compact(get_keyword("required", "array<string>")),
        properties=transform_values(
            get_keyword("properties", _OBJECT),
            lambda key, _: _child_pointer(get_pointer("properties"), key),
        ),
        additionalProperties=get_pointer("additionalProperties"),
        prefixItems=get_element_pointers("prefixItems"),
        items=get_pointer("items"),
        also=array_compact(
            array_append(
                coalesce(get_element_pointers("allOf"), array()),
                get_keyword("$ref", "string"),
            )
        ),
        choices=F.filter(
            combinators, lambda combinator: array_size(combinator["pointers"]) > 0
        ),
        **{name: to_json(get_keyword(name)).try_cast("double") for name in _LIMITS},
    )


def _node(
    path: Column, value: Column, pointer: Column, scope: Column, applied: Column
) -> Column:
    """Pair a value with a rule to check. ``applied`` tracks rules already applied to it to break reference cycles."""
    return _struct(
        path=path, value=value, pointer=pointer, scope=scope, applied=applied
    )


def _visit_node(node: Column, rules: Column) -> Column:
    """Return a node's violations (``found``), pending combinators (``choices``) and the ``nodes`` to visit next."""

    def evaluate(context: Column) -> Column:
        violations = transform(
            _keyword_violations(context), lambda message: _violation(node, message)
        )
        combinators = transform(
            context["rule"]["choices"],
            lambda combinator: _open_choice(node, combinator),
        )
        nodes = concat(_child_nodes(node, context), _combinator_nodes(node, context))
        return _struct(
            found=violations,
            choices=coalesce(combinators, array()),
            nodes=coalesce(nodes, array()),
        )

    value = node["value"]
    children = {"members": value.try_cast(_OBJECT), "elements": value.try_cast(_ARRAY)}
    return let(
        _struct(
            rule=rules[node["pointer"]], value=value, text=to_json(value), **children
        ),
        evaluate,
    )


def _keyword_violations(context: Column) -> Column:
    """Return violation messages for the value itself (not its children), to be appended to its path."""
    rule = context["rule"]
    value = context["value"]
    text = context["text"]
    elements = context["elements"]
    is_number = lit("-0123456789").contains(substring(text, 1, 1))
    keys = map_keys(context["members"])
    number = when(is_number, value.try_cast("double"))
    string = when(text.startswith('"'), value.try_cast("string"))
    item_count = array_size(elements)
    measures = {
        "number": number,
        "length": length(string),
        "items": item_count,
        "properties": array_size(keys),
    }
    distinct_count = array_size(
        array_distinct(transform(elements, lambda element: to_json(element)))
    )
    checks = {
        "unknown schema": rule.isNull(),
        "not allowed": rule["forbidden"],
        "type": ~arrays_overlap(rule["types"], _infer_types(text, number)),
        "enum": ~array_contains(rule["enum"], text),
        "const": rule["const"] != text,
        "multipleOf": try_mod(
            when(is_number, value.try_cast("decimal(38, 18)")), rule["multipleOf"]
        )
        != 0,
        "pattern": ~rlike(string, rule["pattern"]),
        "uniqueItems": rule["uniqueItems"] & (distinct_count < item_count),
    } | {
        name: op(rule[name], measures[measure])
        for name, (measure, op) in _LIMITS.items()
    }
    messages = array_compact(
        array(*(when(is_violated, f": {name}") for name, is_violated in checks.items()))
    )
    missing_keys = F.filter(rule["required"], lambda key: ~array_contains(keys, key))
    missing_key_messages = transform(
        missing_keys, lambda key: format_string(".%s: required", key)
    )
    return concat(messages, coalesce(missing_key_messages, array()))


def _infer_types(text: Column, number: Column) -> Column:
    """Infer a value's JSON Schema types from its JSON text."""
    return (
        when(text.startswith('"'), lit(["string"]))
        .when(text.startswith("{"), lit(["object"]))
        .when(text.startswith("["), lit(["array"]))
        .when(number % 1 == 0, lit(["number", "integer"]))
        .when(number.isNotNull(), lit(["number"]))
        .when(text == "null", lit(["null"]))
        .otherwise(lit(["boolean"]))
    )


def _child_nodes(node: Column, context: Column) -> Column:
    """Return a node for each object member or array element that has an applicable subschema."""
    rule = context["rule"]

    def make_child(suffix: Column, value: Column, *pointers: Column) -> Column:
        return _node(
            concat(node["path"], suffix),
            value,
            coalesce(*pointers),
            node["scope"],
            _empty_array("string"),
        )

    def make_member(entry: Column) -> Column:
        key = entry["key"]
        return make_child(
            concat(lit("."), key),
            entry["value"],
            rule["properties"][key],
            rule["additionalProperties"],
        )

    def make_element(value: Column, i: Column) -> Column:
        return make_child(
            concat(lit("["), i, lit("]")),
            value,
            get(rule["prefixItems"], i),
            rule["items"],
        )

    members = transform(map_entries(context["members"]), make_member)
    elements = transform(context["elements"], make_element)
    return F.filter(
        coalesce(members, elements, array()), lambda child: child["pointer"].isNotNull()
    )


def _combinator_nodes(node: Column, context: Column) -> Column:
    """Return nodes that check the same value against ``allOf``, ``$ref`` and each branch of the other combinators."""
    applied = concat(node["applied"], array(node["pointer"]))

    def make_node(pointer: Column, scope: Column) -> Column:
        return _node(node["path"], node["value"], pointer, scope, applied)

    required_nodes = transform(
        context["rule"]["also"], lambda pointer: make_node(pointer, node["scope"])
    )
    branch_pointers = flatten(context["rule"]["choices"]["pointers"])
    branch_nodes = transform(
        branch_pointers, lambda pointer: make_node(pointer, _scope(node, pointer))
    )
    return F.filter(
        concat(required_nodes, branch_nodes),
        lambda x: ~array_contains(x["applied"], x["pointer"]),
    )


def _open_choice(node: Column, combinator: Column) -> Column:
    return _struct(
        scopes=transform(combinator["pointers"], lambda pointer: _scope(node, pointer)),
        least=combinator["least"],
        most=combinator["most"],
        violation=_violation(node, concat(lit(": "), combinator["keyword"])),
    )


def _scope(node: Column, branch_pointer: Column) -> Column:
    return xxhash64(node["scope"], node["path"], branch_pointer)


def _violation(node: Column, message: Column) -> Column:
    return _struct(scope=node["scope"], text=concat(node["path"], message))


def _child_pointer(parent: Column, key: Column) -> Column:
    escaped = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(parent, lit("/"), escaped)


def _depth_upper_bound(value: Column) -> Column:
    """Return an upper bound on a variant's nesting depth: its number of objects and arrays, plus one."""
    return least(regexp_count(to_json(value), lit(r"[{\[]")), lit(_MAX_DEPTH)) + 1


def _struct(**fields: Column | str | int) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")
