"""Validate JSON against a JSON Schema using Spark SQL expressions over variants.

The following keywords are supported at any depth: ``type``, ``enum``, ``minimum``, ``maximum``,
``minLength``, ``maxLength``, ``required``, ``properties``, ``additionalProperties`` and ``items``.
Other keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_count,
    rint,
    schema_of_variant,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from rxtrends.llm.expressions import let

_OBJECT_MAP_TYPE = "map<string, variant>"


def _get_json_type(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    as_number = try_variant_get(value, "$", "double")
    return (
        when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(as_number == rint(as_number), "integer")
        .otherwise("number")
    )


def _get_schema_keyword(node: Column, keyword: str, target_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", target_type)


def _cast_node_value(node: Column, target_type: str) -> Column:
    return try_variant_get(node["value"], "$", target_type)


def _null_to_empty_array(values: Column) -> Column:
    return coalesce(values, array())


def _validate_node(node: Column, json_type: Column) -> Column:
    allowed_types = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    is_number = json_type.isin("integer", "number")
    numeric_value = when(is_number, _cast_node_value(node, "double"))
    length = when(json_type == "string", F.length(_cast_node_value(node, "string")))
    enum_values = transform(
        _get_schema_keyword(node, "enum", "array<variant>"), lambda v: to_json(v)
    )
    checks = {
        "unexpected": to_json(node["schema"]) == "false",
        "type": ~exists(
            allowed_types, lambda t: (t == json_type) | (is_number & (t == "number"))
        ),
        "enum": ~array_contains(enum_values, to_json(node["value"])),
        "minimum": numeric_value < _get_schema_keyword(node, "minimum", "double"),
        "maximum": numeric_value > _get_schema_keyword(node, "maximum", "double"),
        "minLength": length < _get_schema_keyword(node, "minLength", "long"),
        "maxLength": length > _get_schema_keyword(node, "maxLength", "long"),
    }
    violations = [
        when(failed, concat(node["path"], lit(f": {k}")))
        for k, failed in checks.items()
    ]
    missing = transform(
        array_except(
            _get_schema_keyword(node, "required", "array<string>"),
            map_keys(_cast_node_value(node, _OBJECT_MAP_TYPE)),
        ),
        lambda name: concat(node["path"], lit("."), name, lit(": required")),
    )
    return array_compact(concat(array(violations), _null_to_empty_array(missing)))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        schema = coalesce(
            try_element_at(
                _get_schema_keyword(node, "properties", _OBJECT_MAP_TYPE), entry["key"]
            ),
            _get_schema_keyword(node, "additionalProperties", "variant"),
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = format_string("%s[%d]", node["path"], index)
        return _make_node(path, value, _get_schema_keyword(node, "items", "variant"))

    properties = transform(
        map_entries(_cast_node_value(node, _OBJECT_MAP_TYPE)), make_property_node
    )
    elements = transform(_cast_node_value(node, "array<variant>"), make_element_node)
    children = concat(_null_to_empty_array(properties), _null_to_empty_array(elements))
    return F.filter(children, lambda child: child["schema"].isNotNull())


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return schema violations as ``path: keyword`` strings in breadth-first order.

    Both arguments are variants. The array is empty if the value is valid or either argument is null.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = transform(
            state["nodes"],
            lambda node: let(
                _get_json_type(node["value"]),
                lambda json_type: _validate_node(node, json_type),
            ),
        )
        return struct(
            flatten(transform(state["nodes"], _get_child_nodes)).alias("nodes"),
            concat(state["found"], flatten(violations)).alias("found"),
        )

    initial_state = struct(array(_make_node(lit("$"), value, schema)), array()).cast(
        "struct<nodes: array<struct<path: string, value: variant, schema: variant>>,"
        " found: array<string>>"
    )
    # The number of objects in the schema is an upper bound on its nesting depth.
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    violations = aggregate(levels, initial_state, validate_level)["found"]
    return _null_to_empty_array(
        when(value.isNotNull() & schema.isNotNull(), violations)
    )
