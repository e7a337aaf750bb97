"""Helpers for semi-structured JSON documents stored as variants.

A variant is parsed once and preserves each value's type. Unlike with a fixed schema, a field of
an unexpected type cannot invalidate its document or sibling fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    is_variant_null,
    lit,
    schema_of_variant,
    substring,
    try_variant_get,
)

# Options that restrict `from_json` to standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON type names, keyed by the prefix of the SQL type that Spark reports for a variant.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def record_type(types_by_path: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of dotted paths to SQL types.

    Casting a variant to this struct takes a single pass, whereas `get_field` takes one per path.
    """
    fields = {}
    for path, sql_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = sql_type
    field_ddls = [
        f"`{name}`:{subfields.get('') or record_type(subfields)}"
        for name, subfields in fields.items()
    ]
    return f"struct<{', '.join(field_ddls)}>"


def get_field(document: Column, path: str, sql_type: str = "variant") -> Column:
    """Return the value at a dotted path as `sql_type`, or null if missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", sql_type)


def get_field_text(document: Column, path: str) -> Column:
    """Return the value at a dotted path as a string, so that 1 and "1" compare equal.

    The result is null if the value is missing or JSON null.
    """
    return get_field(document, path, "string")


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, or SQL null if the value is missing.

    The name is one of `object`, `array`, `string`, `number`, `boolean` or `null`.
    """
    type_names = create_map(
        *[lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Return null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")
