"""Strictly typed access to loosely typed JSON.

A typed ``from_json`` discards an entire array when one element is malformed, parses ``3.0`` as null
and coerces ``7`` to a string. Documents are therefore cast to a declared schema with variant leaves.
In that schema, a value that is not the expected array or object becomes null without affecting its
siblings, a missing key is SQL null and an explicit JSON null is a variant null. Each leaf is then
converted only if it has the expected JSON type.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from matchform.functions.values import iso_date

_JSON_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "text",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
}


def json_text(value: str) -> str:
    """Extract a string from a variant; null for any other JSON type."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def json_date(value: str) -> str:
    """Parse a date from a variant holding a ``yyyy-MM-dd`` string."""
    return iso_date(json_text(value))


def json_real(value: str) -> str:
    """Extract a double from a variant; null for non-numeric types, including quoted numbers."""
    return f"if(is_variant_null({value}), NULL, try_cast(to_json({value}) AS double))"


def json_whole(value: str) -> str:
    """Extract an integer from a variant, in any numeric notation."""
    direct_cast = f"try_cast(to_json({value}) AS bigint)"
    is_integer = f"try_cast(to_json({value}) AS double) % 1 = 0"
    fallback_cast = f"if({is_integer}, try_cast({value} AS bigint), NULL)"
    return (
        f"if(is_variant_null({value}), NULL, coalesce({direct_cast}, {fallback_cast}))"
    )


def json_type(value: str) -> str:
    """Return a variant's JSON type: ``null``, ``text``, ``number`` or ``other``."""
    names = ", ".join(
        f"'{spark_type}', '{name}'" for spark_type, name in _JSON_TYPE_NAMES.items()
    )
    spark_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"coalesce(try_element_at(map({names}), {spark_type}), 'other')"


def is_object(value: str, path: str = "$") -> str:
    """Check whether a variant has a JSON object at ``path``, without copying its contents."""
    return f"(try_variant_get({value}, '{path}', 'struct<_:variant>') IS NOT NULL)"


def filter_objects(struct_array: str) -> str:
    """Keep only the JSON objects in an array cast to structs; a non-array yields an empty array."""
    return f"coalesce(filter({struct_array}, element -> element IS NOT NULL), array())"


_READERS = {
    "string": json_text,
    "date": json_date,
    "double": json_real,
    "bigint": json_whole,
}


@dataclass(frozen=True)
class Field:
    """A typed value at a dotted path inside a JSON object.

    ``if_absent`` is the SQL default for a missing key. An explicit null or a value of the wrong
    type is always null.
    """

    path: str
    data_type: str
    if_absent: str | None = None

    def read(self, parent: str) -> str:
        """Extract the field from an object cast to a ``shape`` schema that includes its path."""
        leaf = f"{parent}.{self.path}"
        value = _READERS[self.data_type](leaf)
        return (
            value
            if self.if_absent is None
            else f"if({leaf} IS NULL, {self.if_absent}, {value})"
        )


def shape(paths: Iterable[str]) -> str:
    """Build a struct schema with a variant leaf at each dotted path."""
    children = defaultdict(list)
    for path in paths:
        key, _, rest = path.partition(".")
        children[key] += [rest] if rest else []
    fields = (
        f"{key}:{shape(rest) if rest else 'variant'}" for key, rest in children.items()
    )
    return f"struct<{','.join(fields)}>"


def get_field_paths(fields: Mapping[str, Field]) -> list[str]:
    """Return the paths a schema must include to read these fields."""
    return [field.path for field in fields.values()]


def read_fields(parent: str, fields: Mapping[str, Field]) -> dict[str, str]:
    """Map each column name to the expression that extracts its field from the ``parent`` struct."""
    return {name: field.read(parent) for name, field in fields.items()}
