"""Typed access to JSON message fields through Spark's VARIANT type.

``record`` parses the text once into a VARIANT (NULL when it is not well-formed JSON);
the accessors then read one field each and return NULL unless the field holds the
expected JSON type, so a quoted id is not mistaken for a number and a number is not
read as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def record(value: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives NULL instead of an error."""
    return F.try_parse_json(value if isinstance(value, Column) else F.col(value))


def json_kind(v: Column, path: str = "$") -> Column:
    """The JSON type of the value at ``path`` ('OBJECT<...>', 'STRING', 'BIGINT', 'VOID', ...)."""
    node = v if path == "$" else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(json_kind(v, path).startswith("OBJECT"), F.lit(False))


def is_present(v: Column, path: str) -> Column:
    """True when the field exists and is not JSON null."""
    return F.coalesce(json_kind(v, path) != "VOID", F.lit(False))


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(json_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_text(v: Column, path: str) -> Column:
    """The field's text: a string as sent, a number in its shortest form (14.750 as '14.75'); NULL for null."""
    return F.when(is_present(v, path), F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str, spark_type: str = "bigint") -> Column:
    """The field when it is a JSON integer (in 64-bit range), else NULL."""
    return F.when(json_kind(v, path) == "BIGINT", F.try_variant_get(v, path, spark_type))


def json_number(v: Column, path: str) -> Column:
    """The field as a double when it is any JSON number, else NULL."""
    kind = json_kind(v, path)
    numeric = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def json_double_array(v: Column, path: str) -> Column:
    """The field as ``array<double>`` when it is a JSON array, else NULL."""
    return F.when(json_kind(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<double>"))
