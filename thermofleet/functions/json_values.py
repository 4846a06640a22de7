"""Typed access to JSON request bodies without Python: bodies parse to VARIANT.

A VARIANT keeps each JSON value's type, so numbers, numeric text, nulls, objects and
lists can be told apart with ``schema_of_variant`` and converted with
``try_variant_get`` entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
DIGITS = r"^[0-9]+$"
ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
WIDE = "decimal(38,18)"
# Epoch seconds that map to years 0001 to 9999.
EPOCH_RANGE = (-62135596800, 253402300799)


def parse_body(text: Column) -> Column:
    """The JSON text as a VARIANT, or null when it is not valid JSON as a whole.

    The parser ignores what follows a value. So the text is parsed as the first of two list
    elements: anything after its value breaks the list, or changes its length.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.element_at(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 2, F.get(found, F.lit(0)))), 1)


def is_object_with_keys(text: Column) -> Column:
    """Whether the text is a JSON object holding at least one key."""
    return F.coalesce(F.size(F.json_object_keys(text)) >= 1, F.lit(False))


def field(value: Column, name: str) -> Column:
    """A field of a JSON object as a VARIANT: SQL null when absent or not an object,
    a VARIANT null for JSON ``null``."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def type_of(value: Column) -> Column:
    """The JSON type name of a VARIANT (``STRING``, ``BIGINT``, ``DECIMAL(4,2)``, ``VOID``...)."""
    return F.schema_of_variant(value)


def is_null_value(value: Column) -> Column:
    """Absent (SQL null) or JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def string_value(value: Column, vtype: Column | None = None) -> Column:
    """The text of a JSON string, null for any other type."""
    vtype = type_of(value) if vtype is None else vtype
    return F.when(vtype == "STRING", F.try_variant_get(value, "$", "string"))


def is_json_number(vtype: Column) -> Column:
    return vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")


def is_json_integer(vtype: Column) -> Column:
    return vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | vtype.rlike(r"^DECIMAL\([0-9]+,0\)$")


def numeric(value: Column, vtype: Column | None = None) -> tuple[Column, Column]:
    """``(is_numeric, value)`` for a JSON number or a string holding a decimal number.

    ``value`` is a wide decimal, null when the number is too large for it; the caller
    treats that as out of range. ``vtype`` is the value's type name when already known.
    """
    vtype = type_of(value) if vtype is None else vtype
    text = string_value(value, vtype)
    is_text_number = text.rlike(NUMERIC_TEXT)
    is_num = F.coalesce(is_json_number(vtype) | is_text_number, F.lit(False))
    wide = F.when(is_json_number(vtype), F.try_variant_get(value, "$", WIDE)) \
        .when(is_text_number, F.trim(text).try_cast(WIDE))
    return is_num, wide


def epoch_or_iso(value: Column, vtype: Column | None = None) -> tuple[Column, Column]:
    """``(is_valid, instant)`` for a timestamp given as integer epoch seconds (number or
    digit string) or ISO 8601 text with a zone."""
    vtype = type_of(value) if vtype is None else vtype
    text = string_value(value, vtype)
    secs = F.when(is_json_integer(vtype), F.try_variant_get(value, "$", "decimal(38,0)")) \
        .when(text.rlike(DIGITS), text.try_cast("decimal(38,0)"))
    secs_ok = secs.between(*EPOCH_RANGE)
    iso = F.when(text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp"))
    instant = F.when(secs_ok, F.timestamp_seconds(secs.cast("bigint"))).otherwise(iso)
    return instant.isNotNull(), instant
