"""Strict JSON field access on record text, kept JVM-side.

Records are parsed once with ``try_parse_json`` into Spark's variant type.
That parse is strict (a truncated record, ``{bad`` or duplicate keys give
null), field names match case-sensitively, and each field's JSON kind stays
visible through ``schema_of_variant``, so a JSON string ``"5"`` and a JSON
number ``5`` can be told apart without a Python UDF.

Helpers that need a field's kind take it as a column, so callers compute it
once per field in a projection and reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that holds a plain decimal number: optional sign, digits with an
# optional fraction (no exponent, no blanks).
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Variant kinds that are JSON numbers.
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(text: Column) -> Column:
    """Parse a record's JSON text into a variant; null when the text is not valid JSON.

    The parser stops after the first value and takes whatever follows for more
    of what surrounds it.  The text is therefore parsed between two copies of
    its own digest, which no text can contain: if the value that follows the
    first copy is followed by the second, it is the whole text.
    """
    mark = F.sha2(text, 256)
    return F.try_parse_json(F.concat(F.lit('["'), mark, F.lit('",'), text, F.lit(',"'), mark, F.lit('"]')))


def record_field(doc: Column, name: str) -> Column:
    """``field`` of a record that ``parse`` has read."""
    return F.variant_get(doc, f"$[1].{name}", "variant")


def is_whole(doc: Column) -> Column:
    """Whether the text that ``parse`` has read is exactly one JSON value."""
    return F.coalesce(F.try_variant_get(doc, "$[0]", "string") == F.try_variant_get(doc, "$[2]", "string"), F.lit(False))


def is_record(doc: Column) -> Column:
    """Whether the text that ``parse`` has read is exactly one JSON object."""
    return is_whole(doc) & kind(F.variant_get(doc, "$[1]", "variant")).startswith("OBJECT")


def field(doc: Column, name: str) -> Column:
    """The variant of one top-level field, matched by exact name; null when absent."""
    return F.variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a variant: OBJECT<...>, ARRAY<...>, STRING, VOID (null), BOOLEAN or a number type."""
    return F.schema_of_variant(value)


def is_object(doc: Column) -> Column:
    return kind(doc).startswith("OBJECT")


def text_of(value: Column) -> Column:
    """Text of a scalar: a string's content, a number's digits (7 gives "7"); null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def any_as_text(value: Column) -> Column:
    return text_of(value)


def string_value(value_kind: Column, text: Column) -> Column:
    """The text when the field is a JSON string, else null."""
    return F.when(value_kind == F.lit("STRING"), text)


def numeric_value(value: Column, value_kind: Column, text: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else null."""
    return (
        F.when(value_kind.rlike(NUMBER_KINDS), F.try_variant_get(value, "$", "double"))
        .when((value_kind == F.lit("STRING")) & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def numeric(value: Column) -> Column:
    """``numeric_value`` for one-off use (computes the kind itself)."""
    return numeric_value(value, kind(value), text_of(value))


def field_problem(name: str, value_kind: Column, read: Column, expected: str) -> Column:
    """Reason text for a required field that failed, or null when ``read`` succeeded."""
    return (
        F.when(read.isNotNull(), F.lit(None).cast("string"))
        .when(value_kind.isNull(), F.lit(f"missing field {name}"))
        .when(value_kind == F.lit("VOID"), F.lit(f"field {name} is null"))
        .otherwise(F.lit(f"field {name} is not {expected}"))
    )
