"""JSON payload helpers built on Spark's Variant type.

A payload is parsed once into a Variant; every field is then read from that
Variant without re-parsing the text. Parsing is strict: truncated text, empty
payloads and bytes that are not UTF-8 yield NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# JSON allows these whitespace characters before the opening brace.
_OBJECT_START = r"^[ \t\r\n]*\{"


def utf8_text(payload: Column) -> Column:
    """Payload bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def parsed_once(payload: Column) -> Column:
    """Generator yielding ``text`` and ``doc`` (the parsed Variant) once per
    row. Filters and projections downstream refer to these outputs instead
    of re-deriving them, so the optimizer cannot copy the parse into every
    expression that reads a field."""
    text = utf8_text(payload)
    return F.inline(F.array(F.struct(text.alias("text"), parse(text).alias("doc"))))


def is_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def parse(text: Column) -> Column:
    """Variant of the JSON text, or NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    return text.rlike(_OBJECT_START)


def field(doc: Column, key: str) -> Column:
    """The Variant at top-level ``key``; SQL NULL when absent."""
    return F.variant_get(doc, _path(key), "variant")


def json_type(doc: Column, key: str) -> Column:
    """Type name of the value at ``key`` (STRING, BIGINT, DECIMAL, DOUBLE,
    BOOLEAN, OBJECT..., VOID for JSON null); NULL when absent."""
    return F.schema_of_variant(field(doc, key))


def string_field(doc: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_type(doc, key) == "STRING", F.try_variant_get(doc, _path(key), "string"))


def text_field(doc: Column, key: str) -> Column:
    """A scalar as text: ``123`` and ``"123"`` both give '123'; JSON null or
    absent gives NULL."""
    return F.try_variant_get(doc, _path(key), "string")


def number_field(doc: Column, key: str, as_type: str = "double") -> Column:
    """A JSON number, or a JSON string holding a number, cast to ``as_type``."""
    return F.try_variant_get(doc, _path(key), as_type)


def bool_is_true(doc: Column, key: str) -> Column:
    """True only when the value is the JSON literal ``true``."""
    return F.coalesce((json_type(doc, key) == "BOOLEAN")
                      & F.try_variant_get(doc, _path(key), "boolean"), F.lit(False))


def is_present(doc: Column, key: str) -> Column:
    """The key exists and its value is not JSON null."""
    v = field(doc, key)
    return v.isNotNull() & ~F.is_variant_null(v)


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
