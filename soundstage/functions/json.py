"""Strict JSON handling with built-in expressions only.

A record is accepted as JSON only when its text is exactly one object with no
repeated key.  The text is followed by a marker, wrapped in ``[`` ``]`` and
parsed as a variant, which rejects truncated text, repeated keys and two objects
glued together.  The result must hold an object, then the marker, then nothing.
The parser ignores what follows a closed array, so without the marker a stray
``]`` would hide the rest of the text.  The marker is a digest of the text
itself, which the text cannot contain.  Arrays, bare scalars and comma-separated
objects are refused as well.

Values are read by path, with exact keys.  A variant normalises the text of
numbers (``10000.0`` becomes ``10000``), so values as written come from a second
variant, parsed after every number has been put in quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import _col


def is_blank(text: Column | str) -> Column:
    """True for an empty or white-space-only text."""
    return F.regexp_like(_col(text), F.lit(r"^\s*$"))


def parse_single_object(text: Column | str) -> Column:
    """The record's object as a variant, or NULL unless the text is exactly one
    JSON object with no repeated key."""
    return single_object(parse_wrapped(text), text)


def _marker(text: Column | str) -> Column:
    return F.sha2(_col(text), 256)


def parse_wrapped(text: Column | str) -> Column:
    """The text and its marker, wrapped in ``[`` ``]`` and parsed as a variant
    (NULL when that is not valid JSON or repeats a key)."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), _marker(text), F.lit('"]')))


def _holds_one(wrapped: Column, text: Column | str) -> Column:
    """True when one value stands between the brackets and the marker."""
    return (F.try_variant_get(wrapped, "$[1]", "string") == _marker(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def single_object(wrapped: Column, text: Column | str) -> Column:
    """The object of a wrapped record, or NULL unless it held exactly one.
    ``wrapped`` should be a column computed once by ``parse_wrapped``."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    return F.when(_holds_one(wrapped, text) & F.schema_of_variant(first).startswith("OBJECT"), first)


def single_object_texts(wrapped: Column, text: Column | str, keys: list[str]) -> Column:
    """The values under top-level ``keys`` of a wrapped record's object as one
    struct of texts, or NULL unless it held exactly one object.

    All values are read in one pass.  Numbers come in the variant's own form;
    ``text_at`` gives values as written."""
    fields = ",".join(f"`{k}`:string" for k in keys)
    return F.when(_holds_one(wrapped, text), F.try_variant_get(wrapped, "$[0]", f"struct<{fields}>"))


def key_path(key: Column | str) -> Column:
    """The JSON path of a top-level key, given as a column or as text."""
    key = F.lit(key) if isinstance(key, str) else key
    escaped = F.regexp_replace(key, F.lit(r"([\\'])"), F.lit(r"\\$1"))
    return F.concat(F.lit("$['"), escaped, F.lit("']"))


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant value: null, integer, number, boolean,
    object, array or string.

    ``integer`` is a number written without a decimal point or exponent.  A
    variant keeps such a number as an integer when it fits in 64 bits and as
    a decimal of scale 0 otherwise; a scale-0 decimal that fits in 64 bits was
    written with a decimal point (``10000.0``).
    """
    t = F.schema_of_variant(value)
    wide_integer = F.regexp_like(t, F.lit(r"^DECIMAL\(\d+,0\)$")) & F.try_variant_get(
        value, "$", "bigint"
    ).isNull()
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | wide_integer, F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


#: Everything up to the next number outside a string, then that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_as_written(text: Column | str) -> Column:
    """The record as a variant in which every number is a string, exactly as written."""
    return F.try_parse_json(F.regexp_replace(_col(text), F.lit(_NEXT_NUMBER), F.lit('$1"$2"')))


def text_at(obj: Column, as_written: Column, path: Column | str) -> Column:
    """The value at ``path`` as text: a string without quotes and with escapes
    decoded, a number as written, a boolean, object or array as compact JSON.
    JSON null, a missing key and a step into anything but an object give NULL.

    ``obj`` comes from ``parse_single_object`` and ``as_written`` from
    ``parse_as_written``, both computed once per record.
    """
    path = F.lit(path) if isinstance(path, str) else path
    value = F.try_variant_get(obj, path, "variant")
    nested = F.regexp_like(F.schema_of_variant(value), F.lit("^(OBJECT|ARRAY)"))
    return F.when(nested, F.try_variant_get(value, "$", "string")).otherwise(
        F.try_variant_get(as_written, path, "string")
    )


def object_entries(obj: Column) -> Column:
    """The top-level (key, value) pairs of a variant object, as a map."""
    return F.try_variant_get(obj, "$", "map<string,variant>")
