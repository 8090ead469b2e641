"""Strict JSON decoding on top of Spark's VARIANT type.

``try_parse_json`` accepts trailing text after a complete document
(``{"a": 1} x`` parses), which a strict RFC 8259 reader rejects. Wrapping the
text as the first element of a two-element array with its hash second
element makes any trailing text a syntax error, so the parse only succeeds for
exactly one JSON value surrounded by white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.functions.bind import let



def _parsed(text: Column, body) -> Column:
    """``body(wrapped, complete)`` for a text parsed as the first of two array elements.

    The second element is a hash of the text, which the text itself cannot
    contain, so the parse is complete exactly when that is what follows the text.
    """
    def check(t: Column) -> Column:
        wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), F.md5(t), F.lit('"]')))
        return let(wrapped, lambda w: body(w, (F.try_variant_get(w, "$[1]", "string") == F.md5(t))
                                           & F.try_variant_get(w, "$[2]", "variant").isNull()))
    return let(text, check)


def strict_json(text: Column | str) -> Column:
    """The VARIANT of ``text`` when it is exactly one JSON value, else null.

    A JSON ``null`` document gives a variant null, not a SQL null; use
    :func:`json_valid` to test validity.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _parsed(text, lambda w, complete: F.when(complete, F.try_variant_get(w, "$[0]", "variant")))


def json_valid(text: Column | str) -> Column:
    """True when non-null ``text`` is one strict JSON value, null for null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), _parsed(text, lambda w, complete: F.coalesce(complete, F.lit(False))))


def object_fields(doc: Column, fields: list[str]) -> Column:
    """Decode an object VARIANT into a struct of VARIANT fields.

    Null when ``doc`` is not a JSON object. An absent key is a SQL null field,
    a JSON ``null`` value is a variant null (see :func:`variant_is_null`).
    """
    ddl = ", ".join(f"`{f}` variant" for f in fields)
    return F.try_variant_get(doc, "$", f"struct<{ddl}>")


def strict_object(text: Column | str, fields: dict[str, str]) -> Column:
    """The named fields of ``text`` when it is exactly one JSON object, else null.

    Reads them where they are, without a copy of the whole document. ``fields`` gives each
    its type; one that is absent or of another kind is null. Give text and numbers the type
    ``variant``, as other types also take what can be converted to them.
    """
    text = F.col(text) if isinstance(text, str) else text
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    return _parsed(text, lambda w, complete: F.when(complete, F.try_variant_get(w, "$[0]", f"struct<{ddl}>")))


def variant_kind(v: Column) -> Column:
    """The JSON type name of a VARIANT scalar (BIGINT, DOUBLE, DECIMAL(p,s), STRING, ...)."""
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return let(v, lambda x: F.when(variant_kind(x) == "STRING", F.try_variant_get(x, "$", "string")))


def as_number(v: Column) -> Column:
    """The value as double when it is a JSON number, else null."""
    def number(x: Column) -> Column:
        kind = variant_kind(x)
        is_num = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(is_num, F.try_variant_get(x, "$", "double"))
    return let(v, number)


def as_integer(v: Column) -> Column:
    """The value as bigint when it is a JSON integer, else null."""
    return let(v, lambda x: F.when(variant_kind(x) == "BIGINT", F.try_variant_get(x, "$", "bigint")))


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def variant_is_null(v: Column) -> Column:
    """True for a JSON ``null`` value."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))
