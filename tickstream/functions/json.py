"""Strictly typed JSON field access as native column expressions.

Messages are parsed once with ``try_parse_json`` into a VARIANT. A field is then
read with the JSON type it must have: a string field that holds a number, or a
numeric field that holds a quoted number, gives NULL instead of being coerced.
Absent keys and JSON nulls both give NULL, while :func:`has_key` tells them apart.
Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path(*keys: str) -> str:
    """Variant path for nested object keys, safe for keys with dots and spaces."""
    parts = []
    for key in keys:
        if "'" in key:
            raise ValueError(f"unsupported quote in JSON key {key!r}")
        parts.append(f"['{key}']")
    return "$" + "".join(parts)


#: Follows the text while it is parsed; not a value that a message would end with.
_END = "\x1fend of value"


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is NULL or not a single JSON value.

    Spark's parser stops after the first value and ignores what follows. So the text is
    parsed as the first of two elements of an array, which fails or gives another
    array when anything follows the value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"\\u001fend of value"]')))
    # The lambda keeps the parse from being written out, and run, once for each use.
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(pair), whole)[0]


def parse_bytes(value: Column | str) -> Column:
    """Parse message bytes as UTF-8 JSON; invalid UTF-8 gives NULL like invalid JSON."""
    return parse(F.try_validate_utf8(_col(value).cast("string")))


def field(v: Column | str, *keys: str) -> Column:
    """The VARIANT at a nested key; SQL NULL when a key is absent, a VARIANT null when JSON null."""
    return F.try_variant_get(_col(v), path(*keys), "variant")


def has_key(v: Column | str, *keys: str) -> Column:
    """True when the nested key is present, even with a JSON null value."""
    return field(v, *keys).isNotNull()


def kind(v: Column | str) -> Column:
    """JSON type name of a VARIANT, as ``schema_of_variant`` renders it (``STRING``, ``BIGINT``...)."""
    return F.schema_of_variant(_col(v))


def is_object(v: Column | str) -> Column:
    return kind(v).startswith("OBJECT")


def is_json_null(v: Column | str) -> Column:
    return F.is_variant_null(_col(v))


def as_string(v: Column | str) -> Column:
    """The value when it is a JSON string, else NULL."""
    v = _col(v)
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _is_integer_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS) | k.rlike(r"^DECIMAL\(\d+,0\)$")


def as_number(v: Column | str) -> Column:
    """The value as DOUBLE when it is a JSON number, else NULL."""
    v = _col(v)
    k = kind(v)
    numeric = k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_integer(v: Column | str) -> Column:
    """The value as BIGINT when it is a JSON integer that fits, else NULL."""
    v = _col(v)
    return F.when(_is_integer_kind(kind(v)), F.try_variant_get(v, "$", "bigint"))


def string_field(v: Column | str, *keys: str) -> Column:
    return as_string(field(v, *keys))


def number_field(v: Column | str, *keys: str) -> Column:
    return as_number(field(v, *keys))


def integer_field(v: Column | str, *keys: str) -> Column:
    return as_integer(field(v, *keys))


def object_fields(v: Column | str) -> Column:
    """Top-level key names of a JSON object, sorted by code point; NULL for other kinds."""
    v = _col(v)
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.when(is_object(v), F.array_sort(F.array_distinct(keys)))


def typed(v: Column, k: Column, kind_name: str) -> Column:
    """Typed value of VARIANT ``v`` whose JSON type name is ``k`` (see :func:`kind`)."""
    if kind_name == "string":
        return F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
    if kind_name == "number":
        numeric = k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, "$", "double"))
    if kind_name == "integer":
        return F.when(_is_integer_kind(k), F.try_variant_get(v, "$", "bigint"))
    raise ValueError(f"unknown JSON kind {kind_name!r}")


def with_fields(df: DataFrame, doc: str, specs: list[tuple[str, tuple[str, ...], str]], keep: list[str]) -> DataFrame:
    """Project ``keep`` plus one strictly typed column per ``(name, keys, kind)`` read from VARIANT column ``doc``.

    Field lookup, JSON type name and typed value are computed in successive
    projections, so each runs once per row even though the typed value needs
    both the field and its type name several times.
    """
    stage1 = df.select(*keep, *[field(doc, *keys).alias(f"_v_{name}") for name, keys, _ in specs])
    stage2 = stage1.select(
        *keep, *[c for name, _, _ in specs for c in (F.col(f"_v_{name}"), kind(f"_v_{name}").alias(f"_k_{name}"))]
    )
    return stage2.select(
        *keep, *[typed(F.col(f"_v_{name}"), F.col(f"_k_{name}"), kind_name).alias(name) for name, _, kind_name in specs]
    )


def encode(record: Column) -> Column:
    """Encode a struct as UTF-8 JSON bytes with every field written, nulls included."""
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
