"""Tolerant parsing of the `extra_fields` JSON metadata.

The metadata is parsed once into a struct of VARIANT fields, so a value keeps
its JSON type: the string "7" and the number 7 stay apart, which the publisher
and trading-date rules depend on. Malformed input never fails a row; it gives
``is_object = false`` and null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.config import METADATA_KEYS

# Strict JSON only: no single quotes, no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Key of the element that is put behind the text, with the text's own hash.
_END = "_end"


def _struct_ddl(keys: tuple[str, ...]) -> str:
    return "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + f", `{_END}`: bigint>"


def parse_metadata(col: Column, keys: tuple[str, ...] = METADATA_KEYS) -> Column:
    """Parse a JSON text column into ``struct<is_object boolean, fields struct<key variant...>>``.

    ``is_object`` is true only for strict JSON whose top level is one object.
    The text is parsed as the first of two elements of a JSON array. The second
    holds the text's hash, which the text itself can't contain: it is missing if
    the text closes the array early, and moves on if the text holds a second
    value. Other top levels (``[1]``, ``null``, a bare string, ``NaN``) give no
    object. A repeated key keeps its last value; key names match exactly.
    """
    end = F.xxhash64(col)
    wrapped = F.from_json(
        F.concat(F.lit("["), col, F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]")),
        f"array<{_struct_ddl(keys)}>",
        _STRICT_JSON,
    )
    return bind(F.struct(wrapped.alias("parsed"), end.alias("end")), _object_fields)


def _object_fields(w: Column) -> Column:
    parsed = w.getField("parsed")
    is_object = F.coalesce(
        (F.size(parsed) == 2)
        & parsed.getItem(0).isNotNull()
        & (parsed.getItem(1).getField(_END) == w.getField("end")),
        F.lit(False),
    )
    return F.struct(
        is_object.alias("is_object"),
        F.when(is_object, parsed.getItem(0)).alias("fields"),
    )


def bind(value: Column, body) -> Column:
    """Evaluate `value` once and apply `body` to it.

    The optimizer may copy a derived column into every expression that reads
    it (a filter pushed below its projection, for one); binding an expensive
    value to a lambda variable keeps each copy at one evaluation.
    """
    return F.transform(F.array(value), body).getItem(0)


def json_string(v: Column) -> Column:
    """The decoded string if a VARIANT holds a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_truthy(v: Column) -> Column:
    """True when a VARIANT value is present and not one of the falsy JSON values
    null, "", 0 (any numeric zero), false, [] or {}. A missing key is falsy."""
    kind = F.schema_of_variant(v)
    numeric_zero = (~kind.isin("STRING", "BOOLEAN")) & (
        F.try_variant_get(v, "$", "double") == 0
    )
    falsy = (
        v.isNull()
        | F.is_variant_null(v)
        | F.to_json(v).isin('""', "false", "[]", "{}")
        | F.coalesce(numeric_zero, F.lit(False))
    )
    return F.coalesce(~falsy, F.lit(False))
