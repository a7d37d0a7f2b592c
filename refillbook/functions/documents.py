"""Convert type-tagged JSON to plain documents and extract typed values from ``VARIANT`` columns.

Dumps wrap each value in a single-key object whose key is a type tag: S for a string, N for a
string-encoded amount, BOOL, NULL, M for an object of tagged values and L for an array of them.
Values that don't match their tag are left unchanged, including any nested values.
"""

import decimal
import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, DoubleType, FloatType

from refillbook.functions.columns import ColumnOrName
from refillbook.functions.json_text import (
    JSON_TOKEN_RE,
    JsonFold,
    to_json_array,
    fold_json_object,
    map_simple_attributes,
    to_json_object,
    to_json_string,
)
from refillbook.functions.numbers import AMOUNT_PATTERN, read_amount

# Spark's variant parser is recursive, so values nested deeper than this are stored as JSON strings.
MAX_VARIANT_DEPTH = 200

_UNTAGGED_SCHEMA = "struct<json: string, attribute_count: int, exact_json: string>"
_AMOUNT_RE = re.compile(AMOUNT_PATTERN)
# A variant represents numbers exactly up to a precision of 38 and a scale of 38.
_EXACT_DECIMAL_CONTEXT = decimal.Context(
    prec=38, Emax=37, Emin=-1, traps=[decimal.Inexact]
)


class _JsonValue(NamedTuple):
    """A JSON value: original (``written``), ``untagged``, and children untagged (``inside``)."""

    written: str
    untagged: str
    inside: str = ""
    string: str | None = None
    size: int = 0


def _unwrap_tagged_value(tag: str, value: _JsonValue) -> str | None:
    """Return the plain JSON for a single-member object, or None if it isn't a tagged value."""
    match tag, value.written[0]:
        case ("S", '"') | ("BOOL", "t" | "f"):
            return value.written
        case ("M", "{") | ("L", "["):
            return value.inside
        case "N", '"' if _AMOUNT_RE.fullmatch(value.string):
            return f"{decimal.Decimal(value.string):f}"
        case "NULL", _:
            return "null"
    return None


def _fold_scalar(text: str, string: str | None) -> _JsonValue:
    return _JsonValue(text, text, string=string)


def _fold_items(items: list[_JsonValue]) -> _JsonValue:
    raw_json = to_json_array(item.written for item in items)
    return _JsonValue(
        raw_json, raw_json, to_json_array(item.untagged for item in items)
    )


def _fold_members(members: dict[str, _JsonValue]) -> _JsonValue:
    raw_json = to_json_object({key: value.written for key, value in members.items()})
    untagged_members = to_json_object(
        {key: value.untagged for key, value in members.items()}
    )
    untagged = (
        _unwrap_tagged_value(*next(iter(members.items())))
        if len(members) == 1
        else None
    )
    return _JsonValue(
        raw_json, untagged or raw_json, untagged_members, size=len(members)
    )


def _to_variant_number(text: str) -> tuple[str, bool]:
    """Return a number as variant-compatible JSON, and whether the conversion is lossless."""
    try:
        return f"{_EXACT_DECIMAL_CONTEXT.create_decimal(text):f}", True
    except decimal.Inexact:
        return (
            f"{float(text):.17e}"
            if math.isfinite(float(text))
            else to_json_string(text)
        ), False


def _to_variant_json(document: str) -> tuple[str, bool]:
    """Return a document as variant-compatible JSON, and whether the conversion is lossless."""
    parts = []
    depth = 0
    overflow_start = 0
    is_exact = True
    for token in JSON_TOKEN_RE.finditer(document):
        text = token[0]
        depth += text in "{["
        if depth <= MAX_VARIANT_DEPTH:
            text, is_token_exact = (
                _to_variant_number(text) if text[-1].isdigit() else (text, True)
            )
            parts.append(text)
            is_exact &= is_token_exact
        elif depth == MAX_VARIANT_DEPTH + 1 and text in "{[":
            overflow_start, is_exact = token.start(), False
        elif depth == MAX_VARIANT_DEPTH + 1 and text in "}]":
            parts.append(to_json_string(document[overflow_start : token.end()]))
        depth -= text in "}]"
    return "".join(parts), is_exact


def _parse_document_line(line: str | None) -> tuple[str, int, str | None] | None:
    value = fold_json_object(line, JsonFold(_fold_scalar, _fold_items, _fold_members))
    if value is None:
        return None
    variant_json, is_exact = _to_variant_json(value.inside)
    return variant_json, value.size, None if is_exact else value.inside


def _parse_document_batch(lines: pa.Array) -> pa.Array:
    fields = {"json": pa.utf8(), "attribute_count": pa.int32(), "exact_json": pa.utf8()}
    return pa.array(
        list(map(_parse_document_line, lines.to_pylist())), pa.struct(fields)
    )


def untagged_document(line: ColumnOrName) -> Column:
    """Strip the type tags from a JSON line, or return null if it isn't exactly one object.

    Returns a struct with ``json`` (input for ``parse_json``) and ``attribute_count``. If a number
    has over 38 digits or nesting exceeds ``MAX_VARIANT_DEPTH``, ``json`` is approximate and
    ``exact_json`` holds the exact document. This is a Python UDF, so the library must be installed
    on the executors.
    """
    return F.arrow_udf(_parse_document_batch, _UNTAGGED_SCHEMA)(line)


def usual_untagged_document(line: ColumnOrName) -> Column:
    """UDF-free fast path of :func:`untagged_document` for simple lines; null for other lines."""

    def untag_member(key: Column, tag: Column, string: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(string, F.lit('"'), F.lit(r"\"")), F.lit('"')
        )
        amount = read_amount(string).cast("string")
        untagged = (
            F.when(tag == "S", quoted)
            .when(tag == "N", amount)
            .when(tag == "NULL", "null")
        )
        raw_json = F.format_string('{"%s":%s}', tag, quoted)
        return F.concat(F.lit('"'), key, F.lit('":'), F.coalesce(untagged, raw_json))

    def build_document(members: Column) -> Column:
        text = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        return F.when(members.isNotNull(), F.struct(text, F.size(members), F.lit(None)))

    return F.transform(
        F.array(map_simple_attributes(line, untag_member)), build_document
    )[0].cast(_UNTAGGED_SCHEMA)


def get_variant_value(document: ColumnOrName, path: str, value_type: str) -> Column:
    """Extract the value at a variant path such as ``contact.phones[0]`` as a Spark SQL type.

    Unlike a cast, this does no coercion. It returns null if the path is missing, the value has a
    different type, or precision would be lost; only ``float`` and ``double`` accept any number. For
    keys containing a dot, use an absolute path such as ``$["a.b"]``.
    """
    json_path = path if path.startswith("$") else f"$.{path}"
    target_type = DataType.fromDDL(value_type)
    variant = F.try_variant_get(document, json_path, "variant")
    value = F.try_variant_get(variant, "$", value_type)
    if isinstance(target_type, FloatType | DoubleType):
        return F.when(
            F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value
        )
    round_tripped = (
        value.cast("variant")
        if isinstance(target_type, AtomicType)
        else F.to_variant_object(value)
    )
    return F.when(F.to_json(round_tripped) == F.to_json(variant), value)
