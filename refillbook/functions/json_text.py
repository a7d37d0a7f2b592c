"""JSON parsing and serialization for the store's dump and export formats."""

import json
import re
from collections.abc import Callable, Iterable
from decimal import Decimal
from json.encoder import encode_basestring
from typing import Any, Generic, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, matches_fully

_LEAVES_SCHEMA = (
    "array<struct<leaf_path: string, leaf_value: string, is_text: boolean>>"
)

# Simple lines (the common case): each attribute is one tagged string with no escape sequences.
_KEY_PATTERN = r"""(?:'\w++'|"\w++")"""
_PLAIN_STRING_PATTERN = r"""(?:'[^'\\\x00-\x1F]*+'|"[^"\\\x00-\x1F]*+")"""
_ATTRIBUTE_PATTERN = rf"{_KEY_PATTERN}: ?\{{{_KEY_PATTERN}: ?{_PLAIN_STRING_PATTERN}\}}"
_SIMPLE_LINE_PATTERN = rf"\{{{_ATTRIBUTE_PATTERN}(?:, ?{_ATTRIBUTE_PATTERN})*+\}}"

JSON_TOKEN_RE = re.compile(
    r"""(?P<string>"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')"""
    r"|(?P<word>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null)"
    r"|[^ \t\n\r]",
    re.DOTALL,
)
_ESCAPE_OR_QUOTE_RE = re.compile(r'\\.|"', re.DOTALL)
_QUOTE_REPLACEMENTS = {"\\'": "'", '"': '\\"'}
# Object and array grammar over token kinds: s is a string, and v is any other value.
_CONTAINER_RE = re.compile(r"\{(?:s:[sv](?:,s:[sv])*+)?\}|\[(?:[sv](?:,[sv])*+)?\]")

Value = TypeVar("Value")


class JsonFold(NamedTuple, Generic[Value]):
    """Callbacks for folding a JSON value bottom-up.

    ``scalar`` receives the JSON text and, for strings, the decoded value. ``members`` receives the
    last value for each key, ordered by last occurrence.
    """

    scalar: Callable[[str, str | None], Value]
    items: Callable[[list[Value]], Value]
    members: Callable[[dict[str, Value]], Value]


class _StackItem(NamedTuple):
    """A punctuation token or a folded value, including the decoded content for strings."""

    kind: str
    value: Any = None
    string: str | None = None


def to_json_string(text: str) -> str:
    """Serialize text as a JSON string."""
    return encode_basestring(text)


def to_json_array(items: Iterable[str]) -> str:
    """Build a JSON array from already serialized items."""
    return "[" + ",".join(items) + "]"


def to_json_object(members: dict[str, str]) -> str:
    """Build a JSON object from already serialized values."""
    return (
        "{"
        + ",".join(f"{to_json_string(key)}:{text}" for key, text in members.items())
        + "}"
    )


def _parse_token(token: re.Match, fold: JsonFold) -> _StackItem:
    text = token[0]
    if token["word"]:
        return _StackItem("v", fold.scalar(text, None))
    if not token["string"]:
        return _StackItem(text if text in "{}[]:," else "?")
    if text[0] == "'":
        text = (
            '"'
            + _ESCAPE_OR_QUOTE_RE.sub(
                lambda m: _QUOTE_REPLACEMENTS.get(m[0], m[0]), text[1:-1]
            )
            + '"'
        )
    # The UTF-8 round trip rejects lone surrogates, which are not valid text.
    string = json.loads(text).encode().decode()
    return _StackItem("s", fold.scalar(to_json_string(string), string), string)


def _reduce_container(items: list[_StackItem], fold: JsonFold) -> _StackItem:
    if not _CONTAINER_RE.fullmatch("".join(item.kind for item in items)):
        raise ValueError("neither an object nor an array")
    if items[0].kind == "[":
        return _StackItem("v", fold.items([item.value for item in items[1:-1:2]]))
    members = {}
    for key, member in zip(items[1::4], items[3::4]):
        members.pop(key.string, None)
        members[key.string] = member.value
    return _StackItem("v", fold.members(members))


def fold_json_object(line: str | None, fold: JsonFold[Value]) -> Value | None:
    """Fold a line containing exactly one JSON object, with single- or double-quoted strings.

    Returns None for any other input. Uses an explicit stack, so nesting depth is unlimited.
    """
    if not (line or "").lstrip().startswith("{"):
        return None
    stack: list[list[_StackItem]] = [[]]
    try:
        for token in JSON_TOKEN_RE.finditer(line):
            item = _parse_token(token, fold)
            if item.kind in "{[":
                stack.append([])
            stack[-1].append(item)
            if item.kind in "}]":
                container = _reduce_container(stack.pop(), fold)
                stack[-1].append(container)
    except ValueError:
        return None
    return stack[0][0].value if len(stack) == len(stack[0]) == 1 else None


class _Tree(NamedTuple):
    """A value's JSON text and its leaves. Each key in a leaf path is prefixed with a dot."""

    text: str
    leaves: list[tuple[str, str | None, bool]]

    @classmethod
    def of_scalar(cls, text: str, string: str | None = None) -> "_Tree":
        is_text = string is not None
        return cls(text, [("", string if is_text or text == "null" else text, is_text)])

    @classmethod
    def of_items(cls, items: list["_Tree"]) -> "_Tree":
        return cls.of_scalar(to_json_array(item.text for item in items))

    @classmethod
    def of_members(cls, members: dict[str, "_Tree"]) -> "_Tree":
        leaves = [
            (f".{key}{path}", *leaf)
            for key, tree in members.items()
            for path, *leaf in tree.leaves
        ]
        return cls(
            to_json_object({key: tree.text for key, tree in members.items()}), leaves
        )


def _extract_line_leaves(line: str | None) -> list[tuple[str, str | None, bool]] | None:
    tree = fold_json_object(
        line, JsonFold(_Tree.of_scalar, _Tree.of_items, _Tree.of_members)
    )
    return tree and list(
        {path: (path[1:], *leaf) for path, *leaf in tree.leaves}.values()
    )


def _extract_batch_leaves(lines: pa.Array) -> pa.Array:
    leaf_type = pa.struct(
        {"leaf_path": pa.utf8(), "leaf_value": pa.utf8(), "is_text": pa.bool_()}
    )
    return pa.array(
        list(map(_extract_line_leaves, lines.to_pylist())), pa.list_(leaf_type)
    )


def json_leaves(line: ColumnOrName) -> Column:
    """Flatten a JSON line into its leaves, or return null if it isn't exactly one object.

    Strings may be single- or double-quoted. Each leaf has a dotted ``leaf_path``, a ``leaf_value``
    and ``is_text``, which distinguishes the string "1" from the number 1. A duplicate key replaces
    the earlier value entirely. If two leaves share a path, the last is kept.

    This is a Python UDF, so the library must be installed on the executors. ``from_json`` is
    unsuitable: it requires a known nesting depth and ignores content after the first object.
    """
    return F.arrow_udf(_extract_batch_leaves, _LEAVES_SCHEMA)(line)


def map_simple_attributes(
    line: ColumnOrName, convert: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``convert(key, tag, string)`` to each attribute of a simple line; null otherwise."""

    def convert_attribute(attribute: Column) -> Column:
        tagged_value = F.map_entries(attribute["value"])[0]
        return convert(attribute["key"], tagged_value["key"], tagged_value["value"])

    def convert_all(attributes: Column) -> Column:
        has_unique_keys = F.size(F.array_distinct(attributes["key"])) == F.size(
            attributes
        )
        return F.when(has_unique_keys, F.transform(attributes, convert_attribute))

    # Bind the attributes to a lambda variable so that the line is parsed only once.
    parsed = F.array(
        F.map_entries(F.from_json(line, "map<string, map<string, string>>"))
    )
    return F.when(
        matches_fully(line, _SIMPLE_LINE_PATTERN), F.transform(parsed, convert_all)[0]
    )


def usual_json_leaves(line: ColumnOrName) -> Column:
    """UDF-free fast path of :func:`json_leaves` for simple lines; null for other lines."""

    def build_leaf(key: Column, tag: Column, string: Column) -> Column:
        return F.struct(F.concat_ws(".", key, tag), string, F.lit(True))

    return map_simple_attributes(line, build_leaf).cast(_LEAVES_SCHEMA)


def json_object(
    string_cols: dict[str, Column], number_cols: dict[str, Column]
) -> Column:
    """Build a JSON object, omitting nulls. ``number_cols`` are strings emitted without quotes."""
    strings_json = F.to_json(
        F.struct(*[col.alias(name) for name, col in string_cols.items()]),
        {"ignoreNullFields": "true"},
    )
    members = [
        F.nullif(F.regexp_extract(strings_json, r"(?s)\A\{(.*)\}\z", 1), F.lit(""))
    ]
    members += [
        F.concat(F.lit(json.dumps(name) + ":"), col)
        for name, col in number_cols.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def indent_json(flat_object: str) -> str:
    """Pretty-print :func:`json_object` output, one member per line, preserving number formats."""

    def serialize(value: str | int | Decimal) -> str:
        return (
            json.dumps(value, ensure_ascii=False)
            if isinstance(value, str)
            else str(value)
        )

    members = json.loads(flat_object, parse_float=Decimal).items()
    return (
        "{\n"
        + ",\n".join(f"    {serialize(k)}: {serialize(v)}" for k, v in members)
        + "\n}"
    )
