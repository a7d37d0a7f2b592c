"""Pure-Python reference implementations of the library's Spark transformations."""

import csv
import re
from decimal import Decimal


def split_fields(line):
    return next(csv.reader([line])) if '"' in line else line.split(",")


def decode_lines(content):
    """Decode a Shift-JIS file into one (text, has_dropped_bytes) pair per line."""
    *terminated_lines, remainder = content.removesuffix(b"\x1a").split(b"\n")
    lines = [line.removesuffix(b"\r") for line in terminated_lines] + (
        [remainder] if remainder else []
    )
    return [_decode_bytewise(line) for line in lines]


def _decode_bytewise(line):
    text, has_dropped_bytes, offset = "", False, 0
    while offset < len(line):
        width = 2 if 0x81 <= line[offset] <= 0x9F or 0xE0 <= line[offset] <= 0xFC else 1
        try:
            text += line[offset : offset + width].decode(
                "ascii" if line[offset] < 0x80 else "shift_jis_2004"
            )
        except UnicodeDecodeError:
            width, has_dropped_bytes = 1, True
        offset += width
    return text, has_dropped_bytes


def untagged(value):
    """Recursively convert a type-tagged dump value to a plain Python value."""
    match value if isinstance(value, dict) and len(value) == 1 else None:
        case {"S": str(scalar)} | {"BOOL": bool(scalar)}:
            return scalar
        case {"N": str(text)} if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]{1,5})?", text):
            return Decimal(text)
        case {"NULL": _}:
            return None
        case {"M": dict(members)}:
            return {key: untagged(member) for key, member in members.items()}
        case {"L": list(items)}:
            return list(map(untagged, items))
    return value


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target, 1):
            substitution_cost = previous_row[j - 1] + (source_char != target_char)
            current_row.append(
                min(previous_row[j] + 1, current_row[-1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def components(edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
