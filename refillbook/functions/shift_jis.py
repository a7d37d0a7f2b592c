"""Shift_JIS X 0213 decoding and validation in the JVM.

Spark requires two config options for this charset. It reads them when an expression is added to a
DataFrame and when a CSV file is read or written. Do either inside :func:`shift_jis_enabled`.
"""

from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, as_column
from refillbook.session import session_options

CHARSET = "x-SJIS_0213"

_BYTES_AS_TEXT = "ISO-8859-1"
_REPLACEMENT_CHARACTER = "\ufffd"
_LEAD_BYTES = (*range(0x81, 0xA0), *range(0xE0, 0xFD))
_TRAIL_BYTES = (*range(0x40, 0x7F), *range(0x80, 0xFD))

# The JVM decodes bytes 81 5C as an em dash. Windows and Python decode them as a horizontal bar,
# so that is what the lists and the store contain.
_JVM_DASH, _USUAL_DASH = "\u2014", "\u2015"

_CHAR_REFERENCE_PATTERN = "&#[0-9]{1,7};"


def shift_jis_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable the charset and replacement of malformed or unmappable characters."""
    return session_options(
        spark,
        {
            "spark.sql.legacy.javaCharsets": "true",
            "spark.sql.legacy.codingErrorAction": "true",
        },
    )


def normalize_decoded_text(text: ColumnOrName) -> Column:
    """Replace em dashes in JVM-decoded text with the horizontal bars used elsewhere."""
    return F.replace(text, F.lit(_JVM_DASH), F.lit(_USUAL_DASH))


def prepare_for_encoding(text: ColumnOrName) -> Column:
    """Replace horizontal bars with the em dashes that the JVM encoder expects."""
    return F.replace(text, F.lit(_USUAL_DASH), F.lit(_JVM_DASH))


def decode_latin1(data: ColumnOrName) -> Column:
    """Decode bytes as Latin-1 (one character per byte) so that regexes can match raw bytes."""
    return F.decode(data, _BYTES_AS_TEXT)


@cache
def _build_valid_char_pattern() -> str:
    """Build a regex for one valid character's bytes, probing the codec for unassigned pairs."""
    unassigned = "|".join(
        rf"\x{lead:02X}\x{trail:02X}"
        for lead in _LEAD_BYTES
        for trail in _TRAIL_BYTES
        if _REPLACEMENT_CHARACTER
        in bytes([lead, trail]).decode("shift_jis_2004", "replace")
    )
    return rf"[\x00-\x7F\xA1-\xDF]|(?!{unassigned})[\x81-\x9F\xE0-\xFC][\x40-\x7E\x80-\xFC]"


def decode_replacing(raw: ColumnOrName, charset: str = CHARSET) -> Column:
    """Decode :func:`decode_latin1` output, replacing invalid byte sequences with U+FFFD."""
    return F.decode(F.encode(raw, _BYTES_AS_TEXT), charset)


def has_undecodable_bytes(raw: ColumnOrName) -> Column:
    """Check whether :func:`decode_latin1` output contains an invalid Shift_JIS byte sequence."""
    return ~_is_ascii(raw) & decode_replacing(raw).contains(_REPLACEMENT_CHARACTER)


def decode_dropping(raw: ColumnOrName) -> Column:
    """Decode :func:`decode_latin1` output, dropping bytes that don't start a valid character.

    By default, the JVM decoder also consumes the byte after an invalid one. That byte is often a
    comma, and losing it would shift all subsequent fields.
    """
    cleaned = F.regexp_replace(
        raw, rf"(?s)((?:{_build_valid_char_pattern()})++)|.", "$1"
    )
    decodable = F.when(has_undecodable_bytes(raw), cleaned).otherwise(as_column(raw))
    decoded = normalize_decoded_text(decode_replacing(decodable))
    return F.when(_is_ascii(raw), as_column(raw)).otherwise(decoded)


def _is_ascii(text: ColumnOrName) -> Column:
    return F.length(text) == F.octet_length(text)


def is_encodable(text: ColumnOrName) -> Column:
    """Check whether every character in the text can be encoded in the charset."""
    encoded = F.encode(prepare_for_encoding(text), CHARSET)
    return normalize_decoded_text(F.decode(encoded, CHARSET)) == as_column(text)


def needs_escape(text: ColumnOrName) -> Column:
    """Check whether :func:`escape_unencodable` would change the text."""
    text = as_column(text)
    return ~is_encodable(text) | (
        text.contains("&#") & text.rlike(_CHAR_REFERENCE_PATTERN)
    )


def escape_unencodable(text: ColumnOrName) -> Column:
    """Escape unencodable characters as numeric character references, such as ``&#39641;``.

    If the input already contains such a reference, its ampersand is escaped too, so that
    :func:`unescape` always restores the original text.
    """

    def escape_char(character: Column) -> Column:
        return F.when(is_encodable(character), character).otherwise(
            F.format_string("&#%d;", F.ascii(character))
        )

    amp_escaped = F.regexp_replace(
        text, f"(?={_CHAR_REFERENCE_PATTERN})&", f"&#{ord('&')};"
    )
    characters = F.regexp_extract_all(amp_escaped, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, escape_char), "")
    return F.when(needs_escape(text), escaped).otherwise(as_column(text))


def unescape(text: ColumnOrName) -> Column:
    """Reverse :func:`escape_unencodable`. References it would never emit are left unchanged."""

    def unescape_token(token: Column) -> Column:
        code_point = F.regexp_extract(token, r"\A&#([0-9]+)", 1).try_cast("int")
        is_non_ascii = code_point.between(0x80, 0xD7FF) | code_point.between(
            0xE000, 0x10FFFF
        )
        character = F.decode(
            F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32"
        )
        return F.when(is_non_ascii | (code_point == ord("&")), character).otherwise(
            token
        )

    text = as_column(text)
    tokens = F.regexp_extract_all(text, F.lit(f"{_CHAR_REFERENCE_PATTERN}|[^&]+|&"), 0)
    unescaped = F.array_join(F.transform(tokens, unescape_token), "")
    return F.when(text.contains("&#"), unescaped).otherwise(text)
