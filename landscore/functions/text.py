"""Text helpers for raw delimited lines: strict UTF-8, stripping, splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts (what str.strip()
# removes), built by rule rather than listed.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

FIELD_SEPARATOR = "|"


def is_valid_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(raw.cast("string"))


def decode_strict(raw: Column) -> Column:
    """The decoded text, or NULL when the bytes are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_replacing(raw: Column) -> Column:
    """The decoded text with each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (CR, tabs, Unicode spaces)."""
    return F.btrim(text, F.lit(WHITESPACE))


def split_fields(text: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty fields; '' gives ['']."""
    return F.split(text, re.escape(sep), -1)


def join_fields(fields: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Join fields back into a line; the inverse of :func:`split_fields`."""
    return F.array_join(fields, sep)


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 1-based position, NULL when absent or out of range."""
    return F.when(position >= 1, F.get(fields, position - 1))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
