"""Unicode helpers shared by the column functions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode White_Space and the separators U+001C-U+001F.
# Java's \s under (?U) is exactly White_Space.
_STRIP_CLASS = r"[\s\x{1c}-\x{1f}]"
UNICODE_STRIP = rf"(?U)\A{_STRIP_CLASS}+|{_STRIP_CLASS}+\z"

# ASCII whitespace as Java's \s matches it without (?U).
ASCII_SPACE = r"[ \t\n\x{0B}\f\r]"


def _class_from_predicate(pred) -> str:
    """A Java regex character class of every code point for which ``pred`` holds."""
    ranges = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if pred(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    parts = [f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


# Digits as Python's str.isdigit() sees them: Unicode numeric type Decimal or Digit,
# so superscript digits count and fractions do not. Java's \p{Nd} is Decimal only.
DIGIT_CLASS = _class_from_predicate(str.isdigit)


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing White_Space and U+001C-U+001F, like Python's strip()."""
    return F.regexp_replace(col, UNICODE_STRIP, "")


def chars(col: Column) -> Column:
    """The code points of a string as an array; the empty string gives an empty array."""
    return F.when(F.length(col) == 0, F.array().cast("array<string>")).otherwise(F.split(col, ""))
