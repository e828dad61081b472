"""Repairs and quality metrics of a line alignment.

An alignment is two strings of equal length: ``src``, the edition side, and ``dst``,
the OCR side. ASCII ``-`` is a gap; a real hyphen is written as U+2010. Columns are
code points, counted from 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linealign.functions.text import ASCII_SPACE, DIGIT_CLASS, chars, unicode_strip

HYPHEN = "\u2010"  # the aligner writes a real hyphen as U+2010
LONG_S = "\u017f"
GAP = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aligned_length(alg: Column) -> Column:
    """Characters of one side without gaps and outer whitespace (``dstLength``)."""
    return F.length(unicode_strip(F.replace(alg, F.lit(GAP), F.lit(""))))


def fix_hyphen(src, dst) -> Column:
    """Carry a line-end hyphen over to the edition side.

    When the OCR ends in U+2010 and a newline, the edition ends in two gaps, and the
    third-last column is not a gap on either side, the edition's two gaps become
    U+2010 and a newline. The length never changes.
    """
    s, d = _col(src), _col(dst)
    applies = (
        (F.length(s) >= 3)
        & (F.length(d) >= 3)
        & d.endswith(HYPHEN + "\n")
        & s.endswith(GAP + GAP)
        & (F.substring(d, -3, 1) != GAP)
        & (F.substring(s, -3, 1) != GAP)
    )
    repaired = F.concat(F.substring(s, F.lit(1), F.length(s) - 2), F.lit(HYPHEN + "\n"))
    return F.when(applies, repaired).otherwise(s)


def repair_letters(src, dst, case: bool = True, long_s: bool = True) -> Column:
    """Copy the OCR's letter case, then its long s, into the edition side.

    *Case:* a column takes the OCR's letter where the two differ only in case, the next
    column matches, and the previous one matches or there is none. Changing a column
    would need its neighbour to match already, so a change never enables the next one and
    all columns can be decided at once. *Long s:* an edition ``s`` becomes a long s where the
    OCR read a long s or ``f``. The last column never changes.

    Each side is split once; its neighbours are the same array, shifted.
    """
    s, d = chars(_col(src)), chars(_col(dst))
    before = F.array(F.lit(None).cast("string"))
    columns = F.arrays_zip(
        s.alias("s"),
        d.alias("d"),
        F.slice(s, 2, F.greatest(F.size(s), F.lit(1))).alias("next_s"),
        F.slice(d, 2, F.greatest(F.size(d), F.lit(1))).alias("next_d"),
        F.concat(before, s).alias("last_s"),
        F.concat(before, d).alias("last_d"),
    )

    def letter(c: Column, i: Column) -> Column:
        out = c["s"]
        if case:
            alone = (F.lower(c["s"]) == F.lower(c["d"])) & (c["next_s"] == c["next_d"])
            out = F.when(alone & ((i == 0) | (c["last_s"] == c["last_d"])), c["d"]).otherwise(out)
        if long_s:
            out = F.when(c["next_s"].isNotNull() & (out == "s") & c["d"].isin(LONG_S, "f"), F.lit(LONG_S)).otherwise(out)
        return out

    return F.array_join(F.transform(columns, letter), "")


def fix_case(src, dst) -> Column:
    """Copy the OCR's letter case where an isolated column differs only in case."""
    return repair_letters(src, dst, long_s=False)


def fix_long_s(src, dst) -> Column:
    """Write long s where the OCR read long s or ``f`` over an edition ``s`` (not the last column)."""
    return repair_letters(src, dst, case=False)


def label_text(src) -> Column:
    """The label: newline to space, U+2010 to ``-``, gaps deleted, in one pass. Not trimmed."""
    return F.translate(_col(src), "\n" + HYPHEN + GAP, " " + GAP)


def match_rate(matches, dst_text, src_text) -> Column:
    """``matches`` over the longer of the two untrimmed lengths; null when both are 0."""
    longer = F.greatest(F.length(_col(dst_text)), F.length(_col(src_text)))
    return F.try_divide(_col(matches).cast("double"), longer.cast("double"))


def _longest_gap(side: Column) -> Column:
    runs = F.regexp_extract_all(side, F.lit("(-+)"), 1)
    return F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0))


def max_gap(src, dst) -> Column:
    """Longest run of gaps on either side, 0 if there is none."""
    return F.greatest(_longest_gap(_col(src)), _longest_gap(_col(dst)))


def _lead(side: Column) -> Column:
    return F.length(F.regexp_extract(side, rf"\A{ASCII_SPACE}*(-+)", 1))


def _tail(side: Column) -> Column:
    return F.length(F.regexp_extract(side, rf"(-+){ASCII_SPACE}*\z", 1))


def lead_gap(src, dst) -> Column:
    """Longer run of gaps right after the leading ASCII whitespace of either side."""
    return F.greatest(_lead(_col(src)), _lead(_col(dst)))


def tail_gap(src, dst) -> Column:
    """Longer run of gaps right before the trailing ASCII whitespace of either side."""
    return F.greatest(_tail(_col(src)), _tail(_col(dst)))


def edge_gaps(src, dst) -> Column:
    """``struct(leadGap, tailGap)``: gap runs at the two ends of an alignment."""
    return F.struct(lead_gap(src, dst).alias("leadGap"), tail_gap(src, dst).alias("tailGap"))


def digit_match(src, dst) -> Column:
    """Intersection over union of digit columns; 1.0 when neither side has a digit.

    Columns are compared up to the shorter side. A column is in the union when either
    side has a digit there, and in the intersection when the edition has a digit and
    the OCR has the same code point.
    """
    pairs = F.filter(
        F.arrays_zip(chars(_col(src)).alias("s"), chars(_col(dst)).alias("d")),
        lambda p: p["s"].isNotNull() & p["d"].isNotNull(),
    )
    union = F.size(F.filter(pairs, lambda p: p["s"].rlike(DIGIT_CLASS) | p["d"].rlike(DIGIT_CLASS)))
    inter = F.size(F.filter(pairs, lambda p: p["s"].rlike(DIGIT_CLASS) & (p["s"] == p["d"])))
    return F.when(union == 0, F.lit(1.0)).otherwise(inter.cast("double") / union.cast("double"))


def stripped_length(text) -> Column:
    """Length without outer Unicode whitespace (White_Space and U+001C-U+001F)."""
    return F.length(unicode_strip(_col(text)))
