"""From aligned page documents to witness lines and scored lines.

An aligned document is one OCR page document (text, line spans, pages with word
regions) with, per line, the edition witnesses the aligner found. All the work here
happens inside one document row with array functions: a line is placed on its page
and boxed from its page's word regions without any join or shuffle, and only the
per-line results are exploded. The cost per document is bounded by the size of a
page, so the jobs scale linearly with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linealign.functions import alignment as A
from linealign.session import spread

_EMPTY_REGIONS = "array<struct<start:int,length:int,coords:struct<x:int,y:int,w:int,h:int,b:int>>>"


def with_layout(docs: DataFrame) -> DataFrame:
    """Documents whose ``pages`` is non-empty and whose first page has a (possibly empty) regions list."""
    return docs.filter(F.get(F.col("pages"), 0)["regions"].isNotNull())


def _flat_regions() -> Column:
    """All word regions of a document in page order, each tagged with its page index."""
    return F.flatten(
        F.transform(
            F.col("pages"),
            lambda p, pi: F.transform(
                F.coalesce(p["regions"], F.array().cast(_EMPTY_REGIONS)),
                lambda r: F.struct(
                    pi.alias("page"),
                    r["start"].alias("start"),
                    r["length"].alias("length"),
                    r["coords"]["x"].alias("x"),
                    r["coords"]["y"].alias("y"),
                    r["coords"]["w"].alias("w"),
                    r["coords"]["h"].alias("h"),
                ),
            ),
        )
    )


def _search_steps(items: Column) -> Column:
    """The powers of two up to the size of ``items``, greatest first: the steps of a binary search in it."""
    return F.filter(F.array(*(F.lit(1 << i) for i in reversed(range(31)))), lambda step: step <= F.size(items))


def _starts_before(items: Column, steps: Column, offset: Column) -> Column:
    """How many of ``items``, which ascend by ``start``, start before ``offset``."""
    return F.aggregate(
        steps, F.lit(0),
        lambda n, step: F.when(F.get(items, n + step - 1)["start"] < offset, n + step).otherwise(n),
    )


def witness_lines(docs: DataFrame, min_line: int = 5, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per aligned line, with its primary witness only.

    Columns: ``id, <fields>, nlines, begin, dstText, src, matches, srcAlg, dstAlg, dstLength``.
    ``nlines`` counts all the document's lines; ``srcAlg`` has newlines as spaces.
    """
    extra = list(fields)
    rows = (
        with_layout(docs)
        .select("id", *extra, F.size("lines").alias("nlines"), F.explode("lines").alias("l"))
        .filter(F.size(F.col("l.wits")) > 0)
        .select(
            "id", *extra, "nlines",
            F.col("l.begin").alias("begin"),
            F.col("l.text").alias("dstText"),
            F.get(F.col("l.wits"), 0).alias("wit"),
        )
        .select(
            "id", *extra, "nlines", "begin", "dstText",
            F.col("wit.id").alias("src"),
            F.col("wit.matches").alias("matches"),
            F.replace(F.col("wit.alg"), F.lit("\n"), F.lit(" ")).alias("srcAlg"),
            F.col("wit.alg2").alias("dstAlg"),
            A.aligned_length(F.col("wit.alg2")).alias("dstLength"),
        )
    )
    return rows.filter(F.col("dstLength") >= min_line)


def placed_lines(docs: DataFrame, min_line: int = 5, fields: tuple[str, ...] = ()) -> DataFrame:
    """Witness lines with their page, word regions and ALTO line id.

    The page is that of the first region (pages, then regions, in array order) that
    starts at or after the line's start; a line with none is dropped. The line's
    regions are that page's regions with ``begin <= start``, ``start + length <= end``
    and ``start < end``. ``lineID`` comes from the ``lineIDs`` span starting at the
    line's start. Regions and spans must ascend by ``start``, as in page documents: a line
    finds its own by binary search, so long pages cost little more per line than short ones.
    Each step is a separate array transform, so every per-line lookup is evaluated once;
    ``inline_outer`` keeps Catalyst from re-running the whole transform as an inferred
    filter under the generator.
    """
    extra = list(fields)
    witnessed = spread(with_layout(docs), "id").select(
        "id", *extra, F.size("lines").alias("nlines"), "pages", "lineIDs", _flat_regions().alias("regions"),
        F.filter(
            F.transform(
                F.filter("lines", lambda l: F.size(l["wits"]) > 0),
                lambda l: F.struct(
                    l["begin"].alias("begin"),
                    l["text"].alias("text"),
                    F.get(l["wits"], 0).alias("wit"),
                    A.aligned_length(F.get(l["wits"], 0)["alg2"]).alias("dstLength"),
                ),
            ),
            lambda l: l["dstLength"] >= min_line,
        ).alias("wl"),
    )
    regions, spans = F.col("regions"), F.col("lineIDs")
    witnessed = witnessed.withColumns({"region_steps": _search_steps(regions), "span_steps": _search_steps(spans)})
    found = witnessed.select(
        "id", *extra, "nlines", "pages", "lineIDs", "regions",
        F.transform(
            "wl",
            lambda l: F.struct(
                l.alias("l"),
                _starts_before(regions, F.col("region_steps"), l["begin"]).alias("first"),
                _starts_before(regions, F.col("region_steps"), l["begin"] + F.length(l["text"])).alias("last"),
                _starts_before(spans, F.col("span_steps"), l["begin"]).alias("span"),
            ),
        ).alias("fl"),
    )

    def place(e):
        l = e["l"]
        end = l["begin"] + F.length(l["text"])
        page_no = F.get(regions, e["first"])["page"]
        own = F.filter(
            F.slice(regions, e["first"] + 1, e["last"] - e["first"]),
            lambda r: (r["page"] == page_no) & ((r["start"] + r["length"]) <= end),
        )
        page = F.get(F.col("pages"), page_no)
        span = F.get(spans, e["span"])
        return F.struct(
            l["begin"].alias("begin"),
            l["text"].alias("text"),
            l["wit"].alias("wit"),
            l["dstLength"].alias("dstLength"),
            page_no.alias("page_no"),
            page["id"].alias("img"),
            page["width"].alias("width"),
            page["height"].alias("height"),
            F.transform(own, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"),
                                                r["x"].alias("x"), r["y"].alias("y"),
                                                r["w"].alias("w"), r["h"].alias("h"))).alias("regions"),
            F.when(span["start"] == l["begin"], span["id"]).alias("lineID"),
        )

    placed = found.select(
        "id", *extra, "nlines",
        F.transform(F.filter("fl", lambda e: e["first"] < F.size(regions)), place).alias("placed"),
    )
    return placed.select("id", *extra, "nlines", F.inline_outer("placed")).filter(F.col("begin").isNotNull())


def line_page(docs: DataFrame) -> DataFrame:
    return placed_lines(docs).select("id", "begin", "img", "width", "height")


def line_regions(docs: DataFrame) -> DataFrame:
    return placed_lines(docs).select("id", "begin", F.inline("regions"))


def _box(regions: Column) -> list[Column]:
    x1 = F.array_min(F.transform(regions, lambda r: r["x"]))
    y1 = F.array_min(F.transform(regions, lambda r: r["y"]))
    x2 = F.array_max(F.transform(regions, lambda r: r["x"] + r["w"]))
    y2 = F.array_max(F.transform(regions, lambda r: r["y"] + r["h"]))
    return [x1.alias("x"), y1.alias("y"), (x2 - x1).alias("w"), (y2 - y1).alias("h")]


def line_boxes(docs: DataFrame) -> DataFrame:
    return placed_lines(docs).select("id", "begin", *_box(F.col("regions")))


def attach_line_id(docs: DataFrame) -> DataFrame:
    """ALTO line id of each witness line: the ``lineIDs`` span that starts at its start."""
    docs = with_layout(docs)
    pairs = docs.select(
        "id",
        F.transform(
            F.filter("lines", lambda l: F.size(l["wits"]) > 0),
            lambda l: F.struct(
                l["begin"].alias("begin"),
                A.aligned_length(F.get(l["wits"], 0)["alg2"]).alias("dstLength"),
                F.get(F.filter(F.col("lineIDs"), lambda s: s["start"] == l["begin"]), 0)["id"].alias("lineID"),
            ),
        ).alias("l"),
    )
    rows = pairs.select("id", F.inline_outer("l")).filter(F.col("begin").isNotNull())
    return rows.filter(F.col("dstLength") >= 5).select("id", "begin", "lineID")


def score_lines(docs: DataFrame, min_line: int = 5, fix_case: bool = False, fix_long_s: bool = False,
                fields: tuple[str, ...] = ()) -> DataFrame:
    """Aligned documents to scored lines: place, box, repair and measure each witness line.

    Columns follow the scored-line table, with ``lineID`` last. Optional repairs are
    decided when the plan is built, so disabled ones cost nothing.
    """
    extra = list(fields)
    rows = placed_lines(docs, min_line, fields).select(
        "id", *extra, "nlines", "begin",
        F.col("text").alias("dstText"),
        F.col("wit.id").alias("src"),
        F.col("wit.matches").alias("matches"),
        F.replace(F.col("wit.alg"), F.lit("\n"), F.lit(" ")).alias("srcAlg0"),
        F.col("wit.alg2").alias("dstAlg"),
        "dstLength", "img", "width", "height", *_box(F.col("regions")), "lineID",
    )
    src_orig = A.fix_hyphen("srcAlg0", "dstAlg")
    rows = rows.withColumn("srcOrig", src_orig)
    repaired = F.col("srcOrig")
    if fix_case or fix_long_s:
        repaired = A.repair_letters(repaired, F.col("dstAlg"), fix_case, fix_long_s)
    rows = rows.withColumn("srcAlg", repaired).withColumn("srcText", A.label_text(F.col("srcAlg")))
    return rows.select(
        "id", *extra, "nlines", "begin", "dstText", "src", "matches", "srcAlg", "dstAlg", "dstLength",
        "img", "width", "height", "x", "y", "w", "h",
        A.stripped_length(F.col("dstText")).alias("length"),
        "srcOrig", "srcText",
        A.match_rate("matches", "dstText", "srcText").alias("matchRate"),
        A.max_gap("srcAlg", "dstAlg").alias("maxGap"),
        A.lead_gap("srcAlg", "dstAlg").alias("leadGap"),
        A.tail_gap("srcAlg", "dstAlg").alias("tailGap"),
        A.digit_match("srcAlg", "dstAlg").alias("digitMatch"),
        "lineID",
    )


def repaired_lines(docs: DataFrame, fix_case: bool = False, fix_long_s: bool = False) -> DataFrame:
    """Witness lines with ``srcOrig`` (hyphen repair) and the optionally repaired ``srcAlg``."""
    rows = witness_lines(docs).withColumn("srcOrig", A.fix_hyphen("srcAlg", "dstAlg"))
    repaired = F.col("srcOrig")
    if fix_case or fix_long_s:
        repaired = A.repair_letters(repaired, F.col("dstAlg"), fix_case, fix_long_s)
    return rows.withColumn("srcAlgRepaired", repaired)
