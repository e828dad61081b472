"""Choosing training labels from scored lines.

The scored-line table has one row per OCR line and edition witness, for every
recognition round. These operators filter it by quality, cap lines per book, pick
one label per physical line, and group the winners per page image or per OCR file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linealign.functions.text import unicode_strip
from linealign.operators.numbering import number_rows

# The default quality predicate of a training line.
DEFAULT_FILTER = "matchRate > 0.5 AND leadGap = 0 AND tailGap = 0 AND maxGap < 4 AND length = dstLength"

BOX_KEY = ["img", "width", "height", "begin", "x", "y", "w", "h"]
PAGE_KEY = ["img", "width", "height"]


def book_key(id_col) -> Column:
    """The book of an OCR file: its path without the last segment (no '/' means itself)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.regexp_replace(c, r"/[^/]*\z", "")


def round_key(id_col) -> Column:
    """The recognition round: the first path segment of an OCR file id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring_index(c, "/", 1)


def union_rounds(*rounds: DataFrame) -> DataFrame:
    """All rows of several rounds' scored lines (union all, matched by column name)."""
    out = rounds[0]
    for more in rounds[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def training_filter(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Keep scored lines that satisfy ``predicate``, any SQL boolean expression over their columns."""
    return lines.filter(F.expr(predicate))


def is_training_line(predicate: str = DEFAULT_FILTER) -> Column:
    """The filter as a column, null counting as false."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def complete_lines(lines: DataFrame) -> DataFrame:
    """Drop rows lacking an image, page size, position, box or label."""
    return lines.na.drop(subset=["img", "width", "height", "begin", "x", "y", "w", "h", "srcText"])


def top_lines_per_book(lines: DataFrame, n: int | None = 1000, book_col: Column | None = None) -> DataFrame:
    """The best ``n`` line keys of each book: ``(book, id, lineID)``.

    Rows are ordered by ``(matchRate, id, lineID)``, all descending, a null lineID lowest,
    and every row, repeated ones too, takes a place. ``None`` or 0 means no cap. Spark
    plans the filtered ``row_number`` as a window group limit, which keeps at most ``n``
    rows per book in each partition before the shuffle, so a large book never sends
    more than ``n`` rows per partition to its task.
    """
    book = book_col if book_col is not None else book_key("id")
    ranked = lines.select(book.alias("book"), "id", "lineID", "matchRate")
    if n:
        order = Window.partitionBy("book").orderBy(
            F.col("matchRate").desc_nulls_last(), F.col("id").desc_nulls_last(), F.col("lineID").desc_nulls_last()
        )
        ranked = ranked.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n)
    return ranked.filter(F.col("lineID").isNotNull()).select("book", "id", "lineID").distinct()


def elect_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``(id, lineID)`` was chosen; duplicates stay."""
    return lines.join(chosen.select("id", "lineID"), on=["id", "lineID"], how="left_semi")


def best_per_box(lines: DataFrame) -> DataFrame:
    """One label per physical line box: highest matchRate, ties to the greatest label."""
    best = F.max(F.struct("matchRate", "srcText")).alias("_best")
    return lines.groupBy(*BOX_KEY).agg(best).select(*BOX_KEY, "_best.srcText", "_best.matchRate")


def one_label_per_place(best: DataFrame) -> DataFrame:
    """The rows of ``best_per_box`` without those whose box another, better row already covers.

    Recognition rounds draw the box of a line a little differently each time. Two boxes of an
    image are the same place when they share more than half of the area they cover together. The
    best label comes first (highest matchRate, greatest label, then smallest box values) and
    stays; a row is dropped only for one that stays. A page image is one group.
    """
    tie = ["begin", "x", "y", "w", "h", "width", "height"]
    order = [F.col("matchRate"), F.col("srcText"), *((-F.col(c).cast("long")).alias(c) for c in tie)]
    rows = best.groupBy("img").agg(F.sort_array(F.collect_list(F.struct(*order)), asc=False).alias("rows"))

    def edge(row, start, length):  # the values are negated for sorting
        return (-row[start]).cast("double"), (-row[start] - row[length]).cast("double")

    def shared(a, b, start, length):
        (a1, a2), (b1, b2) = edge(a, start, length), edge(b, start, length)
        return F.greatest(F.least(a2, b2) - F.greatest(a1, b1), F.lit(0.0))

    def area(row):
        return row["w"].cast("double") * row["h"].cast("double")

    def same_place(a, b):
        both = shared(a, b, "x", "w") * shared(a, b, "y", "h")
        return (a["w"] < 0) & (a["h"] < 0) & (b["w"] < 0) & (b["h"] < 0) & (both * 3 > area(a) + area(b))

    kept = F.aggregate(
        "rows", F.slice("rows", 1, 0),
        lambda kept, row: F.when(F.exists(kept, lambda better: same_place(better, row)), kept).otherwise(F.array_append(kept, row)),
    )
    rows = rows.select("img", F.inline_outer(kept))
    return rows.select("img", *((-F.col(c)).cast("int").alias(c) for c in BOX_KEY[1:]), "srcText", "matchRate")


def best_per_line(lines: DataFrame) -> DataFrame:
    """One label per ALTO line id on each image: greatest ``(matchRate, id, srcText)``."""
    best = F.max(F.struct("matchRate", "id", "srcText")).alias("_best")
    return (
        lines.filter(F.col("lineID").isNotNull())
        .groupBy("img", "lineID")
        .agg(best)
        .select("img", "lineID", "_best.id", "_best.srcText", "_best.matchRate")
    )


def page_lines(best: DataFrame) -> DataFrame:
    """Winning labels of each page image, sorted by ``(begin, x, y, w, h, srcText)``."""
    line = F.struct("begin", "x", "y", "w", "h", "srcText")
    return best.groupBy(*PAGE_KEY).agg(F.sort_array(F.collect_list(line)).alias("lines"))


def best_lines_per_page(lines: DataFrame) -> DataFrame:
    """``page_lines`` of ``best_per_box``, with a single shuffle.

    The lines are hash-partitioned by page once; both groupings (by box, then by page)
    contain the page key, so neither needs another exchange. A page holds a bounded
    number of lines, so no partition grows with a skewed book.
    """
    return page_lines(best_per_box(lines.repartition("img")))


def file_patches(best: DataFrame) -> DataFrame:
    """Winning ``(lineID, srcText)`` pairs of each OCR file, sorted by lineID."""
    pair = F.struct("lineID", "srcText")
    return best.groupBy("id").agg(F.sort_array(F.collect_list(pair)).alias("lines"))


def rank_lines(lines: DataFrame) -> DataFrame:
    """All rows numbered ``pos`` = 1..N by matchRate, best first, nulls last.

    A global ``row_number`` would run in one task; the numbering is distributed instead.
    Ties are ordered by line, as many lines match perfectly and would share a task.
    """
    order = [F.col("matchRate").desc_nulls_last(), F.col("id"), F.col("begin")]
    ranked = number_rows(lines.select("id", "begin", "matchRate"), [], order, "pos")
    return ranked.select("id", "begin", "matchRate", "pos")


def line_geometry(lines: DataFrame) -> DataFrame:
    """Polygon and baseline strings of every boxed line."""
    from linealign.functions.geometry import baseline, polygon

    boxed = lines.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("w").isNotNull() & F.col("h").isNotNull())
    return boxed.select("id", "begin", polygon("x", "y", "w", "h").alias("polygon"),
                        baseline("x", "y", "w", "h").alias("baseline"))


def blank(text: Column) -> Column:
    """True when a label is empty after trimming Unicode whitespace."""
    return F.length(unicode_strip(text)) == 0


TRAINING_FILTER_SQL = f"SELECT * FROM scored_lines WHERE {DEFAULT_FILTER}"

COMPLETE_LINES_SQL = """
SELECT id, begin, img, width, height, x, y, w, h, srcText, matchRate, lineID
FROM scored_lines
WHERE img IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL AND begin IS NOT NULL
  AND x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL AND srcText IS NOT NULL
"""

BOOK_KEY_SQL = """
SELECT DISTINCT id, regexp_replace(id, '/[^/]*$', '') AS book FROM scored_lines
"""

_FILTERED = f"SELECT * FROM scored_lines WHERE {DEFAULT_FILTER}"

TOP_LINES_PER_BOOK_SQL = f"""
WITH f AS ({_FILTERED}),
r AS (
  SELECT regexp_replace(id, '/[^/]*$', '') AS book, id, lineID,
         row_number() OVER (PARTITION BY regexp_replace(id, '/[^/]*$', '')
                            ORDER BY matchRate DESC NULLS LAST, id DESC NULLS LAST, lineID DESC NULLS LAST) AS rk
  FROM f)
SELECT DISTINCT book, id, lineID FROM r WHERE rk <= 1000 AND lineID IS NOT NULL
"""

ELECT_LINES_SQL = f"""
WITH f AS ({_FILTERED}), t AS ({TOP_LINES_PER_BOOK_SQL})
SELECT f.id, f.lineID, f.begin, f.img, f.matchRate, f.srcText
FROM f WHERE EXISTS (SELECT 1 FROM t WHERE t.id = f.id AND t.lineID = f.lineID)
"""

BEST_PER_BOX_SQL = f"""
WITH f AS ({_FILTERED}),
c AS (SELECT * FROM f WHERE img IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
      AND begin IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL
      AND srcText IS NOT NULL)
SELECT img, width, height, begin, x, y, w, h,
       arg_max(srcText, (matchRate, srcText)) AS srcText, max(matchRate) AS matchRate
FROM c GROUP BY img, width, height, begin, x, y, w, h
"""

BEST_PER_LINE_SQL = f"""
WITH f AS ({_FILTERED})
SELECT img, lineID,
       arg_max(id, (matchRate, id, srcText)) AS id,
       arg_max(srcText, (matchRate, id, srcText)) AS srcText,
       max(matchRate) AS matchRate
FROM f WHERE lineID IS NOT NULL GROUP BY img, lineID
"""

LINE_GEOMETRY_SQL = """
SELECT id, begin,
       concat_ws(' ', x, y, x, y + h, x + w, y + h, x + w, y) AS polygon,
       concat_ws(' ', x, y + h, x + w, y + h) AS baseline
FROM scored_lines
WHERE x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL
"""
