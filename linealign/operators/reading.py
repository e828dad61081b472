"""The best available text of each scanned page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.functions.text import unicode_strip
from linealign.operators.layout import word_offsets
from linealign.operators.rounds import generation
from linealign.operators.selection import DEFAULT_FILTER, best_per_line, blank, round_key, training_filter


def newest_pages(words: DataFrame) -> DataFrame:
    """``(img, id, lines)``: of each page image, the lines read by the latest recognition round.

    A line is ``struct(line_no, lineID, text)``, its text without outer white space. Of several
    files of that round, the one with the greatest path counts; files of no known round never do.
    """
    pieces = F.array_sort(F.collect_list(F.struct(F.coalesce("word_no", F.lit(-1)).alias("word_no"), "piece")))
    text = F.array_join(F.transform("pieces", lambda p: p["piece"]), "")
    line = F.when(F.col("line_no").isNotNull(), F.struct("line_no", "lineID", unicode_strip(text).alias("text")))
    known = words.filter(generation(round_key("id")).isNotNull())
    # words are dealt by file once; both groupings keep to that
    files = (
        word_offsets(known)
        .groupBy("id", "img", "line_no")
        .agg(F.max("lineID").alias("lineID"), pieces.alias("pieces"))
        .groupBy("id", "img")
        .agg(F.array_sort(F.collect_list(line)).alias("lines"))
    )
    latest = F.max_by(F.struct("id", "lines"), F.struct(generation(round_key("id")), "id"))
    return files.groupBy("img").agg(latest.alias("file")).select("img", "file.id", "file.lines")


def reading_text(words: DataFrame, lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """``(img, id, text, n_lines, n_labelled)``: each page's newest reading, with the edition's wording where it is trusted.

    ``words`` is the word table of the OCR files, ``lines`` the scored lines of all rounds. A line
    takes the best label of its image and line id, unless that is blank.
    """
    labels = best_per_line(training_filter(lines, predicate)).filter(~blank(F.col("srcText")))
    entry = F.struct("lineID", unicode_strip(F.col("srcText")))
    of_page = labels.groupBy("img").agg(F.map_from_entries(F.collect_list(entry)).alias("labels"))
    rows = newest_pages(words).join(of_page, "img", "left").select(
        "img", "id",
        F.transform("lines", lambda l: F.struct(l["text"].alias("text"), F.try_element_at("labels", l["lineID"]).alias("label"))).alias("lines"),
    )
    return rows.select(
        "img", "id",
        F.array_join(F.transform("lines", lambda l: F.concat(F.coalesce(l["label"], l["text"]), F.lit("\n"))), "").alias("text"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda l: l["label"].isNotNull())).alias("n_labelled"),
    )
