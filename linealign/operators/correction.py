"""Correction of OCR text with what the labelled lines teach about words and misread letters.

A word of the OCR is replaced by a known word that differs in one letter (another letter, one
missing or one too many) where that is likelier: ``how often labels hold the known word`` times
``how often its letter is read that way`` against how often labels hold the word as it was read.

Images are dealt into ``FOLDS`` parts, and each part is corrected with counts from the others
alone. The labels of an image thus never reach its own text, so they measure the result fairly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linealign.functions.text import chars
from linealign.operators.selection import DEFAULT_FILTER, training_filter

FOLDS = 10
LINE_KEY = ["img", "id", "begin", "dstText"]
_BREAK = r"[\s\p{Pd}]"  # white space and hyphens part words
_GAP = "-"  # in alignments


def _words(text: str) -> Column:
    """The distinct words of two letters or more."""
    return F.filter(F.array_distinct(F.split(text, f"(?U){_BREAK}+")), lambda word: F.length(word) > 1)


def _fold() -> Column:
    return F.pmod(F.crc32(F.col("img").cast("binary")), F.lit(FOLDS)).cast("int").alias("fold")


def _count_outside_folds(rows: DataFrame, *keys: str) -> DataFrame:
    """``n``: for each fold, how many rows the other folds have."""
    return rows.groupBy(*keys).agg(F.array(*[F.count_if(F.col("fold") != k) for k in range(FOLDS)]).alias("n"))


def known_words(labelled: DataFrame) -> DataFrame:
    """``(word, n)``: in how many labels outside each fold the word stands."""
    return _count_outside_folds(labelled.select(_fold(), F.explode(_words("srcText")).alias("word")), "word")


def letter_readings(labelled: DataFrame) -> DataFrame:
    """``(meant, read, share)``: how often a letter of the label was read as another one, outside each fold.

    A gap as ``read`` is a letter that the OCR left out. A gap as ``meant`` is one that it added; its
    share is that of all letters.
    """
    columns = F.arrays_zip(chars(F.col("srcAlg")).alias("meant"), chars(F.col("dstAlg")).alias("read"))
    pairs = _count_outside_folds(labelled.select(_fold(), F.inline(columns)), "meant", "read")
    sums = [F.sum(F.get("n", F.lit(k))) for k in range(FOLDS)]
    in_all = [F.lit(n or 0) for n in pairs.agg(*sums).first()]
    letters = pairs.groupBy("meant").agg(F.array(*sums).alias("of")).withColumn(
        "of", F.when(F.col("meant") == _GAP, F.array(*in_all)).otherwise(F.col("of")))
    share = F.zip_with("n", "of", lambda n, of: F.try_divide(n.cast("double"), of.cast("double")))
    return pairs.filter("meant != read").join(letters, "meant").select("meant", "read", share.alias("share"))


def _patterns(longer: str, shorter: str, letter: str) -> Column:
    """Generates ``(pattern, letter)`` such that two words share a pattern if one letter parts them.

    ``longer`` marks patterns without one of the word's letters and ``shorter`` the whole word, so
    that a word with a letter more only meets those that lack it.
    """
    word = F.col("word")

    def spots(mark: str, filler: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
            F.concat(F.lit(mark), F.substring(word, F.lit(1), i - 1), F.lit(filler), F.substring(word, i + 1, F.length(word))).alias("pattern"),
            F.substring(word, i, F.lit(1)).alias(letter)))

    whole = F.array(F.struct(F.concat(F.lit(shorter), word).alias("pattern"), F.lit(_GAP).alias(letter)))
    return F.inline(F.array_distinct(F.concat(spots("=", "\x00"), spots(longer, ""), whole)))


def word_corrections(read: DataFrame, known: DataFrame, readings: DataFrame, unseen: float = 0.01, rare: float = 1e-4) -> DataFrame:
    """``(word, fold, correct)`` for each word of ``read (word, fold)`` that is probably misread.

    ``unseen`` is the count given to a word that no label holds, and ``rare`` the least share of a
    misreading. Words meet through patterns, each shared by at most as many words as there are letters.
    """
    folds = read.groupBy("word").agg(F.collect_set("fold").alias("folds"))
    meant = known.select(F.col("word").alias("correct"), "n", _patterns("+", "-", "meant"))
    near = folds.select("word", "folds", _patterns("-", "+", "read")).join(meant, "pattern").filter("word != correct")
    chances = near.join(readings, ["meant", "read"], "left").select("word", "correct", "n", "share", F.explode("folds").alias("fold"))
    count, share = F.get("n", F.col("fold")), F.greatest(F.get("share", F.col("fold")), F.lit(rare))
    best = chances.filter(count > 0).groupBy("word", "fold").agg(F.max(F.struct((count * share).alias("weight"), "correct")).alias("best"))
    as_read = F.coalesce(F.get("n", F.col("fold")), F.lit(0)) + F.lit(unseen)
    return best.join(known, "word", "left").filter(F.col("best.weight") > as_read).select("word", "fold", "best.correct")


def correct_ocr(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """``img, id, begin, dstText, text``: each distinct scored line with its corrected text.

    Lines that ``predicate`` keeps are the labelled ones. White space, hyphens and all words without a
    likelier neighbour stay as they were read; without labelled lines all text does. Only distinct words are compared, and
    only words to correct travel back to their lines.
    """
    labelled = training_filter(lines, predicate)
    texts = lines.select(*LINE_KEY).distinct()
    words = texts.select(*LINE_KEY, _fold(), F.explode(_words("dstText")).alias("word"))
    corrections = word_corrections(words.select("word", "fold").distinct(), known_words(labelled), letter_readings(labelled))
    per_line = words.join(corrections, ["word", "fold"]).groupBy(*LINE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "correct"))).alias("correct"))
    pieces = F.regexp_extract_all("dstText", F.lit(f"(?U){_BREAK}+|[^\\s\\p{{Pd}}]+"), F.lit(0))
    corrected = F.array_join(F.transform(pieces, lambda piece: F.coalesce(F.try_element_at("correct", piece), piece)), "")
    return texts.join(per_line, LINE_KEY, "left").select(
        *LINE_KEY, F.when(F.col("correct").isNull(), F.coalesce("dstText", F.lit(""))).otherwise(corrected).alias("text"))
