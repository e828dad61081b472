"""ALTO v4 XML: parse OCR output files into a word table, with validation.

Parsing XML is the one step that needs Python: ``mapInArrow`` runs the standard
library's parser over Arrow batches of files, one file at a time, and emits one row
per word (plus rows for empty lines, pages and files so nothing vanishes). Everything
after that - page text, spans, boxes - is built from the word table with Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.session import ship_by_value, spread

ship_by_value(__name__)

ALTO_NS = "http://www.loc.gov/standards/alto/ns-v4#"

# Quarantine reasons, in the order they are checked.
REASONS = ("empty", "malformed", "no_image", "no_content")

PARSED_SCHEMA = (
    "id string, reason string, img string, page_no int, seq int, width int, height int, "
    "line_no int, lineID string, word_no int, content string, x int, y int, w int, h int"
)

_ROWS = 4096  # of the word table that leave Python together

_ARROW_SCHEMA = pa.schema(
    [(f.strip().split(" ")[0], pa.int32() if f.strip().endswith(" int") else pa.string()) for f in PARSED_SCHEMA.split(",")]
)


def _q(tag: str) -> str:
    return f"{{{ALTO_NS}}}{tag}"


def _number(value: str | None, default=None):
    """An attribute read as a number and rounded to an integer ('12.0' is 12).

    What is no number, or none that 32 bits hold, counts as missing.
    """
    if value is None:
        return default
    try:
        number = int(round(float(value)))
    except (ValueError, OverflowError):
        return default
    return number if -(2**31) <= number < 2**31 else default


def check_alto(content: bytes | None) -> tuple[ET.Element | None, str | None]:
    """``(root, None)`` for a file the ingest can read, else ``(None, reason)``.

    Reasons, in the order checked: empty content, XML that is not well-formed, no
    (or a blank) image file name, a ``String`` without ``CONTENT``.
    """
    if not content:
        return None, "empty"
    try:
        root = ET.fromstring(content)
    except (ET.ParseError, ValueError, LookupError):
        return None, "malformed"
    name = root.find(f".//{_q('sourceImageInformation')}/{_q('fileName')}")
    if name is None or not (name.text or "").strip():
        return None, "no_image"
    if any(s.get("CONTENT") is None for s in root.iter(_q("String"))):
        return None, "no_content"
    return root, None


def parse_alto(path: str, content: bytes | None) -> list[tuple]:
    """Rows of the word table for one file (tuples in ``PARSED_SCHEMA`` order), or one row with the quarantine reason."""
    root, reason = check_alto(content)
    if reason is not None:
        return [(path, reason) + (None,) * 13]
    img = root.find(f".//{_q('sourceImageInformation')}/{_q('fileName')}").text.strip()
    pages = list(root.iter(_q("Page")))
    if not pages:
        return [(path, None, img) + (None,) * 12]
    rows: list[tuple] = []
    line_no = 0
    for page_no, page in enumerate(pages):
        page_part = (path, None, img, page_no, _number(page.get("PHYSICAL_IMG_NR"), 0),
                     _number(page.get("WIDTH"), 0), _number(page.get("HEIGHT"), 0))
        lines = list(page.iter(_q("TextLine")))
        if not lines:
            rows.append(page_part + (None,) * 8)
            continue
        for line in lines:
            line_part = page_part + (line_no, line.get("ID"))
            words = list(line.iter(_q("String")))
            if not words:
                rows.append(line_part + (None,) * 6)
            for word_no, word in enumerate(words):
                if word.get("HPOS") is not None:
                    box = (_number(word.get("HPOS")), _number(word.get("VPOS")),
                           _number(word.get("WIDTH")), _number(word.get("HEIGHT")))
                else:
                    box = (None, None, None, None)
                rows.append(line_part + (word_no, word.get("CONTENT")) + box)
            line_no += 1
    return rows


def _parse_batches(batches):
    """The word table of some files, ``_ROWS`` rows at a time; beyond these only the words of one file are held."""
    rows: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows.extend(parse_alto(path.as_py(), content.as_py()))
            if len(rows) >= _ROWS:
                yield _word_table(rows)
                rows = []
    if rows:
        yield _word_table(rows)


def _word_table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(col, type=field.type) for col, field in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def parse_alto_files(files: DataFrame) -> DataFrame:
    """Parse every ``.xml`` file of a listing (``path``, ``content``) into the parsed word table.

    Rows with a non-null ``reason`` are files set aside; the others are words, or
    placeholders for an empty line (null ``word_no``), page (null ``line_no``) or file
    (null ``page_no``).
    """
    xml = spread(files.filter(F.col("path").endswith(".xml")).select("path", "content"), "path")
    return xml.mapInArrow(_parse_batches, PARSED_SCHEMA)


def alto_problems(parsed: DataFrame) -> DataFrame:
    """``(id, reason)`` of files the ingest cannot read."""
    return parsed.filter(F.col("reason").isNotNull()).select("id", "reason")


def alto_words(parsed: DataFrame) -> DataFrame:
    """The readable part of the parsed table (reason dropped)."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def read_alto_words(files: DataFrame) -> DataFrame:
    """One row per word of each valid file; empty lines and pages give placeholder rows."""
    return alto_words(parse_alto_files(files)).filter(F.col("page_no").isNotNull())


def read_alto(spark, path: str, root: str | None = None) -> DataFrame:
    """The parsed word table of every ``*.xml`` file under ``path`` (searched recursively).

    ``id`` is the file's path relative to ``root`` (default: ``path``).
    """
    from linealign.sources.files import scan_files

    return parse_alto_files(scan_files(spark, path, glob="*.xml", root=root if root is not None else path))
