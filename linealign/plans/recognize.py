"""Batch recognition: run a caller's recogniser over the page scans still to do.

The recogniser is any callable from image bytes to ALTO XML bytes, built once per
partition by ``make_recognizer`` (so a model loads once per task, not per page).
Pages whose output already exists are skipped with an anti join, so a restarted
round does only the remaining work.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.session import ship_by_value
from linealign.sources.images import page_catalog, pending_pages

ship_by_value(__name__)

_OUT = pa.schema([("path", pa.string()), ("ocr_path", pa.string()), ("content", pa.binary()), ("error", pa.string())])


def recognize_pages(scans: DataFrame, make_recognizer: Callable[[], Callable[[bytes], bytes]],
                    done: DataFrame | None = None, round_name: str = "print") -> DataFrame:
    """``path, ocr_path, content, error`` for every scan without output yet.

    ``scans`` is a listing with ``path`` and ``content`` (the image bytes); ``done`` lists
    existing output files by ``path``. A page the recogniser fails on gets its error
    message instead of content.
    """
    catalog = page_catalog(scans.select("path"), round_name)
    todo = pending_pages(catalog, done) if done is not None else catalog
    work = todo.join(scans.select("path", "content"), "path")

    def run(batches):
        recognize = make_recognizer()
        for batch in batches:
            out = {name: [] for name in _OUT.names}
            for row in batch.to_pylist():
                try:
                    content, error = recognize(row["content"]), None
                except Exception as exc:  # a bad scan must not stop the batch
                    content, error = None, f"{type(exc).__name__}: {exc}"
                for name, value in zip(_OUT.names, (row["path"], row["ocr_path"], content, error)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_OUT)

    return work.select("path", "ocr_path", "content").mapInArrow(run, "path string, ocr_path string, content binary, error string")


def as_listing(recognized: DataFrame) -> DataFrame:
    """Recognised pages as an OCR file listing (``path`` = the output path)."""
    return recognized.filter(F.col("error").isNull()).select(
        F.col("ocr_path").alias("path"), F.current_timestamp().alias("modificationTime"),
        F.length("content").cast("long").alias("length"), "content",
    )
