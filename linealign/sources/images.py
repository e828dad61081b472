"""Page scans: catalogue, recognition batches, header sniffing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.functions import geometry as G
from linealign.operators.numbering import number_rows
from linealign.operators.selection import book_key

# File name extensions the recogniser accepts, compared case-insensitively.
IMAGE_EXTENSIONS = ("png", "jpg", "tiff")
_EXT = r"(?i)\.(" + "|".join(IMAGE_EXTENSIONS) + r")\z"


def page_catalog(images: DataFrame, round_name: str = "print") -> DataFrame:
    """Scans to recognise: ``path, book, ocr_path`` (the ALTO file a round writes for it)."""
    scans = images.filter(F.col("path").rlike(_EXT))
    ocr_path = F.concat(F.lit(round_name + "/"), F.regexp_replace("path", _EXT, ".xml"))
    return scans.select("path", book_key("path").alias("book"), ocr_path.alias("ocr_path"))


def page_batches(catalog: DataFrame, size: int = 100) -> DataFrame:
    """Recognition batches of ``size`` pages, numbered from 0 per book in path order.

    Pages are numbered with the distributed numbering, so a book with a large share of
    all pages does not end up in a single task.
    """
    numbered = number_rows(catalog.select("path", "book"), ["book"], [F.col("path").asc()], "_n")
    return numbered.select("path", "book", F.floor((F.col("_n") - 1) / size).cast("int").alias("batch"))


def pending_pages(catalog: DataFrame, existing: DataFrame) -> DataFrame:
    """Catalogue rows whose OCR output path does not exist yet."""
    done = existing.select(F.col("path").alias("ocr_path"))
    return catalog.join(done, "ocr_path", "left_anti").select("path", "book", "ocr_path")


def image_sizes(images: DataFrame) -> DataFrame:
    """Format of each scan and, for PNG, its pixel size from the header."""
    return images.select(
        "path",
        G.image_format("header").alias("format"),
        G.png_width("header").alias("width"),
        G.png_height("header").alias("height"),
    )


def rescale_boxes(lines: DataFrame, images: DataFrame) -> DataFrame:
    """Factor mapping each page's ALTO coordinates onto its scan, and the pages to skip.

    ``status`` is ``no_image``, ``unreadable``, ``zero_ratio`` or ``ok``; only ``ok`` pages
    get ``scale = 1 / round_half_even(width / image_width)`` and scaled page sizes.
    """
    pages = lines.select("img", "width", "height").distinct()
    sizes = images.select(F.col("path").alias("img"), G.png_width("header").try_cast("int").alias("image_width"),
                          F.lit(True).alias("_found"))
    joined = pages.join(sizes, "img", "left")
    ratio = G.scale_ratio(F.col("width"), F.col("image_width"))
    status = (
        F.when(F.col("_found").isNull(), "no_image")
        .when(F.col("image_width").isNull() | (F.col("image_width") == 0), "unreadable")
        .when(ratio == 0, "zero_ratio")
        .otherwise("ok")
    )
    scale = F.when(status == "ok", F.lit(1.0) / ratio)
    return joined.select(
        "img", "width", "height", "image_width", status.alias("status"), scale.alias("scale"),
        (F.col("width") * scale).alias("scaled_width"), (F.col("height") * scale).alias("scaled_height"),
    )


PAGE_CATALOG_SQL = """
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_replace(path, '/[^/]*$', '') ELSE path END AS book,
       'print/' || regexp_replace(path, '\\.(png|jpg|tiff)$', '.xml', 'i') AS ocr_path
FROM image_files
WHERE regexp_matches(path, '\\.(png|jpg|tiff)$', 'i')
"""

IMAGE_SIZES_SQL = """
SELECT path,
  CASE WHEN header[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB THEN 'png'
       WHEN header[1:3] = '\\xFF\\xD8\\xFF'::BLOB THEN 'jpeg'
       WHEN header[1:4] = 'II*\\x00'::BLOB OR header[1:4] = 'MM\\x00*'::BLOB THEN 'tiff'
       ELSE 'unknown' END AS format,
  CASE WHEN header[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB AND octet_length(header) >= 24
       THEN ('0x' || hex(header[17:20]))::BIGINT END AS width,
  CASE WHEN header[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB AND octet_length(header) >= 24
       THEN ('0x' || hex(header[21:24]))::BIGINT END AS height
FROM image_files
"""
