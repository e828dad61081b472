"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A recursive file listing, as Spark's binaryFile source gives it.
FILE_LISTING = _struct(
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

# Page scans: only the first bytes of each file are kept.
IMAGE_LISTING = _struct(
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
    ("header", BinaryType()),
)

EDITION = _struct(("id", StringType()), ("text", StringType()))

LINE_SPAN = _struct(("start", IntegerType()), ("length", IntegerType()), ("id", StringType()))

COORDS = _struct(
    ("x", IntegerType()), ("y", IntegerType()), ("w", IntegerType()),
    ("h", IntegerType()), ("b", IntegerType()),
)

REGION = _struct(("start", IntegerType()), ("length", IntegerType()), ("coords", COORDS))

PAGE = _struct(
    ("id", StringType()), ("seq", IntegerType()), ("width", IntegerType()),
    ("height", IntegerType()), ("regions", ArrayType(REGION)),
)

# One ALTO file as a page document.
PAGE_DOCUMENT = _struct(
    ("id", StringType()),
    ("text", StringType()),
    ("lineIDs", ArrayType(LINE_SPAN)),
    ("pages", ArrayType(PAGE)),
)

WITNESS = _struct(
    ("id", StringType()), ("matches", IntegerType()),
    ("alg", StringType()), ("alg2", StringType()),
)

ALIGNED_LINE = _struct(("begin", IntegerType()), ("text", StringType()), ("wits", ArrayType(WITNESS)))

# A page document with its alignments to editions.
ALIGNED_DOCUMENT = _struct(
    ("id", StringType()),
    ("ref", IntegerType()),
    ("text", StringType()),
    ("lineIDs", ArrayType(LINE_SPAN)),
    ("pages", ArrayType(PAGE)),
    ("lines", ArrayType(ALIGNED_LINE)),
)

# One OCR line with its label, box and quality metrics: the central table.
SCORED_LINE = _struct(
    ("id", StringType()), ("nlines", IntegerType()), ("begin", IntegerType()),
    ("dstText", StringType()), ("src", StringType()), ("matches", IntegerType()),
    ("srcAlg", StringType()), ("dstAlg", StringType()), ("dstLength", IntegerType()),
    ("img", StringType()), ("width", IntegerType()), ("height", IntegerType()),
    ("x", IntegerType()), ("y", IntegerType()), ("w", IntegerType()), ("h", IntegerType()),
    ("length", IntegerType()), ("srcOrig", StringType()), ("srcText", StringType()),
    ("matchRate", DoubleType()), ("maxGap", IntegerType()), ("leadGap", IntegerType()),
    ("tailGap", IntegerType()), ("digitMatch", DoubleType()), ("lineID", StringType()),
)

MODEL_ALPHABET = _struct(("model", StringType()), ("ch", StringType()), ("count", LongType()))

# One row per ALTO word; an empty line or page has one row with null word fields.
WORD = _struct(
    ("id", StringType()), ("img", StringType()), ("page_no", IntegerType()),
    ("seq", IntegerType()), ("width", IntegerType()), ("height", IntegerType()),
    ("line_no", IntegerType()), ("lineID", StringType()), ("word_no", IntegerType()),
    ("content", StringType()), ("x", IntegerType()), ("y", IntegerType()),
    ("w", IntegerType()), ("h", IntegerType()),
)

TABLE_SCHEMAS = {
    "alto_files": FILE_LISTING,
    "edition_files": FILE_LISTING,
    "image_files": IMAGE_LISTING,
    "aligned_docs": ALIGNED_DOCUMENT,
    "scored_lines": SCORED_LINE,
    "model_alphabet": MODEL_ALPHABET,
}
