"""Line geometry for ALTO output: polygons, baselines and coordinate scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PNG_SIGNATURE = bytes([137, 80, 78, 71, 13, 10, 26, 10])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def polygon(x, y, w, h) -> Column:
    """``x y x y2 x2 y2 x2 y`` with ``x2 = x + w`` and ``y2 = y + h``."""
    x, y, w, h = map(_col, (x, y, w, h))
    x2, y2 = x + w, y + h
    return F.concat_ws(" ", *[c.cast("string") for c in (x, y, x, y2, x2, y2, x2, y)])


def baseline(x, y, w, h) -> Column:
    """``x y2 x2 y2``: the bottom edge of the box."""
    x, y, w, h = map(_col, (x, y, w, h))
    return F.concat_ws(" ", *[c.cast("string") for c in (x, y + h, x + w, y + h)])


def _be_uint32(header: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(header, pos, 4)), 16, 10).cast("bigint")


def is_png(header) -> Column:
    h = _col(header)
    return F.substring(h, 1, 8) == F.lit(PNG_SIGNATURE)


def png_width(header) -> Column:
    """Pixel width from a PNG header (big-endian at bytes 17-20), or null."""
    h = _col(header)
    return F.when(is_png(h) & (F.length(h) >= 24), _be_uint32(h, 17))


def png_height(header) -> Column:
    h = _col(header)
    return F.when(is_png(h) & (F.length(h) >= 24), _be_uint32(h, 21))


def image_format(header) -> Column:
    """``png``, ``jpeg``, ``tiff`` or ``unknown`` from the leading bytes of a file."""
    h = _col(header)
    return (
        F.when(is_png(h), "png")
        .when(F.substring(h, 1, 3) == F.lit(bytes([255, 216, 255])), "jpeg")
        .when(F.substring(h, 1, 4).isin(F.lit(b"II*\x00"), F.lit(b"MM\x00*")), "tiff")
        .otherwise("unknown")
    )


def scale_ratio(page_width, image_width) -> Column:
    """How many ALTO pixels make one scan pixel: ``width / image_width`` rounded half to even."""
    return F.bround(F.try_divide(_col(page_width).cast("double"), _col(image_width).cast("double")), 0)
