"""Page scans: catalogue, batches, header sniffing and rescaling."""

from linealign.sources import images as I

PNG = bytes([137, 80, 78, 71, 13, 10, 26, 10]) + b"\x00\x00\x00\rIHDR"


def _png(width, height=100):
    return bytearray(PNG + width.to_bytes(4, "big") + height.to_bytes(4, "big"))


def test_catalogue_and_pending(spark):
    images = spark.createDataFrame([(p,) for p in ["images/b/1.png", "images/b/2.JPG", "images/b/3.TIF", "images/b/4.jpeg",
                                                   "images/b/5.tiff", "x.png", "images/b/n.txt"]], "path string")
    cat = {r.path: (r.book, r.ocr_path) for r in I.page_catalog(images, "print").collect()}
    assert cat == {"images/b/1.png": ("images/b", "print/images/b/1.xml"), "images/b/2.JPG": ("images/b", "print/images/b/2.xml"),
                   "images/b/5.tiff": ("images/b", "print/images/b/5.xml"), "x.png": ("x.png", "print/x.xml")}
    done = spark.createDataFrame([("print/images/b/1.xml",)], "path string")
    assert sorted(r.path for r in I.pending_pages(I.page_catalog(images), done).collect()) == ["images/b/2.JPG", "images/b/5.tiff", "x.png"]


def test_batches_of_a_large_book(spark):
    rows = [(f"images/big/{i:05d}.png",) for i in range(250)] + [("images/small/a.png",)]
    cat = I.page_catalog(spark.createDataFrame(rows, "path string"))
    got = {r.path: r.batch for r in I.page_batches(cat, 100).collect()}
    assert got["images/big/00000.png"] == 0 and got["images/big/00099.png"] == 0
    assert got["images/big/00100.png"] == 1 and got["images/big/00249.png"] == 2
    assert got["images/small/a.png"] == 0


def test_sizes_and_formats(spark):
    rows = [("a", _png(1200, 300)), ("b", bytearray(PNG[:10])), ("c", bytearray(b"\xff\xd8\xff\xe0")),
            ("d", bytearray(b"II*\x00")), ("e", bytearray(b"MM\x00*")), ("f", bytearray(b""))]
    df = spark.createDataFrame(rows, "path string, header binary")
    got = {r.path: (r.format, r.width, r.height) for r in I.image_sizes(df).collect()}
    assert got == {"a": ("png", 1200, 300), "b": ("png", None, None), "c": ("jpeg", None, None), "d": ("tiff", None, None),
                   "e": ("tiff", None, None), "f": ("unknown", None, None)}


def test_rescale_statuses(spark):
    images = spark.createDataFrame([("a", _png(1200)), ("z", _png(0)), ("j", bytearray(b"\xff\xd8\xff"))], "path string, header binary")
    lines = spark.createDataFrame([("a", 2400, 500), ("a", 3000, 500), ("a", 500, 500), ("m", 10, 10), ("z", 10, 10), ("j", 10, 10)],
                                  "img string, width int, height int")
    got = {(r.img, r.width): (r.status, r.scale, r.scaled_width) for r in I.rescale_boxes(lines, images).collect()}
    assert got == {("a", 2400): ("ok", 0.5, 1200.0), ("a", 3000): ("ok", 0.5, 1500.0), ("a", 500): ("zero_ratio", None, None),
                   ("m", 10): ("no_image", None, None), ("z", 10): ("unreadable", None, None), ("j", 10): ("unreadable", None, None)}
