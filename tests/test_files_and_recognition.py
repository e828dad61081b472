"""Raw-folder readers, the generic file sink, and batch recognition with a stub recogniser."""

import os

from pyspark.sql import functions as F
from linealign.operators.selection import union_rounds
from linealign.plans import export as EX
from linealign.plans import recognize as R


def test_file_sink_refuses_escaping_paths(spark, scratch):
    df = spark.createDataFrame([("a/b.txt", "x"), ("../c.txt", "y"), ("d.txt", None)], "path string, content string")
    got = {r.path: r.status for r in EX.write_files(df, scratch).collect()}
    assert got == {"a/b.txt": "written", "../c.txt": "rejected_path", "d.txt": "no_content"}
    assert open(os.path.join(scratch, "a/b.txt")).read() == "x"


def test_union_rounds(spark):
    a = spark.createDataFrame([("print/x", 1)], "id string, n int")
    b = spark.createDataFrame([("gen1-print/x",)], "id string")
    assert sorted((r.id, r.n) for r in union_rounds(a, b).collect()) == [("gen1-print/x", None), ("print/x", 1)]


def test_recognize_only_pending_pages(spark):
    def _stub_recognizer():
        # made up for the test: "recognises" a scan by writing its size into a minimal ALTO page
        def recognize(image: bytes) -> bytes:
            if image.startswith(b"bad"):
                raise ValueError("unreadable scan")
            return f'<alto><Page><TextLine><String CONTENT="{len(image)}"/></TextLine></Page></alto>'.encode()

        return recognize

    scans = spark.createDataFrame([("images/b/1.png", bytearray(b"abc")), ("images/b/2.png", bytearray(b"bad")),
                                   ("images/b/3.jpg", bytearray(b"abcdef")), ("images/b/n.txt", bytearray(b"x"))],
                                  "path string, content binary")
    done = spark.createDataFrame([("print/images/b/3.xml",)], "path string")
    got = {r.path: (r.ocr_path, r.content, r.error) for r in R.recognize_pages(scans, _stub_recognizer, done).collect()}
    assert set(got) == {"images/b/1.png", "images/b/2.png"}
    assert got["images/b/1.png"][0] == "print/images/b/1.xml" and b'CONTENT="3"' in got["images/b/1.png"][1]
    assert got["images/b/2.png"][1] is None and "unreadable" in got["images/b/2.png"][2]
    listing = R.as_listing(R.recognize_pages(scans, _stub_recognizer, done))
    assert [r.path for r in listing.collect()] == ["print/images/b/1.xml"]
