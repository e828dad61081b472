"""ALTO export: render and read back, patch and read back, path safety, totals."""

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from linealign.plans import export as EX
from linealign.sources import alto as X

NS = "{http://www.loc.gov/standards/alto/ns-v4#}"


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "img string, width int, height int, lines array<struct<begin:int,x:int,y:int,w:int,h:int,srcText:string>>"
    )


def test_paths_leaving_the_output_folder_are_refused(spark, scratch):
    pages = _pages(spark, [("../../escape", 10, 10, [(0, 1, 1, 1, 1, "x")]), ("/abs/p", 10, 10, [(0, 1, 1, 1, 1, "x")]),
                           ("ok/p", 10, 10, [(0, 1, 1, 1, 1, "x")])])
    out = os.path.join(scratch, "out")
    summary = EX.write_training_pages(pages, out).collect()
    assert [r.img for r in summary] == ["ok/p"]
    assert not os.path.exists(os.path.join(scratch, "escape.xml"))


def test_rescaled_render(spark, scratch):
    header = bytes([137, 80, 78, 71, 13, 10, 26, 10]) + b"\x00\x00\x00\rIHDR" + (1200).to_bytes(4, "big") + (250).to_bytes(4, "big")
    images = spark.createDataFrame([("a.png", bytearray(header)), ("c.png", bytearray(header))], "path string, header binary")
    pages = _pages(spark, [("a.png", 2400, 500, [(0, 10, 20, 30, 40, "x")]), ("b.png", 2400, 500, [(0, 1, 1, 1, 1, "y")]),
                           ("c.png", 500, 500, [(0, 1, 1, 1, 1, "z")])])
    out = os.path.join(scratch, "out")
    summary = EX.write_training_pages(pages, out, images=images).collect()
    assert [r.img for r in summary] == ["a.png"]
    line = ET.parse(os.path.join(out, "a.png.xml")).getroot().find(f".//{NS}TextLine")
    assert (line.get("HPOS"), line.get("WIDTH"), line.get("BASELINE")) == ("5.0", "15.0", "5.0 30.0 20.0 30.0")


def test_patch_case(spark, scratch):
    xml = (
        '<?xml version="1.0" encoding="UTF-8"?><alto xmlns="http://www.loc.gov/standards/alto/ns-v4#">'
        "<Description><sourceImageInformation><fileName>p1.png</fileName></sourceImageInformation></Description>"
        '<Layout><Page><TextBlock><TextLine ID="l1" HPOS="10" VPOS="18" WIDTH="70" HEIGHT="14"><Shape><Polygon POINTS="1 2"/></Shape>'
        '<String CONTENT="ab"/><SP/><String CONTENT="cd"/></TextLine><TextLine ID="l2"><Shape/><String CONTENT="e"/></TextLine>'
        "</TextBlock></Page></Layout></alto>"
    ).encode()
    files = spark.createDataFrame([("r/b/p1.xml", bytearray(xml)), ("r/b/p2.xml", bytearray(b"<broken"))], "path string, content binary")
    patches = spark.createDataFrame([("r/b/p1.xml", [("l1", " label one "), ("zz", "none")]), ("r/b/p2.xml", [("l1", "x")])],
                                    "id string, lines array<struct<lineID:string,srcText:string>>")
    out = os.path.join(scratch, "out")
    summary = EX.write_patched_pages(patches, files, out, image_root="/imgs").collect()
    assert [(r.id, r.n_patches, r.n_applied) for r in summary] == [("r/b/p1.xml", 2, 1)]
    root = ET.parse(os.path.join(out, "r/b/p1.xml")).getroot()
    assert root.find(f".//{NS}fileName").text == "/imgs/r/b/p1.png"
    l1, l2 = root.findall(f".//{NS}TextLine")
    assert [s.get("CONTENT") for s in l1.findall(f"{NS}String")] == ["label one"]
    assert l1.find(f"{NS}String").get("HPOS") == "10"
    assert l2.findall(f"{NS}String") == [] and l1.find(f"{NS}Shape") is not None and l2.find(f"{NS}Shape") is not None
    assert l1.findall(f"{NS}SP") == []
    words = X.alto_words(X.parse_alto_files(files))
    got = sorted((r.line_no, r.lineID, r.srcText) for r in EX.apply_labels(words, patches).collect())
    assert got == [(0, "l1", " label one "), (1, "l2", None)]


def test_totals(spark):
    pages = _pages(spark, [("a", 1, 1, [(0, 1, 1, 1, 1, "x"), (1, 1, 1, 1, 1, " ")]), ("b", 1, 1, [(0, 1, 1, 1, 1, "y")])])
    row = EX.export_totals(EX.page_summary(pages)).first()
    assert (row.n_lines, row.n_written) == (3, 2)
    empty = EX.export_totals(EX.page_summary(pages.filter(F.lit(False)))).first()
    assert (empty.n_lines, empty.n_written) == (None, None)


def test_existing_outputs_are_not_replaced(spark, scratch):
    import pytest

    from linealign.sources.files import write_table

    pages = _pages(spark, [("p", 10, 10, [(0, 1, 1, 1, 1, "x")])])
    out = os.path.join(scratch, "out")
    EX.write_training_pages(pages, out)
    with pytest.raises(FileExistsError):
        EX.write_training_pages(pages, out)
    table = os.path.join(scratch, "table")
    write_table(pages, table)
    with pytest.raises(Exception):
        write_table(pages, table)
    write_table(pages, table, mode="append")
    assert spark.read.parquet(table).count() == 2


def test_an_image_of_two_sizes_has_one_file_with_two_pages(spark, scratch):
    line = [("a", "l1", 1, 2, 3, 4)]
    schema = "img string, width int, height int, lines array<struct<srcText string, lineID string, x int, y int, w int, h int>>"
    pages = spark.createDataFrame([("b/i.png", 10, 20, line), ("b/i.png", 30, 40, line)], schema)
    written = EX.write_training_pages(pages, f"{scratch}/out")
    assert written.count() == 2
    assert [r.path for r in EX.read_manifest(spark, f"{scratch}/out").collect()] == ["b/i.png.xml"]
    root = ET.parse(f"{scratch}/out/b/i.png.xml").getroot()
    found = [p.get("WIDTH") for p in root.iter() if p.tag.endswith("}Page")]
    assert found == ["10", "30"]


def test_folders_that_tasks_cannot_open_are_refused(spark):
    files = spark.createDataFrame([("a.txt", "x")], "path string, content string")
    with pytest.raises(ValueError):
        EX.write_files(files, "ftp://host/out")
