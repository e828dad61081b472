"""Export selected labels as ALTO files for the trainer.

Two ways to turn labels into training files:

* ``export_training_pages`` renders a new ALTO document per page image holding only
  the selected lines (one ``TextLine`` with one ``String`` each);
* ``export_patched_pages`` rewrites the original OCR files, replacing the recognised
  words of each winning line by its label and keeping the segmentation.

Selection and counting are Spark plans. The files are written by Python tasks
(``mapInArrow``), one file per row, to any storage that ``sources.sink`` opens, and appear in
the output folder when all of them are written. Output paths come from the data, so any path
that would leave the output folder is refused.
"""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.functions import geometry as G
from linealign.operators import selection as S
from linealign.session import ship_by_value
from linealign.sources.alto import check_alto
from linealign.sources.sink import folder_uri, inside, open_folder, whole_export, write_file

ship_by_value(__name__)


ALTO_NS = "http://www.loc.gov/standards/alto/ns-v4#"
# Namespaces kept with their usual prefixes when an existing file is rewritten.
KNOWN_NAMESPACES = {"": ALTO_NS, "xlink": "http://www.w3.org/1999/xlink",
                    "xsi": "http://www.w3.org/2001/XMLSchema-instance"}


def _q(tag: str) -> str:
    return f"{{{ALTO_NS}}}{tag}"


_FILE_RESULT = pa.schema([("path", pa.string()), ("status", pa.string())])


def write_files(files: DataFrame, out_dir: str, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Write each row's content (bytes or text, UTF-8) to ``<out_dir>/<path>``; returns ``path, status``.

    Parent folders are created; paths that would leave ``out_dir`` are refused.
    """
    uri = folder_uri(files.sparkSession, out_dir)

    def write(batches):
        folder = open_folder(uri)
        for batch in batches:
            out = {"path": [], "status": []}
            for row in batch.to_pylist():
                target = inside(row[path_col])
                data = row[content_col]
                if target is None:
                    status = "rejected_path"
                elif data is None:
                    status = "no_content"
                else:
                    write_file(folder, target, data.encode("utf-8") if isinstance(data, str) else data)
                    status = "written"
                out["path"].append(row[path_col])
                out["status"].append(status)
            yield pa.RecordBatch.from_pydict(out, schema=_FILE_RESULT)

    return files.select(F.col(path_col).alias(path_col), F.col(content_col).alias(content_col)).mapInArrow(
        write, "path string, status string")


# ---- new training pages ------------------------------------------------------------

def _fmt(value, scale):
    return str(value) if scale is None else str(value * scale)


def render_alto(image_name: str, pages: list[dict]) -> bytes:
    """An ALTO v4 document for one page image holding its labelled lines.

    ``pages`` has one entry for each size that the image was recognised at: ``width``,
    ``height``, ``lines`` and optionally ``scale``.

    Labels are stripped and blank ones skipped. Numbers print as integers, or as
    decimals when ``scale`` is given.
    """
    for prefix, uri in KNOWN_NAMESPACES.items():
        ET.register_namespace(prefix, uri)
    alto = ET.Element(_q("alto"))
    desc = ET.SubElement(alto, _q("Description"))
    ET.SubElement(desc, _q("MeasurementUnit")).text = "pixel"
    ET.SubElement(ET.SubElement(desc, _q("sourceImageInformation")), _q("fileName")).text = image_name
    ET.SubElement(ET.SubElement(alto, _q("Tags")), _q("OtherTag"), ID="TYPE_1", LABEL="default")
    layout = ET.SubElement(alto, _q("Layout"))
    for number, page in enumerate(pages):
        _add_page(layout, number, page["width"], page["height"], page["lines"] or [], page.get("scale"))
    ET.indent(alto)
    return ET.tostring(alto, encoding="UTF-8", xml_declaration=True)


def _add_page(layout: ET.Element, number: int, width: int, height: int, lines: list[dict], scale: float | None) -> None:
    page = ET.SubElement(layout, _q("Page"), WIDTH=_fmt(width, scale), HEIGHT=_fmt(height, scale), ID=f"page_{number}")
    space = ET.SubElement(page, _q("PrintSpace"), HPOS="0", VPOS="0",
                          WIDTH=_fmt(width, scale), HEIGHT=_fmt(height, scale))
    block = ET.SubElement(space, _q("TextBlock"), ID="eSc_dummyblock_")
    for line in lines:
        text = (line.get("srcText") or "").strip()
        if not text:
            continue
        x, y, w, h = line["x"], line["y"], line["w"], line["h"]
        x1, y1, x2, y2 = _fmt(x, scale), _fmt(y, scale), _fmt(x + w, scale), _fmt(y + h, scale)
        box = {"HPOS": x1, "VPOS": y1, "WIDTH": _fmt(w, scale), "HEIGHT": _fmt(h, scale)}
        tl = ET.SubElement(block, _q("TextLine"), **box, BASELINE=" ".join([x1, y2, x2, y2]))
        ET.SubElement(ET.SubElement(tl, _q("Shape")), _q("Polygon"), POINTS=" ".join([x1, y1, x1, y2, x2, y2, x2, y1]))
        ET.SubElement(tl, _q("String"), CONTENT=text, **box)


_PAGE_RESULT = pa.schema([("img", pa.string()), ("width", pa.int32()), ("height", pa.int32()), ("path", pa.string()),
                          ("n_lines", pa.int32()), ("n_written", pa.int32()), ("status", pa.string())])


def _page_writer(uri: str, base: str, scaled: bool):
    def write(batches):
        folder = open_folder(uri)
        for batch in batches:
            out = {name: [] for name in _PAGE_RESULT.names}
            for row in batch.to_pylist():
                target = inside((row["img"] or "") + ".xml")
                usable = [page for page in row["pages"] if not scaled or page["scale"] is not None]
                if target is not None and usable:
                    write_file(folder, target, render_alto(base + row["img"], usable))
                for page in row["pages"]:
                    for k in ("width", "height", "path", "n_lines", "n_written"):
                        out[k].append(page[k])
                    out["img"].append(row["img"])
                    written = "written" if page in usable else "skipped_scale"
                    out["status"].append("rejected_path" if target is None else written)
            yield pa.RecordBatch.from_pydict(out, schema=_PAGE_RESULT)

    return write


def training_pages(lines: DataFrame, predicate: str = S.DEFAULT_FILTER, n: int | None = None) -> DataFrame:
    """Selected lines grouped per page image: filter, optional per-book cap, best label per box."""
    kept = S.training_filter(lines, predicate)
    if n:
        kept = S.elect_lines(kept, S.top_lines_per_book(kept, n))
    return S.best_lines_per_page(S.complete_lines(kept))


def _page_counts() -> list:
    """Output path, lines, and lines with a non-blank label, of a page row."""
    return [
        F.concat("img", F.lit(".xml")).alias("path"),
        F.size("lines").cast("int").alias("n_lines"),
        F.size(F.filter("lines", lambda l: ~S.blank(l["srcText"]))).cast("int").alias("n_written"),
    ]


def page_summary(pages: DataFrame) -> DataFrame:
    """``img, width, height, path, n_lines, n_written`` of each page to render."""
    return pages.select("img", "width", "height", *_page_counts())


def export_totals(summary: DataFrame) -> DataFrame:
    """Total lines (blank labels included, as always reported) and lines actually written."""
    return summary.agg(F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_written").cast("long").alias("n_written"))


def write_training_pages(pages: DataFrame, out_dir: str, base: str = "", images: DataFrame | None = None) -> DataFrame:
    """Write one ALTO file per page image to ``<out_dir>/<img>.xml`` and return the written pages.

    With ``images`` (an image listing with headers), coordinates are rescaled to each
    scan's size and pages whose scan cannot be read are skipped. The result, a table
    of ``img, width, height, path, n_lines, n_written``, is stored under
    ``<out_dir>/_pages`` and a manifest of the written paths under ``<out_dir>/_manifest``.
    """
    from linealign.sources.images import rescale_boxes

    spark = pages.sparkSession
    todo = pages.select("*", *_page_counts())
    if images is not None:
        factors = rescale_boxes(pages.select("img", "width", "height"), images).select("img", "width", "height", "scale")
        todo = todo.join(factors, ["img", "width", "height"], "left")
    # One file per image: an image recognised at several sizes has a page for each.
    page = F.struct(*[name for name in todo.columns if name != "img"])
    images_with_pages = todo.groupBy("img").agg(F.sort_array(F.collect_list(page)).alias("pages"))
    with whole_export(spark, out_dir, "_pages") as folder:
        result = images_with_pages.mapInArrow(
            _page_writer(folder_uri(spark, folder), base, images is not None),
            "img string, width int, height int, path string, n_lines int, n_written int, status string",
        )
        result.filter(F.col("status") == "written").drop("status").write.parquet(f"{folder}/_pages")
        spark.read.parquet(f"{folder}/_pages").select("path").distinct().write.text(f"{folder}/_manifest")
    summary = spark.read.parquet(f"{out_dir.rstrip('/')}/_pages")
    total = export_totals(summary).first()
    print(f"{total['n_lines']} lines written to {out_dir}")
    return summary


def read_manifest(spark, out_dir: str) -> DataFrame:
    return spark.read.text(f"{out_dir.rstrip('/')}/_manifest").select(F.col("value").alias("path"))


# ---- patched OCR files -------------------------------------------------------------

def patch_alto(root: ET.Element, file_id: str, labels: dict[str, str], image_root: str) -> int:
    """Patch a parsed ALTO tree in place; returns how many labels matched a line ID.

    Direct ``String`` and ``SP`` children are removed from every line; a line whose ID
    has a label gets one ``String`` with the stripped label and the line's box. The
    image file name is made absolute: a bare name is taken relative to the ALTO file's
    folder, any other relative to ``image_root``.
    """
    name = root.find(f".//{_q('sourceImageInformation')}/{_q('fileName')}")
    old = name.text or ""
    if "/" not in old:
        old = os.path.join(os.path.dirname(file_id), old)
    name.text = os.path.abspath(os.path.join(image_root, old))
    seen = set()
    for line in root.iter(_q("TextLine")):
        for child in [c for c in line if c.tag in (_q("String"), _q("SP"))]:
            line.remove(child)
        line_id = line.get("ID")
        if line_id is not None and line_id in labels:
            seen.add(line_id)
            attrs = {"CONTENT": labels[line_id].strip()}
            for key in ("HPOS", "VPOS", "WIDTH", "HEIGHT"):
                if line.get(key) is not None:
                    attrs[key] = line.get(key)
            ET.SubElement(line, _q("String"), attrs)
    return len(seen)


_PATCH_RESULT = pa.schema([("id", pa.string()), ("n_patches", pa.int32()), ("n_applied", pa.int32()), ("status", pa.string())])


def _patch_writer(uri: str, image_root: str):
    def write(batches):
        folder = open_folder(uri)
        for prefix, namespace in KNOWN_NAMESPACES.items():
            ET.register_namespace(prefix, namespace)
        for batch in batches:
            out = {"id": [], "n_patches": [], "n_applied": [], "status": []}
            for row in batch.to_pylist():
                pairs = row["lines"] or []
                labels = {p["lineID"]: p["srcText"] for p in pairs}
                tree, _ = check_alto(row["content"])
                target = inside(row["id"])
                applied = None
                if tree is None:
                    status = "unreadable"
                elif target is None:
                    status = "rejected_path"
                else:
                    applied = patch_alto(tree, row["id"], labels, image_root)
                    write_file(folder, target, ET.tostring(tree, encoding="UTF-8", xml_declaration=True))
                    status = "written"
                out["id"].append(row["id"])
                out["n_patches"].append(len(pairs))
                out["n_applied"].append(applied)
                out["status"].append(status)
            yield pa.RecordBatch.from_pydict(out, schema=_PATCH_RESULT)

    return write


def file_patches(lines: DataFrame, predicate: str = S.DEFAULT_FILTER, n: int | None = None) -> DataFrame:
    """Winning labels per OCR file: filter, optional per-book cap, best label per line id."""
    kept = S.training_filter(lines, predicate)
    if n:
        kept = S.elect_lines(kept, S.top_lines_per_book(kept, n))
    return S.file_patches(S.best_per_line(kept))


def write_patched_pages(patches: DataFrame, files: DataFrame, out_dir: str, image_root: str | None = None) -> DataFrame:
    """Patch every OCR file that won a line and write it to ``<out_dir>/<id>``.

    ``files`` is the OCR file listing (``path``, ``content``). Files the ingest cannot
    read are skipped. Returns ``id, n_patches, n_applied`` of the written files, stored
    under ``<out_dir>/_patched``.
    """
    spark = patches.sparkSession
    joined = patches.join(files.select(F.col("path").alias("id"), "content"), "id", "inner")
    with whole_export(spark, out_dir, "_patched") as folder:
        result = joined.mapInArrow(_patch_writer(folder_uri(spark, folder), image_root or os.getcwd()),
                                   "id string, n_patches int, n_applied int, status string")
        result.filter(F.col("status") == "written").drop("status").write.parquet(f"{folder}/_patched")
    summary = spark.read.parquet(f"{out_dir.rstrip('/')}/_patched")
    total = summary.agg(F.sum("n_patches")).first()[0]
    print(f"{total} labels written to {out_dir}")
    return summary


def apply_labels(words: DataFrame, patches: DataFrame) -> DataFrame:
    """Per TextLine of each patched file, the label it receives (null when none)."""
    lines = words.filter(F.col("line_no").isNotNull()).select("id", "line_no", "lineID").distinct()
    labels = patches.select("id", F.inline("lines"))
    return lines.join(labels, ["id", "lineID"], "left").select("id", "line_no", "lineID", "srcText")
