"""Comparing rounds, page progress, edition coverage and the line dataset, against direct Python."""

import os
import re
import unicodedata
from collections import defaultdict

import pytest

from linealign import jobs
from linealign.operators import rounds
from linealign.schemas import SCORED_LINE
from linealign.sources.files import load_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _normal(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFD", text)).strip(" ")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _labels_and_rows(spark, tables):
    labels = {(r.img, r.lineID): _normal(r.srcText) for r in jobs.best_per_line(spark, tables).collect()}
    rows = [r for r in load_table(spark, tables, "scored_lines").collect() if (r.img, r.lineID) in labels]
    return labels, rows


def test_retraining_gain(spark, tables):
    labels, rows = _labels_and_rows(spark, tables)
    readings = {}
    for r in rows:
        key = (r.img, r.lineID, r.id.split("/")[0])
        order = (r.matchRate is not None, r.matchRate or 0, r.id, r.dstText)
        readings[key] = max(readings.get(key, order), order)
    want = defaultdict(lambda: [0] * 6)
    for (img, line, name), reading in readings.items():
        before = readings.get((img, line, {"gen1-print": "print", "gen2-print": "gen1-print"}.get(name)))
        if before:
            label = labels[img, line]
            old, new = (_edits(_normal(text[-1]), label) for text in (before, reading))
            total = want[img.rpartition("/")[0] or img, name]
            for i, n in enumerate((1, len(label), old, new, new < old, new > old)):
                total[i] += n
    assert {tuple(r)[:2]: list(r)[2:] for r in jobs.retraining_gain(spark, tables).collect()} == dict(want)


def test_generation_follows_only_its_own_predecessor(spark):
    base = dict(id="print/b/1.xml", img="b/1.png", lineID="l", dstText="abd", srcText="abc", matchRate=0.9,
                leadGap=0, tailGap=0, maxGap=0, length=3, dstLength=3)
    names = ["print", "gen1-print", "gen3-print", "gen10-print", "gen9-print", "other"]
    rows = [tuple({**base, "id": f"{name}/b/1.xml"}.get(f.name) for f in SCORED_LINE.fields) for name in names]
    got = rounds.retraining_gain(spark.createDataFrame(rows, SCORED_LINE)).collect()
    assert sorted((r["round"], r.edits_before, r.edits_after) for r in got) == [("gen1-print", 1, 1), ("gen10-print", 1, 1)]


def test_suspect_labels(spark, tables):
    labels, rows = _labels_and_rows(spark, tables)
    found = defaultdict(set)
    for r in rows:
        found[r.img, r.lineID, labels[r.img, r.lineID], _normal(r.dstText)].add(r.id.split("/")[0])
    want = sorted((*key, len(names)) for key, names in found.items() if len(names) > 1 and key[2] != key[3])
    assert want
    assert sorted(map(tuple, jobs.suspect_labels(spark, tables).collect())) == want


def test_page_status(spark, tables):
    stem = lambda path: path.partition("/")[2].removesuffix(".xml") if path.endswith(".xml") else None
    failed = {stem(r.id) for r in jobs.validate_alto_files(spark, tables).collect()}
    read = {stem(r.id) for r in jobs.page_text(spark, tables).collect()}
    aligned = set()
    for r in load_table(spark, tables, "aligned_docs").collect():
        read.add(stem(r.id))
        if any(line.wits for line in r.lines):
            aligned.add(stem(r.id))
    scored = {r.img for r in load_table(spark, tables, "scored_lines").collect()}
    labels = defaultdict(int)
    for r in jobs.best_per_box(spark, tables).collect():
        labels[r.img] += 1
    want = set()
    for r in jobs.page_catalog(spark, tables).collect():
        name = r.path.rpartition(".")[0]
        status = ("labelled" if r.path in labels else "scored" if r.path in scored else "aligned" if name in aligned
                  else "recognised" if name in read else "failed" if name in failed else "pending")
        want.add((r.path, r.book, status, labels.get(r.path, 0)))
    got = [tuple(r) for r in jobs.page_status(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def _grams(text):
    kept = [c.lower() for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"]
    return {"".join(kept[i:i + 7]) for i in range(len(kept) - 6)}


def test_book_editions(spark, tables):
    books = defaultdict(set)
    for r in jobs.page_text(spark, tables).collect():
        books[r.id.rpartition("/")[0] or r.id] |= _grams(r.text)
    editions = {r.id: _grams(r.text) for r in jobs.import_editions(spark, tables).collect()}
    every = set().union(*editions.values())
    want = {}
    for book, grams in books.items():
        if grams:
            n, edition = min((-len(grams & found), name) for name, found in editions.items())
            want[book] = (len(grams), edition if n else None, -n, -n / len(grams), len(grams & every) / len(grams))
    assert {r.book: tuple(r)[1:] for r in jobs.book_editions(spark, tables).collect()} == want


def test_compile_dataset(spark, tables, tmp_path):
    out = str(tmp_path / "dataset")
    got = jobs.compile_dataset(spark, tables, out).collect()
    pages = {(r.img, r.width, r.height): r for r in jobs.rescale_boxes(spark, tables).collect()}
    split = {tuple(r)[:8]: r.split for r in jobs.split_dataset(spark, tables).collect()}
    want = set()
    for r in jobs.best_per_box(spark, tables).collect():
        page, label = pages[r.img, r.width, r.height], _normal(r.srcText)
        if label and page.status == "ok":
            key = tuple(r)[:8]
            want.add((*key, *(side * page.scale for side in key[4:]), label, split[key]))
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
    skipped = {tuple(r) for r in spark.read.parquet(f"{out}/skipped_pages").collect()}
    assert skipped == {(*key, page.status) for key, page in pages.items() if page.status != "ok"}
