"""Named jobs without an SQL statement of their result, checked against direct Python over the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import math
import os
import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from linealign import jobs
from linealign.sources.files import load_table

NS = "{http://www.loc.gov/standards/alto/ns-v4#}"
FILTER = lambda r: (r.matchRate is not None and r.matchRate > 0.5 and r.leadGap == 0 and r.tailGap == 0
                    and r.maxGap is not None and r.maxGap < 4 and r.length == r.dstLength)


@pytest.fixture(scope="module")
def scored(spark, odd):
    return load_table(spark, odd, "scored_lines").collect()


def _round(i):
    return i.split("/", 1)[0]


def test_match_rate_quantiles_within_allowed_rank_error(spark, odd, scored):
    by_round = defaultdict(list)
    for r in scored:
        if r.matchRate is not None:
            by_round[_round(r.id)].append(r.matchRate)
    got = {r["round"]: r for r in jobs.match_rate_quantiles(spark, odd).collect()}
    assert set(got) == set(by_round)
    for rnd, values in by_round.items():
        values.sort()
        n = len(values)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            v = got[rnd][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (rnd, name, v)
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n or ranks[0] <= exact <= ranks[-1]


def test_validate_alto_files(spark, odd):
    raw = load_table(spark, odd, "alto_files").collect()
    want = {}
    for r in raw:
        if not r.path.endswith(".xml"):
            continue
        c = bytes(r.content) if r.content is not None else b""
        if not c:
            want[r.path] = "empty"
            continue
        try:
            root = ET.fromstring(c)
        except ET.ParseError:
            want[r.path] = "malformed"
            continue
        name = root.find(f".//{NS}sourceImageInformation/{NS}fileName")
        if name is None or not (name.text or "").strip():
            want[r.path] = "no_image"
        elif any(s.get("CONTENT") is None for s in root.iter(f"{NS}String")):
            want[r.path] = "no_content"
    got = {r.id: r.reason for r in jobs.validate_alto_files(spark, odd).collect()}
    assert got == want


def test_page_batches_and_pending(spark, odd):
    images = [r.path for r in load_table(spark, odd, "image_files").collect()]
    alto = {r.path for r in load_table(spark, odd, "alto_files").collect()}
    pages = [p for p in images if p.lower().endswith((".png", ".jpg", ".tiff"))]
    book = lambda p: p.rsplit("/", 1)[0] if "/" in p else p
    want = {}
    for b in {book(p) for p in pages}:
        for i, p in enumerate(sorted(q for q in pages if book(q) == b)):
            want[p] = i // 100
    assert {r.path: r.batch for r in jobs.page_batches(spark, odd).collect()} == want
    ocr = lambda p: "print/" + p[: p.rfind(".")] + ".xml"
    assert {r.path for r in jobs.pending_ocr_pages(spark, odd).collect()} == {p for p in pages if ocr(p) not in alto}


def test_rescale_boxes(spark, odd, scored):
    headers = {r.path: bytes(r.header) for r in load_table(spark, odd, "image_files").collect()}
    got = {(r.img, r.width, r.height): r for r in jobs.rescale_boxes(spark, odd).collect()}
    keys = {(r.img, r.width, r.height) for r in scored}
    assert set(got) == keys
    for img, width, height in keys:
        row = got[(img, width, height)]
        h = headers.get(img)
        iw = int.from_bytes(h[16:20], "big") if h is not None and h[:8] == bytes([137, 80, 78, 71, 13, 10, 26, 10]) and len(h) >= 24 else None
        if h is None:
            status = "no_image"
        elif not iw:
            status = "unreadable"
        elif round(width / iw) == 0:
            status = "zero_ratio"
        else:
            status = "ok"
        assert (row.image_width, row.status) == (iw, status)
        if status == "ok":
            assert row.scale == 1 / round(width / iw)


def _best_per_line(scored):
    best = {}
    for r in scored:
        if FILTER(r) and r.lineID is not None:
            k = (r.img, r.lineID)
            if k not in best or (r.matchRate, r.id, r.srcText) > best[k]:
                best[k] = (r.matchRate, r.id, r.srcText)
    patches = defaultdict(list)
    for (img, line_id), (_, fid, text) in best.items():
        patches[fid].append((line_id, text))
    return {k: sorted(v) for k, v in patches.items()}


def test_file_patches(spark, odd, scored):
    got = {r.id: [tuple(x) for x in r.lines] for r in jobs.file_patches(spark, odd).collect()}
    assert got == _best_per_line(scored)


def test_patched_and_applied(spark, odd, scored, scratch):
    patches = _best_per_line(scored)
    files = {r.path: bytes(r.content) for r in load_table(spark, odd, "alto_files").collect()}
    bad = {r.id for r in jobs.validate_alto_files(spark, odd).collect()}
    want, lines = {}, []
    for fid, pairs in patches.items():
        if fid not in files or fid in bad:
            continue
        root = ET.fromstring(files[fid])
        ids = [l.get("ID") for l in root.iter(f"{NS}TextLine")]
        want[fid] = (len(pairs), sum(1 for lid, _ in pairs if lid in ids))
        labels = dict(pairs)
        lines += [(fid, i, lid, labels.get(lid) if lid is not None else None) for i, lid in enumerate(ids)]
    got = {r.id: (r.n_patches, r.n_applied) for r in jobs.export_patched_pages(spark, odd, scratch).collect()}
    assert got == want
    assert sorted(tuple(r) for r in jobs.apply_labels(spark, odd).collect()) == sorted(lines)


def _best_per_box(scored):
    best = {}
    for r in scored:
        if FILTER(r) and None not in (r.img, r.width, r.height, r.begin, r.x, r.y, r.w, r.h, r.srcText):
            k = (r.img, r.width, r.height, r.begin, r.x, r.y, r.w, r.h)
            best[k] = max(best.get(k, (r.matchRate, r.srcText)), (r.matchRate, r.srcText))
    return best


def test_page_lines_and_totals(spark, odd, scored):
    best = _best_per_box(scored)
    pages = defaultdict(list)
    for (img, w, h, b, x, y, ww, hh), (_, text) in best.items():
        pages[(img, w, h)].append((b, x, y, ww, hh, text))
    got = {(r.img, r.width, r.height): [tuple(l) for l in r.lines] for r in jobs.page_lines(spark, odd).collect()}
    assert got == {k: sorted(v) for k, v in pages.items()}
    first = _best_per_box([r for r in scored if r.id.startswith("print/")])
    n_lines = len(first)
    n_written = sum(1 for _, t in first.values() if t.strip())
    row = jobs.export_totals(spark, odd).first()
    assert (row.n_lines, row.n_written) == (n_lines, n_written)


def test_normalize_and_new_characters(spark, odd, scored):
    best = _best_per_box(scored)
    labels = {k: " ".join(unicodedata.normalize("NFD", t).split()) for k, (_, t) in best.items()}
    got = {tuple(r)[:8]: r.label for r in jobs.normalize_labels(spark, odd).collect()}
    assert got == labels
    alphabet = {r.ch for r in load_table(spark, odd, "model_alphabet").collect() if r.model == "print-base"}
    n, lines = Counter(), Counter()
    for text in labels.values():
        n.update(c for c in text if c not in alphabet)
        lines.update({c for c in text if c not in alphabet})
    got = {r.ch: (r.n, r.n_lines) for r in jobs.new_characters(spark, odd).collect()}
    assert got == {c: (n[c], lines[c]) for c in n}


def test_split_dataset_share(spark, sf001, scratch):
    rows = jobs.split_dataset(spark, sf001, os.path.join(scratch, "splits")).collect()
    share = sum(r.split == "validation" for r in rows) / len(rows)
    assert len(rows) >= 1000 and abs(share - 0.1) <= 0.05


def test_witness_columns_agree(spark, odd):
    """The per-column jobs agree with one scoring plan over the same lines."""
    base = {(r.id, r.begin): r for r in jobs.witness_lines(spark, odd).collect()}
    for name, col in (("fix_hyphen", "srcOrig"), ("label_text", "srcText"), ("match_rate", "matchRate"), ("max_gap", "maxGap")):
        got = {(r.id, r.begin) for r in getattr(jobs, name)(spark, odd).select("id", "begin", col).collect()}
        assert got == set(base), name


def _edits(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def test_cer_by_round(spark, odd, scored):
    want = defaultdict(lambda: [0, 0, 0])
    for r in scored:
        if FILTER(r):
            w = want[_round(r.id)]
            w[0] += 1
            ocr, label = (" ".join(unicodedata.normalize("NFD", text).split()) for text in (r.dstText, r.srcText))
            w[1] += len(label)
            w[2] += _edits(ocr, label)
    got = {r["round"]: (r.n_lines, r.n_chars, r.n_edits) for r in jobs.cer_by_round(spark, odd).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
