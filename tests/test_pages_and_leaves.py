"""Labels per place, page texts and the order of leaves, against direct Python."""

import os
from collections import Counter, defaultdict

import pytest

from linealign import jobs
from linealign.operators import reading
from linealign.operators import selection as S


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _same_place(a, b):
    if min(a.w, a.h, b.w, b.h) <= 0:
        return False
    wide = min(a.x + a.w, b.x + b.w) - max(a.x, b.x)
    high = min(a.y + a.h, b.y + b.h) - max(a.y, b.y)
    both = max(wide, 0) * max(high, 0)
    return 2 * both > a.w * a.h + b.w * b.h - both


def _one_per_place(rows):
    rows = sorted(rows, key=lambda r: (r.begin, r.x, r.y, r.w, r.h, r.width, r.height))
    rows.sort(key=lambda r: (r.matchRate, r.srcText), reverse=True)
    kept = defaultdict(list)
    for r in rows:
        if not any(_same_place(r, better) for better in kept[r.img]):
            kept[r.img].append(r)
    return sorted(tuple(r) for page in kept.values() for r in page)


def test_one_label_per_place(spark, tables):
    best = jobs.best_per_box(spark, tables).collect()
    want = _one_per_place(best)
    assert 0 < len(want) < len(best)
    assert sorted(map(tuple, jobs.one_label_per_place(spark, tables).collect())) == want


def test_places_at_the_limits(spark):
    row = lambda x, w, rate, label="a", img="i", begin=0, h=10: (img, 100, 100, begin, x, 0, w, h, label, rate)
    rows = [
        row(0, 30, 0.9), row(10, 30, 0.8),  # share exactly half of what they cover: two places
        row(0, 30, 0.7, img="chain"), row(7, 30, 0.8, img="chain"), row(14, 30, 0.7, "b", img="chain"),  # the middle one covers both
        row(0, 0, 0.9, img="flat"), row(0, 0, 0.9, "b", img="flat", h=0), row(0, -5, 0.9, img="flat", h=-5),
        row(0, 10, 0.9, img="tie", begin=7), row(0, 10, 0.9, img="tie", begin=3), row(0, 10, 0.9, "A", img="tie", begin=1),
    ]
    best = spark.createDataFrame(rows, "img string, width int, height int, begin int, x int, y int, w int, h int, srcText string, matchRate double")
    got = sorted(map(tuple, S.one_label_per_place(best).collect()))
    assert got == _one_per_place(best.collect())
    assert [r[3] for r in got if r[0] == "tie"] == [3] and len([r for r in got if r[0] == "chain"]) == 1
    assert S.one_label_per_place(best.filter("false")).count() == 0


def test_reading_text(spark, tables):
    order = {"print": 0, "gen1-print": 1, "gen2-print": 2}
    images = {r.id: r.img for r in jobs._alto_words(spark, tables).select("id", "img").distinct().collect()}
    texts = {r.id: r.text for r in jobs.page_text(spark, tables).collect()}
    spans = defaultdict(list)
    for r in jobs.line_spans(spark, tables).orderBy("id", "line_no").collect():
        spans[r.id].append((r.lineID, texts[r.id][r.start:r.start + r.length].strip()))
    labels = {(r.img, r.lineID): r.srcText.strip() for r in jobs.best_per_line(spark, tables).collect()}
    newest = {}
    for name, img in images.items():
        rank = (order[name.split("/")[0]], name)
        newest[img] = max(newest.get(img, rank), rank)
    want = set()
    for img, (_, name) in newest.items():
        found = [labels.get((img, line)) for line, _ in spans[name]]
        text = "".join((label or own) + "\n" for label, (_, own) in zip(found, spans[name]))
        want.add((img, name, text, len(found), sum(map(bool, found))))
    assert any(r[-1] for r in want)
    got = list(map(tuple, jobs.reading_text(spark, tables).collect()))
    assert len(got) == len(want) and set(got) == want


def test_pages_without_lines_or_known_round(spark):
    schema = ("id string, img string, page_no int, seq int, width int, height int, line_no int, lineID string, "
              "word_no int, content string, x int, y int, w int, h int")
    file = lambda name, *rest: (f"{name}/b/1.xml", "b/1.png") + rest + (None,) * (12 - len(rest))
    words = [file("print", 0, 1, 9, 9, 0, "l", 0, "old"), file("gen2-print", 0, 1, 9, 9, 0, "l", 0, "two"),
             file("gen10-print", 0, 1, 9, 9, 0, "l", 0, " ten"), file("gen10-print", 0, 1, 9, 9, 0, "l", 1, "words"),
             file("gen10-print", 0, 1, 9, 9, 1), file("other", 0, 1, 9, 9, 0, "l", 0, "no"),
             ("print/b/2.xml", "b/2.png") + (None,) * 12]
    got = {r.img: (r.id, [tuple(l) for l in r.lines]) for r in reading.newest_pages(spark.createDataFrame(words, schema)).collect()}
    assert got == {"b/1.png": ("gen10-print/b/1.xml", [(0, "l", "ten words"), (1, None, "")]), "b/2.png": ("print/b/2.xml", [])}


def _leaf_order(pages, editions, covering, grams):
    placed, n_pages = defaultdict(list), Counter()
    once = {}
    for name in set(covering.values()):
        found = grams(editions[name])
        counts = Counter(g for _, g in found)
        once[name] = {g: p for p, g in found if counts[g] == 1}
    for name in sorted(pages):
        book = name.rpartition("/")[0] or name
        n_pages[book] += 1
        if book in covering:
            counts = Counter(g for _, g in grams(pages[name]))
            anchors = sorted(once[covering[book]][g] for g, n in counts.items() if n == 1 and g in once[covering[book]])
            if len(anchors) >= 5:
                placed[book].append(anchors[(len(anchors) - 1) // 2])
    rows = set()
    for book, edition in covering.items():
        places = placed[book]
        longest = []
        for i, place in enumerate(places):
            longest.append(1 + max((longest[j] for j in range(i) if places[j] < place), default=0))
        steps = sorted(set(places))
        gap, start = max(((b - a, -a) for a, b in zip(steps, steps[1:])), default=(None, 0))
        rows.add((book, edition, n_pages[book], len(places), len(places) - max(longest, default=0), gap, None if gap is None else -start))
    return rows


def _grams(text):
    import unicodedata
    kept = [(i, c.lower()) for i, c in enumerate(text) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"]
    return [(kept[i][0], "".join(c for _, c in kept[i:i + 7])) for i in range(len(kept) - 6)]


def test_leaf_order(spark, tables):
    pages = {r.id: r.text for r in jobs.page_text(spark, tables).collect()}
    editions = {r.id: r.text for r in jobs.import_editions(spark, tables).collect()}
    covering = {r.book: r.edition for r in jobs.book_editions(spark, tables).collect() if r.edition}
    want = _leaf_order(pages, editions, covering, _grams)
    assert any(r[3] for r in want)
    got = list(map(tuple, jobs.leaf_order(spark, tables).collect()))
    assert len(got) == len(want) and set(got) == want
