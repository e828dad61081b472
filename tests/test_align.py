"""Page/edition alignment: invariants of every alignment, and recovery of planted pages."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from linealign.plans import align as AL

HY = "‐"


def test_banded_alignment_invariants():
    rng = random.Random(5)
    items = []
    for _ in range(1500):
        base = "".join(rng.choice("abcde -") for _ in range(rng.randint(0, 60)))
        ocr = "".join(c if rng.random() > 0.1 else rng.choice("xyz") for c in base[5:40]) + "\n"
        items.append((ocr.replace("-", HY), base.replace("-", HY), rng.randint(-40, 80)))
    for width in (2, 10, 40):
        for (ocr, base, _), (s, d) in zip(items, AL.banded_alignments(items, width)):
            assert len(s) == len(d)
            assert d.replace("-", "") == ocr
            assert s.replace("-", "") in base
            assert not any(x == "-" and y == "-" for x, y in zip(s, d))


def _best_score(ocr, edition):
    """The score of the best alignment of all of ``ocr`` with any part of ``edition``."""
    row = [0] * (len(edition) + 1)
    for letter in ocr:
        above, row = row, [row[0] - 2]
        for j, other in enumerate(edition, 1):
            row.append(max(above[j - 1] + (2 if letter == other else -1), above[j] - 2, row[-1] - 2))
    return max(row)


def test_alignments_are_the_best_ones(monkeypatch):
    rng = random.Random(9)
    items = []
    for _ in range(300):
        edition = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 40)))
        ocr = "".join(c for c in edition[rng.randint(0, 9):] if rng.random() > 0.2) + rng.choice(["", "ab", "\n"])
        items.append((ocr, "." * 50 + edition + "." * 50, 50))
    found = AL.banded_alignments(items, 50)
    for (ocr, edition, _), (src, dst) in zip(items, found):
        assert sum(2 if x == y else -2 if "-" in (x, y) else -1 for x, y in zip(src, dst)) == _best_score(ocr, edition)
    monkeypatch.setattr(AL, "_ROWS", 7)
    assert AL.banded_alignments(items, 50) == found


def test_moves_of_a_long_line_are_not_all_held(monkeypatch):
    monkeypatch.setattr(AL, "_ROWS", 500)
    rng = random.Random(2)
    line = "".join(rng.choice("abcdefgh") for _ in range(10_000))
    tracemalloc.start()
    src, dst = AL.banded_alignment(line[:5000] + line[5003:], line, 0, 64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert src == line and dst.count("-") == 3
    assert peak < len(line) * 129 / 2


def test_cut_lines():
    s, d = "ab-cd e", "abxcd\ne"
    assert AL.cut_lines(s + "\n", d + "\n") == [(0, "ab-cd ", "abxcd\n", 4), (6, "e\n", "e\n", 2)]


def _noisy(word, rng):
    r = rng.random()
    if r < 0.05 and len(word) > 1:
        return word[:-1] + "0"
    if r < 0.08:
        return word.replace("s", "f")
    return word


LAYOUT = ("id string, text string, lineIDs array<struct<start:int,length:int,id:string>>, pages array<struct<id:string,seq:int,"
          "width:int,height:int,regions:array<struct<start:int,length:int,coords:struct<x:int,y:int,w:int,h:int,b:int>>>>>")


def _page(name, lines):
    text, spans = "", []
    for line in lines:
        spans.append((len(text), len(line) + 1, None))
        text += line + "\n"
    return name, text, spans, []


def _prose(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n)]


def _lines(words):
    return [" ".join(words[i:i + 8]) for i in range(0, len(words), 8)]


def test_text_of_very_many_pages_and_editions_still_aligns(spark):
    words = _prose(1, 80)
    pages = [_page(f"r/p{k}.xml", _lines(words)) for k in range(150)]
    editions = [(f"e{k}", " ".join(_prose(k + 2, 50) + words + _prose(k + 50, 50))) for k in range(3)]
    aligned = AL.aligned_documents(spark.createDataFrame(pages, LAYOUT), spark.createDataFrame(editions, "id string, text string"))
    rows = aligned.collect()
    assert len(rows) == 150
    for row in rows:
        for line in row.lines:
            assert line.wits[0].alg.strip() == line.text.strip(), (row.id, line)
            assert {w.id for w in line.wits if w.alg.strip() == line.text.strip()} == {"e0", "e1", "e2"}


def test_two_passages_of_one_edition_both_align(spark):
    first, second = _prose(3, 64), _prose(4, 64)
    page = _page("r/p.xml", _lines(second) + _lines(first))
    edition = " ".join(first + _prose(5, 400) + second + _prose(6, 40))
    aligned = AL.aligned_documents(spark.createDataFrame([page], LAYOUT), spark.createDataFrame([("e", edition)], "id string, text string"))
    lines = aligned.first().lines
    assert len(lines) == 16
    for line in lines:
        assert [w.id for w in line.wits] == ["e"]
        assert line.wits[0].matches >= len(line.text) - 2


def test_chains_are_the_heaviest_ones():
    rng = random.Random(7)
    for _ in range(200):
        hits = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(rng.randint(1, 30))]
        best = {}
        for src, dst in sorted(hits):
            before = [best[a] - 0.01 * (src - a[0] + dst - a[1]) for a in best if a[0] < src and a[1] < dst]
            best[src, dst] = 1 + max(0, *before, 0)
        chain = AL.best_chain(hits)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(chain, chain[1:]))
        ways = sum(b[0] - a[0] + b[1] - a[1] for a, b in zip(chain, chain[1:]))
        assert abs(len(chain) - 0.01 * ways - max(best.values())) < 1e-9


def test_a_page_that_lacks_a_paragraph_is_one_passage():
    hits = [(i, i) for i in range(0, 400, 3)] + [(i + 500, i) for i in range(400, 800, 3)]
    [pieces] = AL.find_passages(hits, 50, 35)
    assert [(piece[0], piece[-1]) for piece in pieces] == [((0, 0), (399, 399)), ((900, 400), (1299, 799))]


def test_repeated_text_is_placed_by_its_surroundings():
    chapter = range(100, 200)
    hits = [(i, i) for i in range(100)] + [(i + 5000, i) for i in chapter] + [(i, i) for i in chapter] + [(i, i) for i in range(200, 300)]
    assert AL.find_passages(hits, 50, 35) == [[[(i, i) for i in range(300)]]]
    assert AL.find_passages([(i, i) for i in range(10)], 50, 35) == []  # one long word


def _misread(line, rng, every):
    """The line with one letter in ``every`` misread, as a recogniser might."""
    return "".join(rng.choice("qxz") if c != " " and rng.random() < 1 / every else c for c in line)


def _ids_and_lines(rows):
    return {row.id: [(line.begin, sorted((w.id, w.matches, w.alg, w.alg2) for w in line.wits)) for line in row.lines] for row in rows}


@pytest.mark.parametrize("every", [8, 15])
def test_misread_pages_get_the_same_witnesses_in_any_company(spark, every):
    words, rng = _prose(21, 80), random.Random(every)
    editions = spark.createDataFrame([(f"e{k}", " ".join(_prose(k + 30, 300) + words + _prose(k + 40, 300))) for k in range(2)], "id string, text string")
    pages = [_page(f"r/p{k}.xml", [_misread(line, rng, every) for line in _lines(words)]) for k in range(300)]
    few, many = (_ids_and_lines(AL.aligned_documents(spark.createDataFrame(part, LAYOUT), editions).collect()) for part in (pages[:3], pages))
    assert len(many) == 300 and all(few[page] == many[page] for page in few)
    for lines in many.values():
        assert len(lines) == 10 and all([w[0] for w in wits] == ["e0", "e1"] for _, wits in lines)


def test_aligned_lines_leave_python_in_small_tables():
    row = {"dst": "p", "src": "e", "start": 0, "lines": "some words\n", "slice": "some words", "offset": 0}
    tables = list(AL._align_batches(8)([pa.RecordBatch.from_pylist([row] * 2000)]))
    assert sum(table.num_rows for table in tables) == 2000
    assert max(table.num_rows for table in tables) < 1000
