"""Whole builds: their results, and going on after a stop."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linealign import jobs
from linealign.plans import build, export
from linealign.plans.stages import Stages, files_fingerprint


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_finished_stages_are_not_run_again(spark, scratch):
    ran = []

    def run(inputs="a", limit=5, fail=False):
        stages = Stages(spark, f"{scratch}/out", inputs)
        first = stages.table("numbers", lambda: ran.append("numbers") or spark.range(9).filter(F.col("id") < limit), limit=limit)

        def second(folder):
            ran.append("sum")
            first.write.parquet(f"{folder}/half")
            if fail:
                raise OSError("stopped")

        return stages.folder("sum", second)

    with pytest.raises(OSError):
        run(fail=True)
    folder = run()
    assert ran == ["numbers", "sum", "sum"]
    assert run() == folder and len(ran) == 3
    assert run(limit=4) != folder and ran[3:] == ["numbers", "sum"]  # another option, another result
    assert run(inputs="b") != folder and ran[5:] == ["numbers", "sum"]


def test_fingerprint_sees_changed_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    prints = []
    for name, text in [("a", "one"), ("b", "two"), ("b", "three")]:
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
        prints.append(files_fingerprint(spark, [f"{scratch}/in"]))
    assert len(set(prints)) == 3 and files_fingerprint(spark, [f"{scratch}/in"]) == prints[-1]


def _expected_print_set(spark, tables):
    """The print set put together in Python from the results of the single jobs."""
    lines = {}
    for job in (jobs.line_page, jobs.line_boxes, jobs.attach_line_id, jobs.label_text_repaired, jobs.max_gap, jobs.edge_gaps,
                jobs.stripped_length, jobs.witness_lines):
        for row in job(spark, tables).collect():
            lines.setdefault((row.id, row.begin), {}).update(row.asDict())
    books = defaultdict(list)
    for line in lines.values():
        good = line.get("img") is not None and (line["matchRate"] or 0) > 0.5 and line["leadGap"] == line["tailGap"] == 0
        if good and line["maxGap"] < 4 and line["length"] == line["dstLength"]:
            books[line["id"].rsplit("/", 1)[0]].append(line)
    best = {}
    for book in books.values():
        book.sort(key=lambda line: (line["matchRate"], line["id"], line["lineID"] or ""), reverse=True)
        chosen = {(line["id"], line["lineID"]) for line in book[:1000] if line["lineID"] is not None}
        for line in book:
            key = tuple(line[name] for name in ("img", "width", "height", "begin", "x", "y", "w", "h"))
            if (line["id"], line["lineID"]) in chosen and None not in key:
                best[key] = max(best.get(key, (0, "")), (line["matchRate"], line["srcText"]))
    widths = {row.path: row.width if row.format == "png" else None for row in jobs.image_sizes(spark, tables).collect()}
    out = []
    for key, (_, label) in best.items():
        ratio = round(key[1] / widths[key[0]]) if widths.get(key[0]) else 0
        if ratio and label.strip():
            out.append((*key, *(side * (1 / ratio) for side in key[4:]), label.strip()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_print_set(spark, data_dir, scratch, monkeypatch, tables):
    tables = f"{data_dir}/{tables}"
    with monkeypatch.context() as broken:
        broken.setattr(export, "write_training_pages", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            jobs.build_print_set(spark, tables, f"{scratch}/out")
    broken_off = {name: os.listdir(f"{scratch}/out/{name}") for name in os.listdir(f"{scratch}/out")}
    found = _rows(jobs.build_print_set(spark, tables, f"{scratch}/out"))
    expected = _expected_print_set(spark, tables)
    assert [row[:8] + row[12:] for row in found] == [row[:8] + row[12:] for row in expected]
    assert all(math.isclose(a, b) for x, y in zip(found, expected) for a, b in zip(x[8:12], y[8:12]))
    assert all(os.listdir(f"{scratch}/out/{name}") == attempts for name, attempts in broken_off.items())
    images = {row[0] for row in found}
    [pages] = [f"{scratch}/out/{name}" for name in os.listdir(f"{scratch}/out") if name.startswith("pages-")]
    [folder] = os.listdir(pages)
    assert {row.path for row in export.read_manifest(spark, f"{pages}/{folder}").collect()} >= {f"{img}.xml" for img in images}
    assert all(os.path.exists(f"{pages}/{folder}/{img}.xml") for img in images)


def test_training_set_is_the_same_after_a_stop(spark, sf001, scratch, monkeypatch):
    whole = _rows(jobs.build_training_set(spark, sf001, f"{scratch}/whole"))
    assert len(whole) > 20
    score, calls = build.witness.score_lines, []

    def stop_at_the_second_round(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped")
        return score(*args, **options)

    monkeypatch.setattr(build.witness, "score_lines", stop_at_the_second_round)
    with pytest.raises(OSError):
        jobs.build_training_set(spark, sf001, f"{scratch}/stopped")
    assert _rows(jobs.build_training_set(spark, sf001, f"{scratch}/stopped")) == whole
    assert len(calls) == 4  # three rounds, the second one twice


def test_training_set_without_pages(spark, sf001, scratch):
    pages = jobs.L.page_documents(jobs._alto_words(spark, sf001)).limit(0)
    editions = spark.createDataFrame([("e", "some words of an edition")], "id string, text string")
    assert build.build_training_set(Stages(spark, scratch, "none"), pages, editions).collect() == []
