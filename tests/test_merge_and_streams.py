"""Round-label merging and the two stream jobs: restarts neither lose nor repeat work."""

import glob
import os

from pyspark.sql import functions as F

from linealign import jobs
from linealign.operators import selection as S
from linealign.plans import merge as M
from linealign.sources.files import load_table


def test_merge_is_order_free_and_resumable(spark, sf001, scratch):
    scored = load_table(spark, sf001, "scored_lines")
    rounds = ["print", "gen1-print", "gen2-print"]
    part = lambda r: scored.filter(S.round_key("id") == r)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for r in rounds:
        assert M.merge_round(spark, a, r, part(r))
    assert not M.merge_round(spark, a, "print", part("print"))
    for r in reversed(rounds):
        M.merge_round(spark, b, r, part(r))
    assert M.merged_rounds(spark, a) == rounds
    rows = lambda d: sorted(tuple(r) for r in M.current_labels(spark, d).select(*M.LABEL_COLUMNS).collect())
    assert rows(a) == rows(b)
    best = sorted(tuple(r) for r in S.best_per_line(S.training_filter(scored)).select(*M.LABEL_COLUMNS).collect())
    assert rows(a) == best


def _land_in_chunks(spark, tables, scratch, n=3):
    rows = load_table(spark, tables, "alto_files").withColumn("_o", F.monotonically_increasing_id()).orderBy("_o").collect()
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    size = -(-len(rows) // n)
    for k in range(n):
        chunk = [r.asDict() for r in rows[k * size:(k + 1) * size]]
        df = spark.createDataFrame(chunk, load_table(spark, tables, "alto_files").schema.add("_o", "long")).drop("_o")
        stage = os.path.join(scratch, f"stage{k}")
        df.coalesce(1).write.parquet(stage)
        for i, part in enumerate(glob.glob(os.path.join(stage, "part-*.parquet"))):
            os.rename(part, os.path.join(landing, f"c{k}_{i}.parquet"))
        yield landing


def test_progress_stream_survives_restarts(spark, odd, scratch):
    state = os.path.join(scratch, "state")
    for landing in _land_in_chunks(spark, odd, scratch):
        result = jobs.stream_ocr_progress(spark, landing, state)
    files = load_table(spark, odd, "alto_files")
    want = files.groupBy(S.book_key("path").alias("book"), F.to_date("modificationTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_takes_each_file_once(spark, sf001, scratch):
    state = os.path.join(scratch, "state")
    for landing in _land_in_chunks(spark, sf001, scratch):
        result = jobs.stream_ingest_alto(spark, landing, state)
    batch_docs = jobs.page_text(spark, sf001)
    got = {r.id: r.text for r in result.collect()}
    assert result.count() == len(got)
    assert got == {r.id: r.text for r in batch_docs.collect()}


def test_merging_all_rounds_at_once_equals_one_by_one(spark, sf001, scratch):
    scored = load_table(spark, sf001, "scored_lines")
    rounds = [(r, scored.filter(S.round_key("id") == r)) for r in ("print", "gen1-print", "gen2-print")]
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    M.merge_round(spark, one, "print", rounds[0][1])
    assert M.merge_rounds(spark, one, rounds) == ["gen1-print", "gen2-print"]
    assert M.merge_rounds(spark, one, rounds) == []
    for name, lines in rounds:
        M.merge_round(spark, many, name, lines)
    rows = lambda d: sorted(tuple(r) for r in M.current_labels(spark, d).select(*M.LABEL_COLUMNS).collect())
    assert rows(one) == rows(many)
    assert sorted(M.merged_rounds(spark, one)) == sorted(M.merged_rounds(spark, many))


def test_utc_day_ignores_session_time_zone(spark):
    from linealign.streaming.progress import utc_day

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2026-03-01 02:30:00 UTC' AS t")
        assert str(df.select(utc_day(F.col("t")).alias("d")).first().d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ingest_stream_over_alto_files_on_disk(spark, sf001, scratch):
    """OCR output landing as files: two batches of ALTO files, a restart between them."""
    from linealign.plans.export import write_files

    files = load_table(spark, sf001, "alto_files").filter(F.col("length") > 0).orderBy("path").limit(12)
    rows = files.collect()
    landing, state = os.path.join(scratch, "ocr"), os.path.join(scratch, "state")
    for part in (rows[:6], rows[6:]):
        write_files(spark.createDataFrame(part, files.schema), landing).collect()
        result = jobs.stream_ingest_alto(spark, landing, state, fmt="binaryFile")
    got = {r.id: r.text for r in result.collect()}
    want = {r.id: r.text for r in jobs.page_text(spark, sf001).collect() if r.id in {x.path for x in rows}}
    assert got == want


def test_stream_over_the_listing_table_ingests_every_readable_page(spark, sf001):
    streamed = jobs.ingest_alto_stream(spark, sf001).select("id", "text").collect()
    assert sorted(streamed) == sorted(jobs.ingest_alto_pages(spark, sf001).select("id", "text").collect())


def test_file_that_lands_again_replaces_its_earlier_version(spark, scratch):
    from datetime import datetime

    from linealign.schemas import FILE_LISTING
    from linealign.streaming.ingest import read_ingested

    # made-up pages of one word
    page = ('<alto xmlns="http://www.loc.gov/standards/alto/ns-v4#"><Description><sourceImageInformation><fileName>b/1.png</fileName>'
            '</sourceImageInformation></Description><Layout><Page><PrintSpace><TextBlock><TextLine><String CONTENT="{}"/></TextLine>'
            "</TextBlock></PrintSpace></Page></Layout></alto>")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for files in ([("a", "first", 1), ("a", "second", 2), ("b", "only", 1)], [("a", "third", 3), ("c", "new", 3)]):
        rows = [{"path": f"{name}.xml", "modificationTime": datetime(2024, 1, day), "length": 1, "content": page.format(word).encode()}
                for name, word, day in files]
        spark.createDataFrame(rows, FILE_LISTING).write.mode("append").parquet(landing)
        got = jobs.stream_ingest_alto(spark, landing, state)
    assert {(r.id, r.text) for r in got.collect()} == {("a.xml", "third\n"), ("b.xml", "only\n"), ("c.xml", "new\n")}
    assert got.count() == 3
    # page texts stay where they are read
    assert "Exchange hashpartitioning" not in read_ingested(spark, f"{state}/pages")._jdf.queryExecution().executedPlan().toString()
