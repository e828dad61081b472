"""Jobs that have an SQL statement of their result agree with it, run in DuckDB on the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from linealign import jobs
from linealign.operators import selection, stats
from linealign.sources import images

TABLES = ("alto_files", "edition_files", "image_files", "aligned_docs", "scored_lines", "model_alphabet")

STATEMENTS = {
    "usable_lines_per_book": (jobs.usable_lines_per_book, stats.USABLE_LINES_PER_BOOK_SQL),
    "rejection_reasons": (jobs.rejection_reasons, stats.REJECTION_REASONS_SQL),
    "round_summary": (jobs.round_summary, stats.ROUND_SUMMARY_SQL),
    "match_rate_histogram": (jobs.match_rate_histogram, stats.MATCH_RATE_HISTOGRAM_SQL),
    "kept_lines_by_round": (jobs.kept_lines_by_round, stats.KEPT_LINES_BY_ROUND_SQL),
    "char_confusions": (jobs.char_confusions, stats.CHAR_CONFUSIONS_SQL),
    "edition_usage": (jobs.edition_usage, stats.EDITION_USAGE_SQL),
    "training_filter": (jobs.training_filter, selection.TRAINING_FILTER_SQL),
    "complete_lines": (jobs.complete_lines, selection.COMPLETE_LINES_SQL),
    "book_key": (jobs.book_key, selection.BOOK_KEY_SQL),
    "top_lines_per_book": (jobs.top_lines_per_book, selection.TOP_LINES_PER_BOOK_SQL),
    "elect_lines": (jobs.elect_lines, selection.ELECT_LINES_SQL),
    "best_per_box": (jobs.best_per_box, selection.BEST_PER_BOX_SQL),
    "best_per_line": (jobs.best_per_line, selection.BEST_PER_LINE_SQL),
    "line_geometry": (jobs.line_geometry, selection.LINE_GEOMETRY_SQL),
    "page_catalog": (jobs.page_catalog, images.PAGE_CATALOG_SQL),
    "image_sizes": (jobs.image_sizes, images.IMAGE_SIZES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return v


def _duckdb(sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_sql(spark, data_dir, tables, name):
    job, sql = STATEMENTS[name]
    folder = os.path.join(data_dir, tables)
    cols, want = _duckdb(sql, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).select(*cols).collect()), key=repr)
    assert got == want
