"""Whole builds of training sets, from aligned documents or from OCR files and editions.

Both take the same options and go on where they were stopped (see ``stages``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.functions.text import unicode_strip
from linealign.operators import selection as S
from linealign.operators import training as T
from linealign.operators import witness
from linealign.plans import align, corpus, export
from linealign.plans.stages import Stages
from linealign.sources import images as I


@dataclass(frozen=True)
class LabelOptions:
    """How lines become labels: repairs of the edition's text, the quality filter, and a cap per book."""

    fix_case: bool = False
    fix_long_s: bool = False
    predicate: str = S.DEFAULT_FILTER
    per_book: int | None = None


PRINT_LABELS = LabelOptions(fix_case=True, fix_long_s=True, per_book=1000)


def _best_lines(lines: DataFrame, options: LabelOptions) -> DataFrame:
    kept = S.training_filter(lines, options.predicate)
    if options.per_book:
        kept = S.elect_lines(kept, S.top_lines_per_book(kept, options.per_book))
    return S.best_per_box(S.complete_lines(kept))


def build_print_set(stages: Stages, docs: DataFrame, images: DataFrame, options: LabelOptions = PRINT_LABELS,
                    base: str = "") -> DataFrame:
    """Training pages for historical print, from aligned documents, scaled to the actual scans.

    Writes one ALTO page per image with a manifest (stage ``pages``) and a table of the
    pages that were skipped with their ``status`` (stage ``skipped``). Returns the labelled lines with
    their boxes on the page and on the scan.
    """
    lines = stages.table("lines", lambda: witness.score_lines(docs, fix_case=options.fix_case, fix_long_s=options.fix_long_s),
                         case=options.fix_case, long_s=options.fix_long_s)
    best = stages.table("best-lines", lambda: _best_lines(lines, options), options=options)
    scales = stages.table("scales", lambda: I.rescale_boxes(best, images))
    stages.table("skipped", lambda: scales.filter(F.col("status") != "ok").select("img", "width", "height", "status"))
    stages.folder("pages", lambda folder: export.write_training_pages(S.page_lines(best), folder, base, images), base=base)
    labelled = best.withColumn("label", unicode_strip(F.col("srcText"))).filter(F.col("label") != "")
    usable = scales.filter(F.col("status") == "ok").select(*S.PAGE_KEY, "scale")
    on_scan = [(F.col(side) * F.col("scale")).alias(f"scan_{side}") for side in ("x", "y", "w", "h")]
    return labelled.join(usable, S.PAGE_KEY).select(*S.BOX_KEY, *on_scan, "label")


def build_training_set(stages: Stages, pages: DataFrame, editions: DataFrame, options: LabelOptions = LabelOptions(),
                       images: DataFrame | None = None, base: str = "") -> DataFrame:
    """Training pages from OCR page documents of any recognition rounds and clean editions.

    The rounds are aligned and scored one after the other, merged, and exported with a train and
    validation split by page. With ``images``, boxes are scaled to the scans. Returns the written pages.
    """
    pages = stages.table("page-documents", lambda: pages)
    editions = stages.table("editions", lambda: editions)
    stages.folder("corpus", lambda folder: corpus.write_corpus(corpus.tag_corpus(pages.select("id", "text"), editions), f"{folder}/table"))
    seeds = stages.table("edition-seeds", lambda: align.document_seeds(editions.select("id", F.lit(1).alias("ref"), "text")))

    def scored(name: str) -> DataFrame:
        aligned = align.aligned_documents(pages.filter(S.round_key("id") == name), editions, seeds_of_editions=seeds)
        return witness.score_lines(aligned, fix_case=options.fix_case, fix_long_s=options.fix_long_s)

    names = sorted(row[0] for row in pages.select(S.round_key("id")).distinct().collect())
    rounds = [
        stages.table("lines", lambda: scored(name), round=name, case=options.fix_case, long_s=options.fix_long_s)
        for name in names or [""]  # without pages, one empty round
    ]
    best = stages.table("best-lines", lambda: _best_lines(reduce(DataFrame.unionByName, rounds), options), options=options)
    folder = stages.folder("pages", lambda path: export.write_training_pages(S.page_lines(best), path, base, images),
                           base=base, scaled=images is not None)
    written = stages.spark.read.parquet(f"{folder}/_pages")
    # the trainer splits whole page files, so the split is keyed by page
    stages.folder("splits", lambda path: T.write_splits(T.split_dataset(written.select(*S.PAGE_KEY, "path"), S.PAGE_KEY), f"{path}/table"))
    return written
