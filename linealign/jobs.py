"""Named jobs. Each takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns its result as a DataFrame.

Jobs that write files or tables take an optional output folder; without one they
write under a fresh folder in the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linealign.functions import alignment as A
from linealign.functions import cleaning as C
from linealign.operators import correction, coverage, leaves, reading, rounds
from linealign.operators import grams as GR
from linealign.operators import layout as L
from linealign.operators import selection as S
from linealign.operators import stats, witness
from linealign.operators import training as T
from linealign.plans import align as AL
from linealign.plans import build as B
from linealign.plans import corpus as CO
from linealign.plans import export as EX
from linealign.plans import merge as MG
from linealign.plans.stages import Stages, files_fingerprint
from linealign.sources import alto as X
from linealign.sources import editions as E
from linealign.sources import images as I
from linealign.sources.files import load_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "scored_lines")


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "aligned_docs")


# ---- scored lines: statistics ------------------------------------------------------

def usable_lines_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book (and round): scored rows, rows passing the quality filter, and the ratio."""
    return stats.usable_lines_per_book(_scored(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: why scored lines fail the default quality filter (reasons overlap)."""
    return stats.rejection_reasons(_scored(spark, tables_dir))


def round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: rows, files, images, total matches and mean match rate."""
    return stats.round_summary(_scored(spark, tables_dir))


def match_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round, scored lines in match-rate buckets of 0.05, to choose the filter threshold."""
    return stats.match_rate_histogram(_scored(spark, tables_dir))


def kept_lines_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per physical book and round, scored and kept lines: does each recognition round yield more labels?"""
    return stats.kept_lines_by_round(_scored(spark, tables_dir))


def cer_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round, the character error rate of the OCR against its label on the kept lines."""
    return stats.cer_by_round(_scored(spark, tables_dir))


def retraining_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book and retrained round, whether the same lines were read better than in the round before."""
    return rounds.retraining_gain(_scored(spark, tables_dir))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that two or more rounds contradict with the same reading, to be checked against the page."""
    return rounds.suspect_labels(_scored(spark, tables_dir))


def correct_ocr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OCR text of every scored line, corrected with what labels of other images teach."""
    return correction.correct_ocr(_scored(spark, tables_dir))


def match_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: approximate 10th, 50th and 90th match-rate percentiles."""
    return stats.match_rate_quantiles(_scored(spark, tables_dir))


# ---- scored lines: selection -------------------------------------------------------

def training_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored lines that pass the default quality predicate."""
    return S.training_filter(_scored(spark, tables_dir))


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored lines with image, page size, position, box and label all present."""
    return S.complete_lines(_scored(spark, tables_dir)).select(
        "id", "begin", "img", "width", "height", "x", "y", "w", "h", "srcText", "matchRate", "lineID"
    )


def book_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book (path without its last segment) of every OCR file id."""
    ids = _scored(spark, tables_dir).select("id").distinct()
    return ids.select("id", S.book_key("id").alias("book"))


def top_lines_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 1000 line keys of each book after the quality filter."""
    return S.top_lines_per_book(S.training_filter(_scored(spark, tables_dir)), 1000)


def elect_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered scored lines whose (file, line id) is among their book's best 1000."""
    kept = S.training_filter(_scored(spark, tables_dir))
    chosen = S.top_lines_per_book(kept, 1000)
    return S.elect_lines(kept, chosen).select("id", "lineID", "begin", "img", "matchRate", "srcText")


def _best_per_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.best_per_box(S.complete_lines(S.training_filter(_scored(spark, tables_dir))))


def best_per_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per line box and page image: highest match rate, ties to the greatest label."""
    return _best_per_box(spark, tables_dir)


def one_label_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per place on a page image, where rounds drew the same line's box differently."""
    return S.one_label_per_place(_best_per_box(spark, tables_dir))


def best_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per ALTO line id and image across rounds."""
    return S.best_per_line(S.training_filter(_scored(spark, tables_dir)))


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning labels of each page image in reading order."""
    return S.best_lines_per_page(S.complete_lines(S.training_filter(_scored(spark, tables_dir))))


def file_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning line labels of each OCR file, ready to patch it."""
    return S.file_patches(S.best_per_line(S.training_filter(_scored(spark, tables_dir))))


def rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored lines numbered by match rate, best first."""
    return S.rank_lines(_scored(spark, tables_dir))


def line_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon and baseline strings of each boxed scored line."""
    return S.line_geometry(_scored(spark, tables_dir))


# ---- aligned documents -------------------------------------------------------------

def with_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned documents that carry page layout."""
    return witness.with_layout(_aligned(spark, tables_dir)).select("id")


def witness_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aligned line with its primary witness and at least five aligned OCR characters."""
    return witness.witness_lines(_aligned(spark, tables_dir))


def _repaired(spark, tables_dir, fix_case=False, fix_long_s=False) -> DataFrame:
    return witness.repaired_lines(_aligned(spark, tables_dir), fix_case, fix_long_s)


def fix_hyphen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition side with a line-end hyphen carried over from the OCR."""
    return _repaired(spark, tables_dir).select("id", "begin", "srcOrig")


def fix_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition side with the OCR's case copied into isolated case differences."""
    return _repaired(spark, tables_dir, fix_case=True).select("id", "begin", F.col("srcAlgRepaired").alias("srcAlg"))


def fix_long_s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition side with long s where the OCR read long s or f."""
    return _repaired(spark, tables_dir, fix_long_s=True).select("id", "begin", F.col("srcAlgRepaired").alias("srcAlg"))


def label_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training label text of each witness line (default options)."""
    return _repaired(spark, tables_dir).select("id", "begin", A.label_text(F.col("srcOrig")).alias("srcText"))


def match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rate of each witness line."""
    rows = _repaired(spark, tables_dir).withColumn("srcText", A.label_text(F.col("srcOrig")))
    return rows.select("id", "begin", A.match_rate("matches", "dstText", "srcText").alias("matchRate"))


def max_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest gap run on either side of each alignment."""
    return _repaired(spark, tables_dir).select("id", "begin", A.max_gap("srcOrig", "dstAlg").alias("maxGap"))


def edge_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap runs at the start and end of each alignment."""
    return _repaired(spark, tables_dir).select(
        "id", "begin", A.lead_gap("srcOrig", "dstAlg").alias("leadGap"), A.tail_gap("srcOrig", "dstAlg").alias("tailGap")
    )


def digit_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of digits between edition and OCR (intersection over union)."""
    return _repaired(spark, tables_dir).select("id", "begin", A.digit_match("srcOrig", "dstAlg").alias("digitMatch"))


def stripped_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR line length without outer whitespace, and whether the alignment is partial."""
    rows = _repaired(spark, tables_dir).withColumn("length", A.stripped_length(F.col("dstText")))
    return rows.select("id", "begin", "length", (F.col("length") != F.col("dstLength")).alias("partial"))


def label_text_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and match rates with the case and long-s repairs both on."""
    rows = _repaired(spark, tables_dir, fix_case=True, fix_long_s=True)
    rows = rows.select("id", "begin", "matches", "dstText", F.col("srcAlgRepaired").alias("srcAlg"))
    rows = rows.withColumn("srcText", A.label_text(F.col("srcAlg")))
    return rows.select("id", "begin", "srcAlg", "srcText", A.match_rate("matches", "dstText", "srcText").alias("matchRate"))


def line_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page image of each witness line."""
    return witness.line_page(_aligned(spark, tables_dir))


def line_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word regions inside each witness line on its page."""
    return witness.line_regions(_aligned(spark, tables_dir))


def line_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of each witness line."""
    return witness.line_boxes(_aligned(spark, tables_dir))


def attach_line_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALTO line id of each witness line."""
    return witness.attach_line_id(_aligned(spark, tables_dir))


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned documents to scored lines with default options."""
    return witness.score_lines(_aligned(spark, tables_dir))


def char_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which edition character the OCR read as which other character, with counts."""
    return stats.char_confusions(_aligned(spark, tables_dir))


def edition_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each edition serves as a witness."""
    return stats.edition_usage(_aligned(spark, tables_dir))


# ---- editions ----------------------------------------------------------------------


def _edition_files(spark, tables_dir):
    return load_table(spark, tables_dir, "edition_files")


def strip_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with #META header lines and the format marker removed."""
    return E.transform_editions(_edition_files(spark, tables_dir), C.strip_headers)


def strip_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with page markers and milestones removed."""
    return E.transform_editions(_edition_files(spark, tables_dir), C.strip_milestones)


def strip_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with combining marks removed."""
    return E.transform_editions(_edition_files(spark, tables_dir), C.strip_marks)


def blank_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with punctuation replaced by spaces."""
    return E.transform_editions(_edition_files(spark, tables_dir), C.blank_punctuation)


def squeeze_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with runs of spaces collapsed and spaces around newlines removed."""
    return E.transform_editions(_edition_files(spark, tables_dir), C.squeeze_spaces)


def import_editions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean edition table ``(id, text)``, written as a table."""
    return _written(spark, E.import_editions(_edition_files(spark, tables_dir)), out_dir, "editions")


def validate_edition_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edition files that cannot be labels, with the reason, written as a table."""
    return _written(spark, E.edition_problems(_edition_files(spark, tables_dir)), out_dir, "edition-quarantine")


# ---- page scans --------------------------------------------------------------------


def _image_files(spark, tables_dir):
    return load_table(spark, tables_dir, "image_files")


def page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans to recognise with their book and first-round OCR output path."""
    return I.page_catalog(_image_files(spark, tables_dir), "print")


def page_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognition batches of 100 pages per book."""
    return I.page_batches(I.page_catalog(_image_files(spark, tables_dir), "print"), 100)


def pending_ocr_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans whose first-round OCR output does not exist yet."""
    catalog = I.page_catalog(_image_files(spark, tables_dir), "print")
    return I.pending_pages(catalog, load_table(spark, tables_dir, "alto_files").select("path"))


def image_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format and PNG pixel size of each scan."""
    return I.image_sizes(_image_files(spark, tables_dir))


def rescale_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale factor from ALTO coordinates to each page's scan, or why the page is skipped."""
    return I.rescale_boxes(_scored(spark, tables_dir), _image_files(spark, tables_dir))


# ---- ALTO files --------------------------------------------------------------------


def _alto_words(spark, tables_dir):
    return X.alto_words(X.parse_alto_files(load_table(spark, tables_dir, "alto_files")))


def validate_alto_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """OCR files the ingest cannot read, with the first reason found, written as a table."""
    return _written(spark, X.alto_problems(X.parse_alto_files(load_table(spark, tables_dir, "alto_files"))), out_dir, "alto-quarantine")


def read_alto_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of each valid ALTO file."""
    return X.read_alto_words(load_table(spark, tables_dir, "alto_files"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of each valid ALTO file."""
    return L.page_text(_alto_words(spark, tables_dir))


def line_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of each OCR line in its page text."""
    return L.line_spans(_alto_words(spark, tables_dir))


def word_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and box of each OCR word with coordinates."""
    return L.word_regions(_alto_words(spark, tables_dir))


def ingest_alto_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page documents of the valid ALTO files, written as a table."""
    return _written(spark, L.page_documents(_alto_words(spark, tables_dir)), out_dir, "page-documents")


def page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each page scan got on its way to training labels."""
    return coverage.page_status(
        I.page_catalog(_image_files(spark, tables_dir)),
        X.parse_alto_files(load_table(spark, tables_dir, "alto_files")),
        _aligned(spark, tables_dir),
        _scored(spark, tables_dir),
    )


def book_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which edition covers each scanned book best, to see which books still need one."""
    editions = E.import_editions(_edition_files(spark, tables_dir))
    return coverage.book_editions(L.page_text(_alto_words(spark, tables_dir)), editions)


def leaf_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose scans lie in another order than their text, or lack some of it."""
    editions = E.import_editions(_edition_files(spark, tables_dir))
    return leaves.leaf_order(L.page_text(_alto_words(spark, tables_dir)), editions)


def reading_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best text of each scanned page: trusted labels, and the newest recognition elsewhere."""
    return reading.reading_text(_alto_words(spark, tables_dir), _scored(spark, tables_dir))


# ---- alignment input and n-grams ---------------------------------------------------


def _alignment_documents(spark, tables_dir):
    return CO.alignment_documents(_aligned(spark, tables_dir), E.import_editions(_edition_files(spark, tables_dir)))


def _stored_alignment_documents(spark, tables_dir):
    """The alignment corpus written once to the shared folder, for jobs that read it more than once."""
    from linealign.session import cut_lineage

    return cut_lineage(_alignment_documents(spark, tables_dir))


def char_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character 7-grams of page texts and clean editions."""
    return GR.char_ngrams(_alignment_documents(spark, tables_dir), 7)


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition/page pairs sharing at least 5 rare 7-grams."""
    return GR.candidate_pairs(_stored_alignment_documents(spark, tables_dir), 7, 5, 100)


def frequent_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-grams in more than 100 documents."""
    return GR.frequent_grams(_alignment_documents(spark, tables_dir), 7, 100)


def tag_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """OCR page documents (ref 0) and clean editions (ref 1) in one table, written partitioned by ref."""
    from linealign.session import new_work_dir

    pages = L.page_documents(_alto_words(spark, tables_dir))
    editions = E.import_editions(_edition_files(spark, tables_dir))
    corpus = CO.tag_corpus(pages, editions)
    out = out_dir or new_work_dir(spark, "corpus")
    CO.write_corpus(corpus, out)
    return spark.read.parquet(out).select("id", F.col("ref").cast("int").alias("ref"), "text")


# ---- training sets -----------------------------------------------------------------


def split_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train/validation split of the best label per line box, written as one set per split."""
    from linealign.session import new_work_dir

    rows = T.split_dataset(_best_per_box(spark, tables_dir), S.BOX_KEY)
    out = out_dir or new_work_dir(spark, "dataset")
    T.write_splits(rows.select(*S.BOX_KEY, "srcText", "split"), out)
    return spark.read.parquet(out).select(*S.BOX_KEY, "split")


def compile_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines a trainer reads, with their place on the scan, label and split.

    Writes ``lines``, one set per split, and ``skipped_pages``: pages without a usable scan and why.
    """
    out = _out(spark, out_dir, "line-dataset")
    pages = rescale_boxes(spark, tables_dir)
    pages.filter(F.col("status") != "ok").select("img", "width", "height", "status").write.parquet(f"{out}/skipped_pages")
    lines = T.compile_dataset(_best_per_box(spark, tables_dir), pages, S.BOX_KEY)
    T.write_splits(lines, f"{out}/lines")
    return spark.read.schema(lines.schema).parquet(f"{out}/lines").select(*lines.columns)


def _normalized(spark, tables_dir):
    best = _best_per_box(spark, tables_dir)
    return best.select(*S.BOX_KEY, T.normalize_label(F.col("srcText")).alias("label"))


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels normalised as the trainer does: NFD and collapsed whitespace."""
    return _normalized(spark, tables_dir)


def new_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label characters the base print model lacks, with counts."""
    alphabet = load_table(spark, tables_dir, "model_alphabet").filter(F.col("model") == "print-base")
    return T.new_characters(_normalized(spark, tables_dir), alphabet)


# ---- exports -----------------------------------------------------------------------


_FIRST_ROUND = "print/"


def _first_round(spark, tables_dir):
    return _scored(spark, tables_dir).filter(F.col("id").startswith(_FIRST_ROUND))


def _out(spark, out_dir, purpose):
    from linealign.session import new_work_dir

    return out_dir or new_work_dir(spark, purpose)


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, purpose: str) -> DataFrame:
    """Write a job's result to ``out_dir``, or to a new folder, and read it from there."""
    path = _out(spark, out_dir, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _scans(spark, tables_dir, scale):
    return _image_files(spark, tables_dir) if scale else None


def export_training_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, base: str = "",
                          scale: bool = False) -> DataFrame:
    """First-round scored lines as new ALTO training pages, best label per line box.

    With ``scale``, coordinates are mapped onto each page's scan and pages whose scan
    cannot be read are skipped.
    """
    pages = EX.training_pages(_first_round(spark, tables_dir))
    return EX.write_training_pages(pages, _out(spark, out_dir, "training-pages"), base, _scans(spark, tables_dir, scale))


def export_training_pages_capped(spark: SparkSession, tables_dir: str, out_dir: str | None = None, base: str = "",
                                 scale: bool = False) -> DataFrame:
    """As the first-round export, with at most the best 1000 lines per book."""
    pages = EX.training_pages(_first_round(spark, tables_dir), n=1000)
    return EX.write_training_pages(pages, _out(spark, out_dir, "training-pages-capped"), base, _scans(spark, tables_dir, scale))


def export_union_training_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, base: str = "",
                                scale: bool = False) -> DataFrame:
    """Scored lines of all rounds merged and exported as ALTO training pages."""
    pages = EX.training_pages(_scored(spark, tables_dir))
    return EX.write_training_pages(pages, _out(spark, out_dir, "training-pages-union"), base, _scans(spark, tables_dir, scale))


def export_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total lines and written lines of the first-round export, without writing files."""
    return EX.export_totals(EX.page_summary(EX.training_pages(_first_round(spark, tables_dir))))


def training_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The list of training pages written by the all-rounds export."""
    out = _out(spark, out_dir, "training-pages-union")
    export_union_training_pages(spark, tables_dir, out)
    return EX.read_manifest(spark, out)


def export_patched_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Original OCR files patched with the winning labels of their lines."""
    patches = EX.file_patches(_scored(spark, tables_dir))
    files = load_table(spark, tables_dir, "alto_files")
    return EX.write_patched_pages(patches, files, _out(spark, out_dir, "patched-pages"))


def apply_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each line of each patched OCR file, the label it receives, or none."""
    from linealign.session import cut_lineage

    # used twice: to pick the files to parse and to look up their labels
    patches = cut_lineage(EX.file_patches(_scored(spark, tables_dir)))
    files = load_table(spark, tables_dir, "alto_files")
    targets = files.join(patches.select(F.col("id").alias("path")), "path", "left_semi")
    words = X.alto_words(X.parse_alto_files(targets))
    return EX.apply_labels(words, patches)


# ---- label merging and streams -----------------------------------------------------


# The usual recognition rounds, in the order they are merged.
ROUNDS = ("print", "gen1-print", "gen2-print")


def _rounds(rows: DataFrame) -> list[str]:
    """The rounds that occur in the data: the usual ones in their order, then any others by name."""
    found = {row[0] for row in rows.select(S.round_key("id")).distinct().collect()}
    return [name for name in ROUNDS if name in found] + sorted(name for name in found if name and name not in ROUNDS)


def merge_round_labels(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One label per physical line, upserting the rounds in order; finished rounds are skipped on resume."""
    state = _out(spark, state_dir, "round-labels")
    scored = _scored(spark, tables_dir)
    MG.merge_rounds(spark, state, [(name, scored.filter(S.round_key("id") == name)) for name in _rounds(scored)])
    return MG.current_labels(spark, state)


def _listing_stream(spark: SparkSession, landing_dir: str, fmt: str) -> DataFrame:
    """A streaming file listing: Parquet rows of a listing table, or the ALTO files themselves.

    With ``fmt="binaryFile"`` every ``*.xml`` under ``landing_dir`` is one row and
    ``path`` is made relative to ``landing_dir``.
    """
    from linealign.schemas import FILE_LISTING
    from linealign.sources.files import relative_path

    if fmt == "binaryFile":
        raw = (spark.readStream.format("binaryFile").schema(FILE_LISTING).option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.xml").load(landing_dir))
        return raw.withColumn("path", relative_path(F.col("path"), landing_dir))
    return spark.readStream.schema(FILE_LISTING).format(fmt).load(landing_dir)


def stream_ocr_progress(spark: SparkSession, landing_dir: str, state_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Run the OCR progress stream over everything landed in ``landing_dir``; return the totals."""
    from linealign.streaming import progress

    state = _out(spark, state_dir, "ocr-progress")
    listing = _listing_stream(spark, landing_dir, fmt)
    query = progress.start_ocr_progress(listing.drop("content"), f"{state}/totals", f"{state}/checkpoint")
    query.awaitTermination()
    return progress.read_ocr_progress(spark, f"{state}/totals")


def stream_ingest_alto(spark: SparkSession, landing_dir: str, state_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Run the ALTO ingest stream over everything landed in ``landing_dir``; return the ingested files."""
    from linealign.streaming import ingest

    state = _out(spark, state_dir, "alto-ingest")
    listing = _listing_stream(spark, landing_dir, fmt)
    query = ingest.start_alto_ingest(listing, f"{state}/pages", f"{state}/quarantine", f"{state}/checkpoint")
    query.awaitTermination()
    docs = ingest.read_ingested(spark, f"{state}/pages")
    return docs.select("id", "text", F.size("lineIDs").cast("int").alias("n_lines"), "modificationTime")


def _alto_table(tables_dir: str) -> str:
    """The alto_files table as a pattern: a file stream takes a single file only through one."""
    return f"{tables_dir}/alto_files*.parquet"


def ocr_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR progress of all files listed in alto_files, read as a stream."""
    return stream_ocr_progress(spark, _alto_table(tables_dir))


def ingest_alto_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALTO files of alto_files, ingested as a stream."""
    return stream_ingest_alto(spark, _alto_table(tables_dir))


# ---- alignment and the whole build -------------------------------------------------


def align_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid OCR pages of alto_files aligned with the clean editions (aligned documents)."""
    pages = L.page_documents(_alto_words(spark, tables_dir))
    editions = E.usable_editions(_edition_files(spark, tables_dir))
    return AL.aligned_documents(pages, editions)


def _stages(spark: SparkSession, tables_dir: str, names: list[str], out_dir: str | None, purpose: str) -> Stages:
    inputs = files_fingerprint(spark, [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names])
    return Stages(spark, _out(spark, out_dir, purpose), inputs)


def build_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       options: B.LabelOptions = B.LabelOptions(), scale: bool = False, base: str = "") -> DataFrame:
    """Ingest, align and score each round's OCR, merge the rounds, export training pages.

    Rounds are the first path segment of the OCR files. Returns the written pages. Called again
    with the same ``out_dir``, it goes on after the last stage that was finished.
    """
    stages = _stages(spark, tables_dir, ["alto_files", "edition_files"] + ["image_files"] * scale, out_dir, "training-set")
    pages = L.page_documents(_alto_words(spark, tables_dir))
    editions = E.usable_editions(_edition_files(spark, tables_dir))
    return B.build_training_set(stages, pages, editions, options, _scans(spark, tables_dir, scale), base)


def build_print_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    options: B.LabelOptions = B.PRINT_LABELS, base: str = "") -> DataFrame:
    """Training lines for historical print from aligned documents: repaired, filtered, capped per book, scaled to the scans.

    Called again with the same ``out_dir``, it goes on after the last stage that was finished.
    """
    stages = _stages(spark, tables_dir, ["aligned_docs", "image_files"], out_dir, "print-set")
    return B.build_print_set(stages, _aligned(spark, tables_dir), _image_files(spark, tables_dir), options, base)
