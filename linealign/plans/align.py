"""Alignment of OCR pages with editions: from shared seeds to aligned documents.

1. **Seeds.** A seed is a pattern of letters with gaps, so that some seeds survive every few
   letters even where many are misread. Seeds that an edition and a page share are hits. In
   each stretch of a page the seeds that are rare in the editions count.
2. **Passages.** The hits of an edition/page pair are chained: a passage is the heaviest
   sequence of hits that ascends on both sides. It may leave out text on either side, and
   goes on there at another diagonal (edition offset minus page offset), in a new piece.
3. **Alignment.** The page's lines around each piece are aligned with the edition: global
   on the lines, free end gaps on the edition, within a band around the piece's diagonal: a
   NumPy dynamic programme for many pieces, row by row, with the horizontal-gap recurrence
   solved by a cumulative max. Real hyphens are written as U+2010 so ``-`` always means a gap.
4. **Lines.** The alignment is cut at the page's line ends; each line gets one witness per
   edition, from the passage that fits it best, ordered by matches (descending) then id.

Pages never influence each other, so a page gets the same witnesses in a small and a large
corpus. A pair's hits are bounded by the page's length times the places where the edition repeats it.

All joins are merge joins by hint. Spark estimates a table's size from the files it was read from, and a
few megabytes of compressed text become gigabytes of seeds: it would collect and broadcast them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linealign.operators.grams import char_ngrams
from linealign.session import ship_by_value

ship_by_value(__name__)

HYPHEN = "\u2010"  # a real hyphen inside an alignment
MATCH, MISMATCH, GAP = 2, -1, 2
_NEG32 = -(1 << 29)  # below any reachable score; halving it stays far from int32 overflow


SHAPE = "111010010100110111"  # letters of a seed that have to agree; the gaps let it pass over misread ones
_SPAN = len(SHAPE)
_GAP_COST = 0.01  # of each character that a chain leaves out, in hits
_PLACES = "array<struct<src_pos:int,dst_pos:int>>"


def document_seeds(docs: DataFrame) -> DataFrame:
    """``(id, ref, seed, pos)``: at every letter or digit, a hash of those of the next ones that ``SHAPE`` marks."""
    marked = [F.substring("gram", m.start() + 1, len(m[0])) for m in re.finditer("1+", SHAPE)]
    return char_ngrams(docs, _SPAN).select("id", "ref", F.xxhash64(*marked).alias("seed"), "pos")


def passage_hits(seeds: DataFrame, common: int = 100) -> DataFrame:
    """``(src, dst, src_pos, dst_pos)``: places where an edition and a page share a seed.

    Seeds with more than ``common`` places in the editions only count where a page has no rarer
    one nearby, and then the rarest do. Each stretch of a page thus keeps seeds, however
    common its text, and its hits never depend on other pages.
    """
    editions = seeds.filter(F.col("ref") == 1)
    places = editions.groupBy("seed").agg(F.count("*").alias("n"))
    known = seeds.filter(F.col("ref") == 0).join(places.hint("merge"), "seed")
    least = F.min("n").over(Window.partitionBy("id", F.floor(F.col("pos") / _SPAN)))
    chosen = known.withColumn("least", least).filter(F.col("n") <= F.greatest(F.lit(common), 2 * F.col("least")))
    return editions.select("seed", F.col("id").alias("src"), F.col("pos").alias("src_pos")).join(
        chosen.select("seed", F.col("id").alias("dst"), F.col("pos").alias("dst_pos")).hint("merge"), "seed"
    ).drop("seed")


def best_chain(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The hits, as (edition, page) offsets, of the heaviest chain that ascends on both sides.

    Each hit weighs 1 and each character left out between two hits, on either side, costs
    ``_GAP_COST``. A Fenwick tree over the page offsets holds the best chain that ends before each.
    """
    order = sorted(hits, key=lambda hit: (hit[0], -hit[1]))  # hits at one place of the edition can't follow each other
    ranks = {pos: rank for rank, pos in enumerate(sorted({pos for _, pos in hits}), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    before, best, end = [-1] * len(order), 0.0, -1
    for i, (src, dst) in enumerate(order):
        way = _GAP_COST * (src + dst)
        found, rank = (way, -1), ranks[dst] - 1  # a new chain
        while rank:
            found = max(found, tree[rank])
            rank &= rank - 1
        score, before[i] = found[0] - way + 1, found[1]
        if score > best:
            best, end = score, i
        rank = ranks[dst]
        while rank < len(tree):
            tree[rank] = max(tree[rank], (score + way, i))
            rank += rank & -rank
    chain = []
    while end >= 0:
        chain.append(order[end])
        end = before[end]
    return chain[::-1]


def find_passages(hits: list[tuple[int, int]], band: int, min_letters: int) -> list[list[list[tuple[int, int]]]]:
    """The chains of a pair, heaviest first, each cut into pieces that stay within ``band`` diagonals.

    Each stretch of the page belongs to one chain, so text that the edition repeats goes
    where its surroundings are.
    """
    found = []
    while hits:
        chain = best_chain(hits)
        steps = [min(b[1] - a[1], _SPAN) for a, b in zip(chain, chain[1:])]
        if sum(steps) + _SPAN < min_letters:
            break
        pieces: list[list[tuple[int, int]]] = []
        for src, dst in chain:
            if not pieces or abs(src - dst - (pieces[-1][0][0] - pieces[-1][0][1])) > band // 2:
                pieces.append([])
            pieces[-1].append((src, dst))
        found.append(pieces)
        hits = [hit for hit in hits if not chain[0][1] - _SPAN < hit[1] < chain[-1][1] + _SPAN]
    return found


_PIECES = pa.schema([("src", pa.string()), ("dst", pa.string()), ("passage", pa.int32()), ("src_begin", pa.int32()), ("src_end", pa.int32()),
                     ("dst_begin", pa.int32()), ("dst_end", pa.int32()), ("diag", pa.int32()), ("n_hits", pa.int32())])


def chain_passages(hits: DataFrame, band: int = 50, min_letters: int = 30) -> DataFrame:
    """All passages of each pair, in pieces: ``src, dst, passage, src_begin, src_end, dst_begin, dst_end, diag, n_hits``.

    A passage is a chain of hits in the same order on both sides. Where one side leaves out or
    adds text it goes on at another diagonal, as a new piece. Passages whose hits cover
    fewer than ``min_letters`` characters of the page are left out.
    """

    def run(batches):
        for batch in batches:
            out = {name: [] for name in _PIECES.names}
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]  # the hits of one pair are many
                places = [(hit["src_pos"], hit["dst_pos"]) for hit in row["hits"]]
                for passage, pieces in enumerate(find_passages(places, band, min_letters)):
                    for piece in pieces:
                        (src_begin, dst_begin), (src_end, dst_end) = piece[0], piece[-1]
                        diag = sorted(src - dst for src, dst in piece)[len(piece) // 2]
                        values = (row["src"], row["dst"], passage, src_begin, src_end, dst_begin, dst_end, diag, len(piece))
                        for name, value in zip(_PIECES.names, values):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_PIECES)

    covered = F.max("dst_pos") - F.min("dst_pos") + _SPAN
    pairs = hits.groupBy("src", "dst").agg(F.collect_list(F.struct("src_pos", "dst_pos")).cast(_PLACES).alias("hits"), covered.alias("covered"))
    return pairs.filter(F.col("covered") >= min_letters).drop("covered").mapInArrow(run, from_arrow_schema(_PIECES))


_FILLER = 0xE000  # pads the edition so every OCR character has a column within the band
_GROUP = 64  # pairs aligned together in one vectorised pass
_ROWS = 4096  # rows whose moves are held at once
_PASSAGES = 512  # aligned before their lines leave Python


def banded_alignment(ocr: str, edition: str, offset: int, width: int) -> tuple[str, str]:
    """Align all of ``ocr`` with part of ``edition`` near diagonal ``offset`` (edition index minus OCR index).

    Returns ``(edition side, OCR side)`` of equal length with ``-`` for gaps. Gaps at
    either end of the edition are free; the band holds ``2 * width + 1`` diagonals.
    """
    return banded_alignments([(ocr, edition, offset)], width)[0]


def banded_alignments(items: list[tuple[str, str, int]], width: int) -> list[tuple[str, str]]:
    """Align many ``(ocr, edition, offset)`` triples; pairs of similar length share each pass.

    The edition is padded with a filler that never matches, so a path through the
    band always exists; filler columns become gaps on the edition side.
    """
    results: list = [None] * len(items)
    order = sorted(range(len(items)), key=lambda t: len(items[t][0]))
    for first in range(0, len(order), _GROUP):
        group = order[first:first + _GROUP]
        for t, sides in zip(group, _Band([items[t] for t in group], width).align()):
            results[t] = sides
    return results


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


class _Band:
    """Banded alignment of a group of pairs, one row of every pair per vectorised step.

    The way back needs the move into every cell. They are held for ``_ROWS`` rows at a time:
    the first pass keeps the scores at every such distance, and the way back computes
    the moves between two of them again. Memory thus hardly grows with the length of the text.
    """

    def __init__(self, items: list[tuple[str, str, int]], width: int):
        self.lengths = np.array([len(ocr) for ocr, _, _ in items])
        n = int(self.lengths.max())
        self.ocr = np.full((len(items), max(n, 1)), 0xFFFFFFFF, np.uint32)
        # the padded edition starts at the band's first column of row 0
        self.cells = 2 * width + 1
        self.edition = np.full((len(items), n + self.cells + 1), _FILLER, np.uint32)
        for p, (ocr, edition, offset) in enumerate(items):
            self.ocr[p, :len(ocr)] = _codes(ocr)
            begin = offset - width
            part = _codes(edition[max(begin, 0):max(begin + self.edition.shape[1], 0)])
            self.edition[p, max(-begin, 0):][:len(part)] = part
        self.ramp = (GAP * np.arange(self.cells)).astype(np.int32)
        self.pad = np.full((len(items), 1), _NEG32, np.int32)

    def _rows(self, score: np.ndarray, first: int, last: int, moves: np.ndarray | None = None) -> np.ndarray:
        """The scores of row ``last``, from those of row ``first``; ``moves`` gets the moves of the rows between."""
        for i in range(first + 1, last + 1):
            # cell k of row i stands after column i + k of the padded edition
            same = self.edition[:, i - 1:i - 1 + self.cells] == self.ocr[:, i - 1:i]
            diag = score + np.where(same, np.int32(MATCH), np.int32(MISMATCH))
            up = np.concatenate([score[:, 1:], self.pad], axis=1) - np.int32(GAP)
            best = np.maximum(diag, up)
            row = np.maximum.accumulate(best + self.ramp, axis=1) - self.ramp
            if moves is not None:
                moves[i - first - 1] = np.where(row > best, np.uint8(3), np.where(diag >= up, np.uint8(1), np.uint8(2)))
            ended = self.lengths < i
            score = np.where(ended[:, None], score, row) if ended.any() else row
        return score

    def align(self) -> list[tuple[str, str]]:
        n, pairs = int(self.lengths.max()), np.arange(len(self.lengths))
        starts = list(range(0, n, _ROWS)) or [0]
        scores = [np.zeros((len(pairs), self.cells), np.int32)]
        moves = np.empty((min(n, _ROWS), len(pairs), self.cells), np.uint8)
        for first, last in zip(starts, [*starts[1:], n]):
            scores.append(self._rows(scores[-1], first, last, moves if last == n else None))
        cell, row, path = scores.pop().argmax(axis=1), self.lengths.copy(), []
        ends = row + cell
        for first in reversed(starts):
            start = scores.pop()
            if first != starts[-1]:
                self._rows(start, first, first + _ROWS, moves)
            steps = []
            while (active := row > first).any():
                step = np.where(active, moves[np.maximum(row - first - 1, 0), pairs, cell], np.uint8(0))
                steps.append(step)
                row = row - ((step == 1) | (step == 2))
                cell = cell + (step == 2) - (step == 3)
            path.append(np.array(steps[::-1], np.uint8).reshape(-1, len(pairs)))
        way = np.concatenate(path[::-1])
        return [self._sides(p, way[way[:, p] > 0, p], int(ends[p])) for p in pairs]

    def _sides(self, pair: int, path: np.ndarray, end: int) -> tuple[str, str]:
        """Both sides of an alignment from its moves; ``end`` is the last column of the padded edition."""
        src, dst = (np.full(len(path), ord("-"), np.uint32) for _ in range(2))
        dst[path != 3] = self.ocr[pair, :self.lengths[pair]]
        src[path != 2] = self.edition[pair, end - int((path != 2).sum()):end]
        src[src == _FILLER] = ord("-")
        kept = (src != ord("-")) | (dst != ord("-"))
        return tuple(side[kept].tobytes().decode("utf-32-le") for side in (src, dst))


def cut_lines(src_alg: str, dst_alg: str) -> list[tuple[int, str, str, int]]:
    """Per OCR line: ``(begin, alg, alg2, matches)``; a line ends after its newline column."""
    src, dst = (np.frombuffer(side.encode("utf-32-le"), np.uint32) for side in (src_alg, dst_alg))
    ends = np.flatnonzero(dst == ord("\n")) + 1
    edges = np.r_[0, ends]
    offsets = np.r_[0, np.cumsum(dst != ord("-"))][edges].tolist()
    matches = np.diff(np.r_[0, np.cumsum((src == dst) & (src != ord("-")))][edges]).tolist()
    edges = edges.tolist()
    return [(begin, src_alg[i:j], dst_alg[i:j], n) for begin, i, j, n in zip(offsets, edges, edges[1:], matches)]


_LINE_SCHEMA = pa.schema([("dst", pa.string()), ("src", pa.string()), ("begin", pa.int32()),
                          ("alg", pa.string()), ("alg2", pa.string()), ("matches", pa.int32())])


def _align_batches(width: int):
    def run(batches):
        for part in (batch.slice(first, _PASSAGES) for batch in batches for first in range(0, batch.num_rows, _PASSAGES)):
            rows = [r for r in part.to_pylist() if r["lines"]]
            items = [(r["lines"].replace("-", HYPHEN), (r["slice"] or "").replace("-", HYPHEN), r["offset"]) for r in rows]
            out = {name: [] for name in _LINE_SCHEMA.names}
            for row, (s, d) in zip(rows, banded_alignments(items, width)):
                for begin, alg, alg2, matches in cut_lines(s, d):
                    for name, value in zip(_LINE_SCHEMA.names, (row["dst"], row["src"], row["start"] + begin, alg, alg2, matches)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_LINE_SCHEMA)

    return run


def align_passages(passages: DataFrame, docs: DataFrame, width: int = 64, reach: int = 200) -> DataFrame:
    """Aligned OCR lines ``(dst, src, begin, alg, alg2, matches)`` of every passage.

    Only the page's lines within ``reach`` characters of the passage are aligned, and only
    the slice of the edition they can reach is sent to Python. Lines near two passages of a
    pair occur once for each.
    """
    pages = docs.filter(F.col("ref") == 0).select(F.col("id").alias("dst"), F.col("text").alias("page_text"))
    eds = docs.filter(F.col("ref") == 1).select(F.col("id").alias("src"), F.col("text").alias("ed_text"))
    near = passages.join(pages.hint("merge"), "dst").withColumn("_from", F.greatest(F.col("dst_begin") - reach, F.lit(0)))
    near = near.withColumn(
        "start", F.expr(r"_from - length(substring_index(substring(page_text, 1, _from), '\n', -1))")
    ).withColumn(
        "stop", F.expr(rf"coalesce(nullif(locate('\n', page_text, dst_end + {reach}), 0), length(page_text))")
    ).select("dst", "src", "diag", "start", "stop", F.expr("substring(page_text, start + 1, stop - start)").alias("lines"))
    first = F.greatest(F.col("diag") + F.col("start") - width, F.lit(0))
    last = F.col("diag") + F.col("stop") + width
    job = near.join(eds.hint("merge"), "src").select(
        "dst", "src", "start", "lines",
        F.substring("ed_text", (first + 1).cast("int"), (last - first).cast("int")).alias("slice"),
        (F.col("diag") + F.col("start") - first).cast("int").alias("offset"),
    )
    # Pairs of one hot edition would otherwise share the task of the join's last
    # shuffle; spread them by pair, with an explicit count so the Python work is not
    # coalesced into a few tasks.
    spark = passages.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    job = job.repartition(n, "dst", "src", "start")
    return job.mapInArrow(_align_batches(width), "dst string, src string, begin int, alg string, alg2 string, matches int")


def docwise_alignments(aligned_lines: DataFrame, page_docs: DataFrame) -> DataFrame:
    """Aligned documents: each page document with ``lines[]{begin, text, wits[]}``.

    Every line of the page is listed, with or without witnesses. An edition that aligns with
    a line in several passages is listed once, with the most matches.
    """
    spans = F.transform("lineIDs", lambda s: F.struct(s["start"].alias("begin"), s["length"].alias("length")))
    lines = page_docs.select("id", F.inline(spans))
    best = F.max(F.struct("matches", "alg", "alg2")).alias("best")
    one_each = aligned_lines.withColumnRenamed("dst", "id").repartition("id").groupBy("id", "begin", "src").agg(best)
    wits = one_each.select("id", "begin", "src", "best.*").groupBy("id", "begin").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("matches")).alias("k"), F.col("src").alias("id"), "matches", "alg", "alg2"))).alias("w")
    )
    texts = page_docs.select("id", "text")
    per_line = lines.join(wits.hint("merge"), ["id", "begin"], "left").join(texts.hint("merge"), "id").select(
        "id", "begin",
        F.struct(
            F.col("begin"),
            F.substring("text", (F.col("begin") + 1).cast("int"), F.col("length")).alias("text"),
            F.coalesce(F.transform("w", lambda x: F.struct(x["id"].alias("id"), x["matches"].alias("matches"),
                                                             x["alg"].alias("alg"), x["alg2"].alias("alg2"))),
                       F.array().cast("array<struct<id:string,matches:int,alg:string,alg2:string>>")).alias("wits"),
        ).alias("line"),
    )
    grouped = per_line.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("begin", "line"))).alias("l"))
    return page_docs.join(grouped.hint("merge"), "id", "left").select(
        "id", F.lit(0).alias("ref"), "text", "lineIDs", "pages",
        F.coalesce(F.transform("l", lambda x: x["line"]), F.array().cast(
            "array<struct<begin:int,text:string,wits:array<struct<id:string,matches:int,alg:string,alg2:string>>>>")).alias("lines"),
    )


def _as_docs(page_docs: DataFrame | None, editions: DataFrame | None) -> DataFrame:
    parts = []
    if page_docs is not None:
        parts.append(page_docs.select("id", F.lit(0).alias("ref"), "text"))
    if editions is not None:
        parts.append(editions.select("id", F.lit(1).alias("ref"), "text"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def edition_seeds(editions: DataFrame) -> DataFrame:
    """The editions' seeds, to reuse when several batches of pages are aligned."""
    from linealign.session import cut_lineage

    return cut_lineage(document_seeds(_as_docs(None, editions)))


def aligned_documents(page_docs: DataFrame, editions: DataFrame, min_letters: int = 30, common: int = 100,
                      band: int = 50, width: int = 64, seeds_of_editions: DataFrame | None = None) -> DataFrame:
    """OCR page documents aligned with clean editions, ready for scoring.

    ``seeds_of_editions`` (from ``edition_seeds``) saves cutting the editions again when
    pages are aligned in several batches, such as recognition rounds.
    """
    from linealign.session import cut_lineage

    # the page documents feed both the seeds and the final per-line assembly
    page_docs = cut_lineage(page_docs)
    docs = cut_lineage(_as_docs(page_docs, editions))
    if seeds_of_editions is None:
        seeds_of_editions = edition_seeds(editions)
    seeds = document_seeds(docs.filter(F.col("ref") == 0)).unionByName(seeds_of_editions)
    passages = cut_lineage(chain_passages(passage_hits(seeds, common), band, min_letters))
    lines = cut_lineage(align_passages(passages, docs, width))
    return docwise_alignments(lines, page_docs)
