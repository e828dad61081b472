"""Scoring text with a hashed maximum-entropy language model.

The probability of a word given the words before it is factored: first its class, then the
word within the class. Both are softmax choices among ``WIDTH`` outcomes, whose logits are sums
of weight rows. Rows belong to features of the context: the last word, the last two, and
single words further back with the ones between skipped. A hash maps features to a table of
fixed size, which is all that is sent to a task, however large the corpus.

The most frequent words are grouped by their endings. All others fall into ``OPEN`` classes, also by
ending, in which a word's share is its count, so nothing limits the vocabulary.

The weights are learnt by gradient updates. Every partition sums the slopes of all weights over its
documents, Spark adds them up, and the next round starts from the new weights. Each document
belongs to one round, so its slopes come from weights that have not seen it. The first round takes half of
the documents: its weights are zero, and slopes then follow from counts alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linealign.llm.batches import map_columns, map_groups, stored
from linealign.session import ship_by_value

ship_by_value(__name__)

WIDTH = 64  # classes, and words in a class of frequent words
OPEN = 16  # classes of all other words
ROWS = 1 << 14  # hashed rows of each kind of feature
LEXICON = 1 << 17  # most frequent words whose counts are sent to every task; the others' are joined
_KINDS = 4
_FREQUENT = (WIDTH - OPEN) * WIDTH
_END = b""  # ends every text; no word is empty
_SMOOTH = 0.1  # added to every count
_STEP = 0.5  # the longest step of a weight in a round
_PARTS = 8  # of the documents; the first round takes half of them, each other round one
_EVENTS = 512  # choices weighed at once
_SHARE = 1 << 21  # tokens that make a table of their own worth sending
_AT_ONCE = 300_000  # characters tokenised together, or a single longer text
_BLOCK = 512  # rows of counts that travel together
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 / golden ratio, spreads the bits of a product


@dataclass
class Model:
    """Counts of the training tokens and the weights; what it holds does not grow with the corpus."""

    tokens: int = 0
    distinct: int = 0
    counts: dict[bytes, int] = field(default_factory=dict)  # of the lexicon
    codes: dict[bytes, int] = field(default_factory=dict)  # class * WIDTH + place of the frequent words
    open_size: np.ndarray = field(default_factory=lambda: np.full(OPEN, _SMOOTH))  # smoothed tokens of the open classes
    first: np.ndarray = field(default_factory=lambda: np.linspace(0, ROWS, WIDTH + 2).astype(np.int64))
    shares: np.ndarray = field(default_factory=lambda: np.full((WIDTH + 1, WIDTH), -np.log(WIDTH), np.float32))
    weights: np.ndarray | None = field(default_factory=lambda: np.zeros((_KINDS * ROWS, WIDTH), np.float32))


def _ending(word: bytes) -> int:
    """The open class of a word."""
    return crc32(word[-2:]) % OPEN


def _tokens(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, list[bytes], np.ndarray]]:
    """Portions of the texts as (which texts, token numbers, the distinct tokens, tokens in each text)."""
    ends = np.cumsum([len(text or "") for text in texts])
    begin, empty, space = 0, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, _AT_ONCE + (ends[begin - 1] if begin else 0), "right")))
        some = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts[begin:end], pa.large_string()), "")))
        # the space at the end is followed by an empty token, the end of the text
        spaced = pc.if_else(pc.equal(some, empty), some, pc.binary_join_element_wise(some, empty, space))
        split = pc.ascii_split_whitespace(spaced)
        coded = split.flatten().cast(pa.large_binary()).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        yield slice(begin, end), coded.indices.to_numpy(), words, pc.list_value_length(split).to_numpy()
        begin = end


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two numbers in their order."""
    out = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (out ^ (out >> np.uint64(32))) * _MIX


def _choices(model: Model, numbers: np.ndarray, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the model chooses in some texts: what is given (0, or the class + 1), weight rows, outcome and token."""
    codes = np.array([model.codes.get(word, -1 - _ending(word)) for word in words], np.int64)[numbers]
    names = np.array([crc32(word) for word in words], np.uint64)[numbers]
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    nothing = np.uint64(1)
    one, two, three = (np.where(place >= k, np.roll(names, k), nothing) for k in (1, 2, 3))
    inner = np.flatnonzero(codes >= 0)
    classes = np.where(codes >= 0, codes // WIDTH, WIDTH + codes)
    given = np.r_[np.zeros(len(codes), np.int64), classes[inner] + 1]
    first, size = model.first[given], np.diff(model.first)[given].astype(np.uint64)
    rows = np.empty((_KINDS, len(given)), np.int64)
    for kind, context in enumerate((one, two, three, _mixed(one, two))):
        spread = _mixed(context, np.uint64(kind)[None]) >> np.uint64(16)
        rows[kind] = kind * ROWS + first + (np.r_[spread, spread[inner]] % size).astype(np.int64)
    return given, rows, np.r_[classes, codes[inner] % WIDTH], np.r_[np.arange(len(codes)), inner]


def _batches(choices: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    for i in range(0, len(choices[0]), _EVENTS):
        yield tuple(part[..., i:i + _EVENTS] for part in choices)


def _logits(model: Model, weights: np.ndarray, given: np.ndarray, rows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The logits of all outcomes of a batch of choices, written to ``room``."""
    logits, more = room[:, :len(given)]
    np.take(model.shares, given, axis=0, out=logits, mode="clip")  # other modes copy the result once more
    for one in rows:
        logits += np.take(weights, one, axis=0, out=more, mode="clip")
    return logits


def _room() -> np.ndarray:
    return np.empty((2, _EVENTS, WIDTH), np.float32)


def _log_probabilities(model: Model, weights: np.ndarray, choices: tuple[np.ndarray, ...]) -> np.ndarray:
    """The natural logarithm of the probability of each outcome."""
    out, room = [], _room()
    for given, rows, outcomes, _ in _batches(choices):
        logits = _logits(model, weights, given, rows, room)
        chosen = logits[np.arange(len(given)), outcomes]
        out.append(chosen - np.log(np.exp(logits, out=logits).sum(axis=1)))
    return np.concatenate(out)


@contextmanager
def _sent(docs: DataFrame, table: np.ndarray) -> Iterator[Broadcast]:
    """A table of fixed size that all tasks can read, for as long as it is needed."""
    sent = docs.sparkSession.sparkContext.broadcast(table)
    try:
        yield sent
    finally:
        sent.destroy()


def _summed(docs: DataFrame, tokens: int, add: Callable, kind: type) -> np.ndarray:
    """A table with a number for each weight, to which ``add`` adds what the tokens of some texts give.

    Every task fills a table of its own, and Spark adds them up. With about ``tokens`` tokens in all
    texts, there are as many tables as that is worth, so what is shuffled follows the size of the texts.
    """
    schema = "block int, sums binary"
    size, arrow = _KINDS * ROWS * WIDTH, to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, kind)
        for batch in batches:
            for portion in _tokens(batch["text"].to_pylist()):
                add(table, *portion[1:])
        blocks = table.reshape(-1, _BLOCK * WIDTH)
        used = np.flatnonzero(blocks.any(axis=1)).tolist()
        yield pa.RecordBatch.from_pydict({"block": used, "sums": [blocks[i].tobytes() for i in used]}, schema=arrow)

    def total(table: pa.Table, starts: np.ndarray) -> dict[str, list]:
        parts = table["sums"].to_pylist()
        sums = [sum(np.frombuffer(one, kind) for one in parts[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
        return {"block": table["block"].to_numpy()[starts[:-1]].tolist(), "sums": sums}

    # each task emits a table of fixed size, so small partitions are taken together
    tasks = max(1, min(docs.sparkSession.sparkContext.defaultParallelism, tokens // _SHARE))
    tables = docs.select("text").coalesce(tasks).mapInArrow(run, schema)
    out = np.zeros((size // (_BLOCK * WIDTH), _BLOCK * WIDTH), np.float32)
    for row in map_groups(tables, "block", total, schema).toLocalIterator():
        out[row["block"]] = np.frombuffer(row["sums"], kind)
    return out.reshape(-1, WIDTH)


def _first_slopes(docs: DataFrame, model: Model) -> np.ndarray:
    """The slopes at weights of zero, where every outcome is expected as often as usual."""
    model = replace(model, counts={}, weights=None)  # tasks need neither

    def add(table: np.ndarray, *tokens) -> None:
        _, rows, outcomes, _ = _choices(model, *tokens)
        np.add.at(table, (rows * WIDTH + outcomes).ravel(), 1)

    followers = _summed(docs, model.tokens // 2, add, np.int64)
    given = np.tile(np.repeat(np.arange(WIDTH + 1), np.diff(model.first)), _KINDS)
    return followers - followers.sum(axis=1, keepdims=True) * np.exp(model.shares)[given]


def _slopes(docs: DataFrame, model: Model, sent: Broadcast) -> np.ndarray:
    """The derivative of the log-likelihood by every weight, at the weights in ``sent``.

    It is how often an outcome followed a feature, less how often the model expected it to.
    """
    model = replace(model, counts={}, weights=None)

    def add(table: np.ndarray, *tokens) -> None:
        room, pairs = _room(), table.view(np.complex64)  # adds two neighbours at once
        for given, rows, outcomes, _ in _batches(_choices(model, *tokens)):
            shares = np.exp(_logits(model, sent.value, given, rows, room), out=room[0, :len(given)])
            shares *= -1 / shares.sum(axis=1, keepdims=True)
            shares[np.arange(len(given)), outcomes] += 1
            for one in rows:
                places = one[:, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
                np.add.at(pairs, places.ravel(), shares.reshape(-1).view(np.complex64))

    return _summed(docs, model.tokens // _PARTS, add, np.float32)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` for every distinct token of all texts; the empty one ends each text."""

    def count(texts: list) -> dict[str, list]:
        out: dict[str, list] = {"word": [], "n": []}
        for _, numbers, words, _ in _tokens(texts):
            out["word"] += words
            out["n"] += np.bincount(numbers, minlength=len(words)).tolist()
        return out

    return map_columns(docs, ["text"], count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Model:
    """A model with the counts, the classes and their shares, but no weights yet."""
    ending = F.expr(f"cast(crc32(substring(word, -2, 2)) % {OPEN} as int)")
    model, open_tokens, open_distinct = Model(), np.zeros(OPEN), np.zeros(OPEN)
    for number, tokens, distinct in counts.groupBy(ending).agg(F.sum("n"), F.count("*")).collect():
        open_tokens[number], open_distinct[number] = tokens, distinct
    model.tokens, model.distinct = int(open_tokens.sum()), int(open_distinct.sum())
    top = counts.orderBy(F.desc("n"), "word").limit(LEXICON).toArrow()
    words, numbers = top["word"].to_pylist(), top["n"].to_pylist()
    model.counts = dict(zip(words, numbers))
    frequent = sorted(words[:_FREQUENT], key=lambda word: word[::-1])
    model.codes = {word: i for i, word in enumerate(frequent)}
    inner = np.zeros((WIDTH - OPEN) * WIDTH)
    for i, word in enumerate(frequent):
        inner[i] = model.counts[word]
        open_tokens[_ending(word)] -= inner[i]
        open_distinct[_ending(word)] -= 1
    model.open_size = open_tokens + _SMOOTH * (open_distinct + 1)
    inner = inner.reshape(-1, WIDTH)
    shares = np.ones((WIDTH + 1, WIDTH))
    shares[0] = np.r_[inner.sum(axis=1), open_tokens[::-1]] + _SMOOTH  # open classes are numbered from the end
    shares[1:len(inner) + 1] = inner + 1e-9
    model.shares = np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)
    # every class gets rows in proportion to its tokens
    sizes = np.r_[model.tokens, inner.sum(axis=1), np.zeros(OPEN)] + 1
    model.first = np.r_[0, np.cumsum(1 + (sizes / sizes.sum() * (ROWS - WIDTH - 1)).astype(np.int64))]
    model.first[-1] = ROWS
    return model


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Train on all documents; the model, and the table of all token counts that goes with it."""
    counts = stored(count_tokens(docs), "token-counts")
    model = _vocabulary(counts)
    part, half = F.pmod(F.xxhash64("text"), F.lit(_PARTS)), _PARTS // 2
    slopes = _first_slopes(docs.where(part < half), model) / half
    steepness = np.zeros_like(slopes)
    for number in range(half, _PARTS + 1):
        # a weight whose slopes were steep so far moves less
        steepness += slopes * slopes
        model.weights += _STEP * slopes / np.sqrt(steepness + 1)
        if number < _PARTS:
            with _sent(docs, model.weights) as sent:
                slopes = _slopes(docs.where(part == number), model, sent)
    return model, counts


def score_documents(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """How likely every text is, as a decimal logarithm, by the model and by the counts of its words alone.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those that occur in the
    training documents. ``base_score`` gives every word its smoothed share of the training tokens. A null
    text counts as empty. Repeated rows each get a score. Without any training documents all
    words are unknown.
    """
    weights, model = model.weights, replace(model, weights=None)
    known_size, sizes = model.tokens + _SMOOTH * (model.distinct + 1), np.log10(model.open_size)

    def score(rows: list, doc_ids: list, texts: list) -> dict[str, list]:
        out: dict[str, list] = {"row": rows, "doc_id": doc_ids, "n_tokens": [], "n_known": [], "base": [], "model": [], "rare": []}
        for which, numbers, words, lengths in _tokens(texts):
            choices = _choices(model, numbers, words, lengths)
            chosen = np.bincount(choices[3], _log_probabilities(model, sent.value, choices), len(numbers)) / np.log(10)
            found = np.array([model.counts.get(word, -1) for word in words])
            # a rare word's count is joined later; here it only gets its divisor
            shares = np.where(found < 0, 0, np.log10(np.maximum(found, 0) + _SMOOTH))
            inner = shares - sizes[[_ending(word) for word in words]]
            inner[[word in model.codes for word in words]] = 0
            starts = np.cumsum(lengths) - lengths
            out["n_tokens"] += lengths.tolist()
            out["n_known"] += np.add.reduceat(found[numbers] > 0, starts, dtype=np.int64).tolist()
            out["base"] += np.add.reduceat((shares - np.log10(known_size))[numbers], starts).tolist()
            out["model"] += np.add.reduceat(chosen + inner[numbers], starts).tolist()
            rare = np.flatnonzero(found[numbers] < 0)
            edges = np.searchsorted(rare, np.r_[starts, len(numbers)]).tolist()
            names = [words[i] for i in numbers[rare].tolist()]
            out["rare"] += [names[a:b] for a, b in zip(edges, edges[1:])]
        return out

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, model double, rare array<binary>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    with _sent(docs, weights) as sent:
        found = stored(map_columns(rows, ["row", "doc_id", "text"], score, schema), "scores")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + _SMOOTH)).alias("more"), F.count("n").alias("known")
    )
    more = F.coalesce("more", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
