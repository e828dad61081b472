"""Finding secrets in text: fixed formats, and random-looking strings by character models.

Credentials with a known shape are found by patterns. Other keys are random strings, which
two character Markov models tell from ordinary identifiers: one is trained on samples of
random strings, the other on words and identifiers of the corpus. A string of any length
counts as a secret if it is much likelier under the first.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import map_columns, sample_per_value

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(?:(?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]+")
_IN_IDENTIFIER = np.array([bool(_IDENTIFIER.match(chr(code))) for code in range(128)])
_LONG = 20  # no access key or hexadecimal string that counts is shorter
# A shorter string with this log-likelihood ratio in all is a secret. Of random strings of 16 letters and digits 99.6 %
# reach it, of 12 characters 96 %; of 19710 different words and identifiers of program code none did.
_SURE = 20.0
_VARIED = 6  # different letters and digits, which ruled lines and placeholders do not have
_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef", string.ascii_uppercase + string.digits)
_SPANS = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"


def random_strings(n: int, seed: int = 7) -> list[str]:
    """Samples of random strings over the alphabets that keys are written in."""
    draw = random.Random(seed)
    return ["".join(draw.choices(_ALPHABETS[i % len(_ALPHABETS)], k=draw.randint(20, 64))) for i in range(n)]


class LikelihoodRatio:
    """Two first-order character models over ASCII; ``strings`` gives the log-likelihood ratio of each string in a text."""

    def __init__(self, secrets: Iterable[str], ordinary: Iterable[str]):
        self.table = self._log_steps(secrets) - self._log_steps(ordinary)

    @staticmethod
    def _log_steps(samples: Iterable[str]) -> np.ndarray:
        """Smoothed log-probabilities of each character after each other; a sample may hold several strings, one a line."""
        counts = np.full((128, 128), 0.1)
        for sample in samples:
            codes = np.frombuffer(sample.encode("ascii", "replace"), np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        counts[:, ord("\n")] = counts[ord("\n")] = 0.1
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def strings(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and summed log-likelihood ratio of every run of letters, digits and ``+/_=-``."""
        codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[False, _IN_IDENTIFIER[codes], False]))
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[0.0, np.cumsum(self.table[codes[:-1], codes[1:]])]
        return starts, ends, sums[ends - 1] - sums[starts]


def fit_models(docs: DataFrame, sample_rows: int = 2000) -> LikelihoodRatio:
    """Train both models: random strings against the words and identifiers of about ``sample_rows`` documents.

    Long strings with a digit are left out of the ordinary samples, as they may be secrets
    themselves.
    """

    def ordinary(text: str) -> str:
        words = _IDENTIFIER.findall(text)
        return "\n".join(w for w in words if len(w) > 3 and (len(w) < _LONG or not any(map(str.isdigit, w))))

    chosen = sample_per_value(docs.select("doc_id", "text", F.lit(0).alias("all")), "all", "doc_id", sample_rows)
    return LikelihoodRatio(random_strings(4000), (ordinary(row["text"] or "") for row in chosen.toLocalIterator()))


def find_secrets(text: str, models: LikelihoodRatio, threshold: float = 0.5) -> list[tuple[int, int, int]]:
    """The spans of secrets in a text as (start, number of the kind, end), in order.

    ``threshold`` is the mean ratio of a step from which long strings count; of shorter ones the
    sum decides.
    """
    found = []
    if any(map(text.lower().__contains__, _KEYWORDS)):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if max(map(len, text.split()), default=0) >= _LONG:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = sorted(found)
    starts, ends, ratios = models.strings(text)
    lengths = ends - starts
    for i in np.flatnonzero(ratios >= np.where(lengths >= _LONG, threshold * (lengths - 1), _SURE)).tolist():
        first, last = int(starts[i]), int(ends[i])
        one = text[first:last]
        if (len(one) < _LONG or not any(map(str.isdigit, one))) and len(set(filter(str.isalnum, one))) < _VARIED:
            continue
        if not any(start < last and first < end for start, _, end in taken):
            found.append((first, 3, last))
    return sorted(found)


def secret_spans(docs: DataFrame, models: LikelihoodRatio, threshold: float = 0.5) -> DataFrame:
    """The secrets of every document: kind, start and end in code points, ordered by start, then kind.

    Spans of one kind never overlap; a random string is reported only where no pattern
    matches. A null text has none.
    """

    def scan(doc_ids: list, texts: list) -> dict[str, list]:
        found = (find_secrets(text or "", models, threshold) for text in texts)
        spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in one] for one in found]
        return {"doc_id": doc_ids, "spans": spans}

    return map_columns(docs, ["doc_id", "text"], scan, _SPANS)


def _listed(spans: str, condition: str = "true") -> str:
    return f"array_join(transform(filter({spans}, s -> {condition}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_counts(docs: DataFrame, models: LikelihoodRatio) -> DataFrame:
    """Per document: how many secrets of each pattern, a digest of those spans, and all spans as text."""
    counts = {f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)") for kind in KINDS}
    return secret_spans(docs, models).select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(F.expr(_listed("spans", "s.kind != 'random'")), 256).alias("base_sha256"),
        F.expr(_listed("spans")).alias("spans"),
    )


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every secret replaced by ``[kind]``; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, models: LikelihoodRatio, threshold: float = 0.5) -> DataFrame:
    """All documents with their columns; secrets in ``text`` are replaced, texts without any stay as they are."""
    names = docs.columns

    def replace(*columns: list) -> dict[str, list]:
        out = dict(zip(names, columns))
        out["text"] = [t and redact(t, find_secrets(t, models, threshold)) for t in out["text"]]
        return out

    return map_columns(docs, names, replace, docs.schema)
