"""Merkle manifests against trees built in plain Python."""

import random
from hashlib import sha256

import numpy as np

from linealign.llm import merkle

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, copy string, tree int, digest string"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def _paths(leaves):
    """The root of a tree, and for each leaf the siblings left and right of its path."""
    paths, now = [[] for _ in leaves], [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(now) > 1:
        above = []
        for run in (now[i:i + 3] for i in range(0, len(now), 3)):
            digests = [digest for digest, _ in run]
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append((digests[:k], digests[k + 1:]))
            above.append((_digest(*digests), [i for _, below in run for i in below]))
        now = above
    return now[0][0], paths


def _expected(rows):
    """doc_id, leaf, subroot, root, proof, folded_root and verified of every row."""
    names = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    order = [sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4]))) for name in names]
    trees = [_paths([_leaf(row, row[4]) for row in group]) for group in order]
    root, above = _paths([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, below), upper in zip(order, trees, above):
        for row, path in zip(group, below):
            folded = _leaf(row, row[5])
            for left, right in path + upper:
                folded = _digest(*left, folded, *right)
            proof = [digest for left, right in path + upper for digest in left + right]
            out.append((row[0], _leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "_BLOCK", 50)
    monkeypatch.setattr(merkle, "_STEPS", 2)
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "é", "", None]), "en", i, f"text {i}\nend", f"text {i}\nend", 1, "x") for i in range(400)]
    rows[7] = (7, "a", None, None, "text 7\nend", "text 7end", 1, "x")
    rows += [(None, "a", "en", 3, None, None, 1, "x"), (None, None, None, None, "", None, 1, "x"), (9, "b", "en", 1, "é" * 5000, "", 1, "x"), rows[5], rows[5]]
    found = merkle.document_proofs(spark.createDataFrame(rows, DOCS), "copy").collect()
    assert sorted((tuple(row) for row in found), key=repr) == _expected(rows)
    assert sorted(row.doc_id or 0 for row in found if not row.verified) == [0, 7, 9]


def test_one_document_and_none(spark):
    row = (1, "a", "en", 4, "text", "text", 1, "x")
    only = merkle.document_proofs(spark.createDataFrame([row], DOCS)).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == [] and only.verified
    assert merkle.document_proofs(spark.createDataFrame([], DOCS)).collect() == []


def test_a_multiproof_asks_only_for_what_it_cannot_derive():
    assert merkle.missing_nodes(np.arange(9), 9) == []
    assert merkle.missing_nodes(np.array([0]), 9) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    assert merkle.missing_nodes(np.array([0, 8]), 10) == [(0, 1), (0, 2), (0, 6), (0, 7), (1, 1), (2, 1)]
    # a run of neighbours needs few nodes, however long it is
    assert len(merkle.missing_nodes(np.arange(5000, 10_000), 10 ** 9)) < 80
