"""Tokenizer alignment: sparse products equal dense ones, and results equal a token-by-token walk."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from roadflow.llm import token_alignment as ta

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def paths() -> tuple[str, str]:
    return os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def dense(m: ta.Csr) -> np.ndarray:
    out = np.zeros((len(m.starts) - 1, m.width), np.int64)
    for i in range(len(out)):
        out[i, m.columns[m.starts[i] : m.starts[i + 1]]] = m.values[m.starts[i] : m.starts[i + 1]]
    return out


def walk(text: str | None) -> tuple[list, Counter]:
    """Groups and linked id pairs of a text, one token at a time."""
    a_vocab, b_vocab = ta.byte_level(paths()[0]), ta.pieces(paths()[1])
    raw = (" " + (text or "")).encode()
    a, b = (a_vocab.encode(raw.decode()), b_vocab.encode(text)) if text else ([], [])
    if b"".join(a_vocab.pieces[i] for i in a) != raw or b"".join(b_vocab.pieces[i] for i in b) != raw:
        return [], Counter()
    groups, left, right, at = [], [], [], [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side, ids, vocab, own = (0, a, a_vocab, left) if at[0] <= at[1] else (1, b, b_vocab, right)
        own.append(ids.pop())
        at[side] += len(vocab.pieces[own[-1]])
        if at[0] == at[1]:
            groups.append((left, right))
            left, right = [], []
    return groups, Counter((x, y) for left, right in groups for x in left for y in right)


def test_products_equal_dense_products():
    rng = np.random.default_rng(5)
    for height, inner, width in [(7, 9, 5), (1, 1, 1), (0, 3, 2), (4, 0, 3)]:
        n = 30 if height and inner else 0
        left = ta.incidence(rng.integers(0, max(height, 1), n), rng.integers(0, max(inner, 1), n), height, inner)
        m = 25 if inner else 0
        right = ta.incidence(rng.integers(0, max(inner, 1), m), rng.integers(0, width, m), inner, width)
        want = dense(left) @ dense(right)
        for slab in (1, 10, 10_000):
            assert (dense(ta.product(left, right, slab)) == want).all()
        assert (dense(ta.transposed(left)) == dense(left).T).all()


def test_overlap_links_share_bytes():
    links = ta.overlap_links(np.array([2, 5, 6]), np.array([1, 5, 6]))
    assert dense(links).tolist() == [[1, 1, 0], [0, 3, 0], [0, 0, 1]]


ODD_TEXTS = ["The tokenizers agree on most words.", "The tokenizers agree", "", None, " ", "▁ is a piece, not a space",
             "<|endoftext|> </s> <s>", "汉字 and émigrés 🙂🙂", "\n\n\t  x", "a" * 5000, " " * 3000 + "end", "=" * 777, "a\u0000b",
             "The tokenizers agree"]


def test_rows_equal_a_walk_over_tokens(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 0), (3, "an id again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int")
    walked = [(i, *walk(t)) for i, t, _ in rows]
    counts = Counter(pair for _, _, links in walked for pair in links)
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    want = []
    for i, groups, links in walked:
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
                     sum(n for p, n in links.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in links.items()),
                     hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    got = ta.align_tokenizers(docs, *paths()).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                     "groups_sha256")
    assert sorted(map(str, got.toPandas().itertuples(index=False, name=None))) == sorted(
        map(str, spark.createDataFrame(want, got.schema).toPandas().itertuples(index=False, name=None)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokenizers(docs, *paths()).count() == 0
