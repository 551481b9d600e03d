"""Alignment of two tokenizers' tokens, by products of sparse incidence matrices.

Both tokenizers cut the same bytes, so their tokens can be compared byte by byte:

* token-byte incidence A and B: a product A * B^T has an entry for every pair of
  tokens that overlap, and its value is the number of bytes they share;
* group incidence: the offsets at which a token of both ends cut the bytes into
  groups. A product over the groups links all token pairs of one group.

The matrices are held in compressed rows (``Csr``) and multiplied row by row as
Gustavson does: a row of the product is the sum of the rows of the right matrix
that the left row names. Whole batches of texts are multiplied at once, since
texts share neither bytes nor groups.

How many documents of the corpus link a pair of ids is counted in blocks of
documents: a block sends each of its distinct pairs once and gets back one count
for it, so what is shuffled grows with the distinct pairs, not with the tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm.components import saved

# Products computed at once; bounds the memory of a multiplication, not its result.
SLAB = 1_000_000
# Letters of the texts aligned at once, unless a single text is longer.
BATCH_LETTERS = 300_000
# Distinct pairs of the documents of one block, counted per document.
BLOCK_PAIRS = 2_000_000


class Csr(NamedTuple):
    """A sparse matrix: row i has its columns and values at starts[i]:starts[i + 1], columns ascending."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(rows: np.ndarray, columns: np.ndarray, height: int, width: int, values: np.ndarray | None = None) -> Csr:
    """The matrix that holds, for each (row, column), how often it is given or the sum of its values."""
    keys = rows.astype(np.int64) * width + columns
    if len(keys) and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        values = None if values is None else values[order]
    firsts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    if values is None:
        totals = np.diff(np.append(firsts, len(keys)))
    else:
        totals = np.add.reduceat(values, firsts) if len(firsts) else values[:0]
    rows = keys[firsts] // max(width, 1)
    starts = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=height))))
    return Csr(starts, keys[firsts] - rows * width, totals, width)


def transposed(m: Csr) -> Csr:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return incidence(m.columns, rows, m.width, len(m.starts) - 1, m.values)


def product(left: Csr, right: Csr, slab: int = SLAB) -> Csr:
    """``left * right`` by Gustavson's row products, for as many rows at once as make ``slab`` products."""
    height, lengths = len(left.starts) - 1, np.diff(right.starts)
    work = np.concatenate(([0], np.cumsum(lengths[left.columns])))[left.starts]
    parts, row = [], 0
    while row < height:
        end = max(int(np.searchsorted(work, work[row] + slab, "right")) - 1, row + 1)
        at = slice(left.starts[row], left.starts[end])
        size = lengths[left.columns[at]]
        first = np.cumsum(size) - size
        source = np.repeat(right.starts[left.columns[at]] - first, size) + np.arange(size.sum())
        rows = np.repeat(np.repeat(np.arange(end - row), np.diff(left.starts[row : end + 1])), size)
        parts.append(incidence(rows, right.columns[source], end - row, right.width,
                               np.repeat(left.values[at], size) * right.values[source]))
        row = end
    counts = np.concatenate([np.diff(p.starts) for p in parts]) if parts else np.empty(0, np.int64)
    return Csr(np.concatenate(([0], np.cumsum(counts))).astype(np.int64),
               np.concatenate([p.columns for p in parts]) if parts else np.empty(0, np.int64),
               np.concatenate([p.values for p in parts]) if parts else np.empty(0, np.int64), right.width)


def token_bytes(ends: np.ndarray) -> Csr:
    """Token-byte incidence of adjoining tokens that end at the given offsets."""
    total = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate(([0], ends)).astype(np.int64), np.arange(total), np.ones(total, np.int64), total)


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> Csr:
    """Bytes shared by token i of the first and token j of the second tokenizer, for all that share any."""
    return product(token_bytes(a_ends), transposed(token_bytes(b_ends)))


class Vocabulary(NamedTuple):
    """A tokenizer: ids of a text, and the bytes of every id."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


# GPT-style pre-tokenization: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{1000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level tokenizer file; strings of its special tokens are plain text.

    tiktoken gives the same ids as the file's own library, four times as
    fast, but its pattern overflows on very long white space, which is left to that library.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = _byte_letters()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if i not in special}

    @functools.cache
    def own() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if _LONG_BLANK.search(text):
            return own().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    by_id = {i: piece for piece, i in ranks.items()} | special
    return Vocabulary(encode, [by_id.get(i, b"") for i in range(max(by_id) + 1)])


@functools.cache
def pieces(path: str) -> Vocabulary:
    """A sentencepiece model; U+2581 stands for a space and <0xHH> for a byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), table)


class Aligned(NamedTuple):
    """What the tokens of a batch of texts share; one entry a text, and per text its linked id pairs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_overlaps: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    pair_starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _labels(size: int, end: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal with a comma, and with ``end``, the sign that closes its side of a group."""
    width = len(str(size)) + 1
    return (np.array([f"{i}," for i in range(size)], f"S{width}"), np.array([f"{i}{end}" for i in range(size)], f"S{width}"))


def _last(groups: np.ndarray) -> np.ndarray:
    return np.append(groups[1:] != groups[:-1], True)[: len(groups)]


class Aligner:
    """Aligns batches of texts under tokenizers ``a`` and ``b``, where ``b`` puts a space before the text."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.sizes = [np.array([len(p) for p in v.pieces], np.int64) for v in (a, b)]
        width = max(len(a.pieces), len(b.pieces))
        self.labels = [_labels(width, "|"), _labels(width, ";")]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids under both tokenizers; none if the tokens do not spell the text with its leading space."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.a.encode(whole), self.b.encode(text)
        raw = whole.encode()
        same = b"".join([self.a.pieces[i] for i in a]) == raw and b"".join([self.b.pieces[i] for i in b]) == raw
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> Aligned:
        both = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(t[i]) for t in both], np.int64) for i in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(t[i] for t in both), np.int64, n.sum()) for i, n in ((0, n_a), (1, n_b)))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Texts end where tokens of both end, so no group and no overlap reaches into the next text.
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        docs = np.arange(len(texts))
        a_doc = np.repeat(docs, n_a)
        group_doc = np.searchsorted(np.cumsum(n_a), np.searchsorted(a_ends, cuts), "right")

        overlaps = np.diff(overlap_links(a_ends, b_ends).starts)
        # A row for each id of the first tokenizer in each text.
        rows, row_of = np.unique(a_doc * len(self.a.pieces) + a, return_inverse=True)
        links = product(incidence(row_of, a_group, len(rows), len(cuts)),
                        incidence(b_group, b, len(cuts), len(self.b.pieces)))
        per_row = np.diff(links.starts)
        pairs = np.repeat(rows % len(self.a.pieces), per_row) * len(self.b.pieces) + links.columns
        pair_doc = np.repeat(rows // len(self.a.pieces), per_row)
        return Aligned(n_a, n_b, np.bincount(group_doc, minlength=len(texts)),
                       np.bincount(a_doc, overlaps, len(texts)).astype(np.int64),
                       np.bincount(pair_doc, links.values, len(texts)).astype(np.int64),
                       self._spelled(a, a_group, b, b_group, n_a, n_b),
                       np.searchsorted(pair_doc, np.arange(len(texts) + 1)), pairs, links.values)

    def _spelled(self, a, a_group, b, b_group, n_a, n_b) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        signs = [np.where(_last(g), closed[ids], plain[ids])
                 for ids, g, (plain, closed) in ((a, a_group, self.labels[0]), (b, b_group, self.labels[1]))]
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        merged = np.concatenate(signs)[order]
        ends = np.cumsum(n_a + n_b)
        return [merged[end - n : end].tobytes().translate(None, b"\0")[:-1].decode()
                for end, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]


ALIGNED = ("block long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups and linked id pairs of every text, with the block of documents it belongs to.

    ``pairs`` holds each linked pair as a_id * (ids of b) + b_id, ``times`` how
    often the text links it. Null and empty texts have no tokens.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(a_path), pieces(b_path))
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            done = 0
            while done < len(texts):
                end, size = done, 0
                while end < len(texts) and (end == done or size + len(texts[end] or "") <= BATCH_LETTERS):
                    size += len(texts[end] or "")
                    end += 1
                found = aligner.align(texts[done:end])
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                lists = [pa.ListArray.from_arrays(pa.array(found.pair_starts, pa.int32()), pa.array(v, pa.int64()))
                         for v in (found.pairs, found.times)]
                numbers = [found.n_a, found.n_b, found.n_groups, found.n_overlaps, found.n_links]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, end - done), pa.array(np.full(end - done, block, np.int64)),
                     *[pa.array(n, pa.int64()) for n in numbers], pa.array(digests, pa.string()), *lists],
                    names=[id_col, "block", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups_sha256", "pairs", "times"])
                held += len(found.pairs)
                if held >= BLOCK_PAIRS:
                    block, held = block + 1, 0
                done = end

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {ALIGNED}")


def _with_counts(id_col: str):
    def add(docs: pa.Table, counts: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        pair = counts["pair"].to_numpy()
        order = np.argsort(pair)
        pair, n, best = pair[order], counts["n"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
        lists = docs["pairs"]
        sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in lists.chunks]) if lists.num_chunks else np.empty(0, int)
        at = np.searchsorted(pair, np.concatenate([c.flatten().to_numpy() for c in lists.chunks] or [pair[:0]]))
        times = np.concatenate([c.flatten().to_numpy() for c in docs["times"].chunks] or [n[:0]])
        ends = np.cumsum(sizes)

        def per_doc(values: np.ndarray) -> pa.Array:
            sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
            return pa.array(sums[ends] - sums[ends - sizes], pa.int64())

        kept = docs.select([id_col, "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups_sha256"])
        return kept.append_column("n_best", per_doc(times * best[at])).append_column("count_sum", per_doc(times * n[at]))

    return add


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer ``a`` and a sentencepiece model ``b`` align in each text.

    Per row of ``docs``: n_a and n_b tokens, n_groups between common ends,
    n_overlaps (token pairs that share bytes), n_links (token pairs in one
    group), and groups_sha256, a digest of the groups. A pair of ids counts once
    for every row that links it; n_best tells how many of the row's links have the
    highest count of their ``a`` id, and count_sum adds up the counts of its links.
    Rows whose text is null, empty or not spelled by its tokens have zeros and an
    empty digest. Rows that repeat an id, or have none, are rows like others; further columns are dropped.
    """
    aligned = saved(aligned_tokens(docs, a_path, b_path, id_col, text_col), "aligned")
    parts = saved(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
                  .agg(F.count("*").alias("n")), "block_pairs")
    totals = saved(parts.groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    a_id = F.expr(f"pair div {len(pieces(b_path).pieces)}")
    # One row per id of tokenizer a, so its vocabulary bounds this table.
    highest = totals.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest"))
    ranked = totals.withColumn("a_id", a_id).join(F.broadcast(highest), "a_id").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    counts = parts.select("block", "pair").join(ranked, "pair")
    id_type = docs.schema[id_col].dataType.simpleString()
    return aligned.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _with_counts(id_col), f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_overlaps long, "
                              "n_links long, groups_sha256 string, n_best long, count_sum long")
