"""Groups of spelling variants: words that differ by one letter, and the usual form of each.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. Comparing all words is out of the question, and so is shuffling all their edits.
Instead, every word's possible edits are generated inside the task and looked up in
Bloom filters of the vocabulary, one filter for each word length, which every task holds.
Only the edits that a filter knows are joined with the vocabulary, which removes
the few that it knows wrongly.

The filters are blocked: a word sets its bits in a single 64-bit block, so a lookup
reads one number. Their total size is bounded; beyond it they let more false edits
through to the join, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import saved
from roadflow.llm.shingles import mix

MIN_LETTERS = 7
MIN_COUNT = 2
# A word's near word is its usual form if it occurs this many times as often.
FORM_FACTOR = 10
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WORDS_PER_BLOCK = 4
# 32 MB of blocks in all, whatever the vocabulary.
MAX_BLOCKS = 2**22
PROBES = 100_000

# Hash of a word: the sum of its letters times powers of an odd number, so that an
# edit changes it by a sum that is known without reading the word again.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def letter_runs(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` with a row and ``word`` for each maximal run of at least ``min_letters`` letters, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(LETTER_RUN.replace("+", f"{{{min_letters},}}")), F.lit(0))
    return docs.select("*", F.explode(runs).alias("_run")).withColumn("word", F.translate("_run", UPPER, LOWER)).drop("_run")


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough; null words are left out."""
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _letters(words: pd.Series, size: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)


def hashed(vocab: DataFrame) -> DataFrame:
    """``vocab`` with each word's length and 64-bit hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["word"].str.len()
            for size, part in batch.groupby(sizes.to_numpy()):
                keys = mix((_letters(part["word"], size) * _powers(size)).sum(1, dtype=np.uint64))
                yield part.assign(size=np.int32(size), key=keys.view(np.int64))

    return vocab.select("word", "n").mapInPandas(run, "word string, n long, size int, key long")


def _bits(key: Column) -> Column:
    """The four bits of a key in its block."""
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftright({key}, {6 * i}) & 63 AS int))" for i in range(4)))


def _known(keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Whether a filter knows the hashes."""
    one, low = np.uint64(1), np.uint64(63)
    want = one << (keys & low)
    for i in range(1, 4):
        want |= one << ((keys >> np.uint64(6 * i)) & low)
    return (blocks[(keys >> np.uint64(32)) & np.uint64(len(blocks) - 1)] & want) == want


def bloom_filters(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> dict[int, np.ndarray]:
    """For each word length, the blocks of the filter that holds the hashed words of that length.

    A filter's number of blocks is a power of two that follows its number of
    words; all filters together have at most ``max_blocks``, or one block a length.
    """
    sizes = {r["size"]: r["n"] for r in words.groupBy("size").agg(F.count("*").alias("n")).collect()}
    share = min(1 / WORDS_PER_BLOCK, max_blocks / 2 / max(sum(sizes.values()), 1))
    filters = {size: np.zeros(1 << max(int(np.ceil(np.log2(max(n * share, 1)))), 0), np.uint64) for size, n in sizes.items()}
    if not filters:
        return filters
    count = F.create_map(*[F.lit(x) for size, blocks in filters.items() for x in (size, len(blocks))])
    block = F.expr("shiftrightunsigned(key, 32)").bitwiseAND(count[F.col("size")] - 1)
    rows = words.groupBy("size", block.alias("block")).agg(F.bit_or(_bits("key")).alias("bits")).toPandas()
    for size, part in rows.groupby("size"):
        filters[size][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _replaced(letters: np.ndarray, sums: np.ndarray, alphabet: np.ndarray, blocks: np.ndarray) -> Iterator[tuple]:
    """(word, place, letter) of every replacement that the filter knows, in slices of the words and of long words."""
    size = letters.shape[1]
    powers = _powers(size)
    places = min(size, max(PROBES // len(alphabet), 1))
    step = max(PROBES // (places * len(alphabet)), 1)
    for at in range(0, len(letters), step):
        for start in range(0, size, places):
            own, cut = slice(at, at + step), slice(start, start + places)
            change = alphabet[None, None, :] - letters[own, cut, None]
            found = _known(mix(change * powers[None, cut, None] + sums[own, None, None]), blocks)
            word, place, letter = np.nonzero(found & (change != 0))
            yield word + at, place + start, letter


def _deleted(letters: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, place) of every deletion that the filter knows; of equal letters side by side, only the first is deleted."""
    size = letters.shape[1]
    terms = letters * _powers(size)
    before = np.cumsum(terms, 1, dtype=np.uint64) - terms
    after = terms.sum(1, dtype=np.uint64)[:, None] - before - terms
    found = _known(mix(before + after * _INVERSE), blocks)
    found[:, 1:] &= letters[:, 1:] != letters[:, :-1]
    return np.nonzero(found)


def near_candidates(words: DataFrame, filters: dict[int, np.ndarray], alphabet: list[str]) -> DataFrame:
    """(word, n, other): edits of each word that the filters know; shorter ones by a deletion, never longer ones."""
    shared = words.sparkSession.sparkContext.broadcast(filters)
    signs = np.array(sorted(map(ord, alphabet)), np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                texts, counts = part["word"].to_numpy(object), part["n"].to_numpy()
                letters = _letters(part["word"], size)
                sums = (letters * _powers(size)).sum(1, dtype=np.uint64)
                for word, place, letter in _replaced(letters, sums, signs, shared.value[size]):
                    others = [texts[w][:p] + chr(c) + texts[w][p + 1 :]
                              for w, p, c in zip(word.tolist(), place.tolist(), signs[letter].tolist(), strict=True)]
                    yield pd.DataFrame({"word": pd.Series(texts[word], dtype=object), "n": counts[word],
                                        "other": pd.Series(others, dtype=object)})
                if size - 1 in shared.value:
                    word, place = _deleted(letters, shared.value[size - 1])
                    others = [texts[w][:p] + texts[w][p + 1 :] for w, p in zip(word.tolist(), place.tolist(), strict=True)]
                    yield pd.DataFrame({"word": pd.Series(texts[word], dtype=object), "n": counts[word],
                                        "other": pd.Series(others, dtype=object)})

    return words.select("word", "n", "size").mapInPandas(run, "word string, n long, other string")


def near_words(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(word, n, other, other_n) for all near words, in both directions, of the :func:`hashed` vocabulary."""
    alphabet = [r[0] for r in words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r[0]]
    candidates = near_candidates(words, bloom_filters(words, max_blocks), alphabet)
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = candidates.join(known, "other").select("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # A replacement is found from both words, a deletion only from the longer one.
    both = F.when(F.length("other") < F.length("word"), F.array(F.struct("word", "n", "other", "other_n"), back)).otherwise(
        F.array(F.struct("word", "n", "other", "other_n")))
    return found.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following forms to the last; each turn doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(vocab: DataFrame, factor: int = FORM_FACTOR, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word of ``vocab`` (word, n), which holds no word twice.

    n_near counts the words near the word. form is the most frequent of them
    (of equally frequent ones the first in code-point order), if it occurs at least ``factor`` times as
    often as the word itself, else null. root is the last form reached from form
    to form, or the word itself. An empty vocabulary gives no rows; further columns are dropped.
    """
    words = saved(hashed(vocab), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words, max_blocks).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= factor * F.col("n")
    near = saved(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"),
                             F.when(usual, -F.col("best.rank")).alias("form_n")), "near_words")
    roots = _roots(near.where("form IS NOT NULL"))
    return (words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
