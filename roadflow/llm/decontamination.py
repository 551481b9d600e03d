"""Benchmark passages in documents, re-parameterised ones included, by template matching.

Texts become templates: numbers, names and units of measure are replaced by
typed placeholders, other words are lower-cased, punctuation is dropped. Windows
of eight template words are joined by hash between documents and benchmark
items. Where windows of an item match in one alignment, each replaced word must
have one counterpart, as it does when a question was copied or given new
values; matches whose slots contradict each other do not count.

Names are known by their capital, which a copy may have lost or put elsewhere. Each
window is therefore also joined with its names left as lower-case words. Items
too short for a window, or made of little but numbers and units, are searched word for word.

A bitmap of fixed size, built from the benchmark's window hashes, drops most
windows of a document in the task that reads it; the join decides on the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shingles import hash_runs, mix

WINDOW = 8
# A window says something about its item only if enough of it is neither number, name nor unit.
PLAIN_WORDS = 3
FILTER_BITS = 2**24

# Units of measure, money and time, lower-case.
UNITS = """mm cm m km in ft yd mi mile miles inch inches foot feet metre metres meter meters kilometre kilometres
kilometer kilometers mg g kg gram grams kilogram kilograms lb lbs oz pound pounds ounce ounces ton tons ml l litre
litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month
months year years usd eur gbp dollar dollars cent cents euro euros percent degree degrees mph kmh kph""".split()

_NUMBER, _NAME, _UNIT = mix(np.arange(101, 104, dtype=np.uint64))
_TURN = np.random.default_rng(5).integers(1, 2**62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DIGIT, _UPPER, _LOWER = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58], _UPPER[65:91], _LOWER[97:123] = True, True, True
_WORD = _DIGIT | _UPPER | _LOWER
_WORD[128:] = True


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(hash_runs(raw, raw == 32)[0])


_UNIT_HASHES = _unit_hashes()


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a text its hash in lower case, the same with numbers and units replaced, and whether it looks like a name."""
    text = text or ""
    source, small = text.encode("utf-8", "replace"), text.lower().encode("utf-8", "replace")
    if len(small) != len(source):
        # Few letters change their length in lower case; they stay as they are, so that places agree.
        small = "".join(c.lower() if len(c.lower().encode("utf-8", "replace")) == len(c.encode("utf-8", "replace")) else c
                        for c in text).encode("utf-8", "replace")
    raw, lower = np.frombuffer(source, np.uint8), np.frombuffer(small, np.uint8)
    inside = _WORD[raw]
    if len(raw) > 2:
        # A point or comma between digits belongs to the number.
        digit = _DIGIT[raw]
        inside[1:-1] |= ((raw[1:-1] == 44) | (raw[1:-1] == 46)) & digit[:-2] & digit[2:]
    own, starts = hash_runs(lower, ~inside)
    if not len(own):
        return own, own, np.empty(0, bool)
    following = raw[np.minimum(starts + 1, len(raw) - 1)]
    number = _DIGIT[raw[starts]]
    unit = _UNIT_HASHES[np.searchsorted(_UNIT_HASHES, own).clip(max=len(_UNIT_HASHES) - 1)] == own
    name = _UPPER[raw[starts]] & ~_UPPER[following] & ~unit
    return own, np.select([number, unit], [_NUMBER, _UNIT], own), name


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _TURN[i]
    return mix(total)


def _within(marked: np.ndarray) -> np.ndarray:
    """How many words of each window are marked."""
    counts = np.concatenate(([0], np.cumsum(marked)))
    return counts[WINDOW:] - counts[:-WINDOW]


def _exact(own: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words as they are, unlike that of any template or other size."""
    return mix(_runs(own, size) + np.uint64(size))


def windows(text: str | None, item: bool = False, sizes: int = 0,
            keep: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash, slots and exact size of the windows of a text, or of those whose hashes ``keep`` tells to keep.

    A window has a slot for each of its words: the word's hash if the template replaced it, else 0.
    A window with names comes twice: with the names replaced and as
    words. The exact size is 0 for templates. A benchmark item has windows of one kind, the first that it has any of: telling
    with names replaced, telling with names as words, exact. A document has the telling ones
    and, once each, the exact ones of the sizes whose bits are set in ``sizes``.
    """
    own, kinds, name = template(text)
    value, found = kinds != own, []

    def add(place: np.ndarray, hashes: np.ndarray, replaced: np.ndarray | None = None, size: int = 0) -> None:
        if keep is not None:
            place = place[keep(hashes[place])]
        slots = np.zeros((len(place), WINDOW), np.uint64)
        if replaced is not None:
            words = place[:, None] + np.arange(WINDOW)
            slots[:] = np.where(replaced[words], own[words], np.uint64(0))
        found.append((place, hashes[place].view(np.int64), slots.view(np.int64), np.full(len(place), size)))

    if len(own) >= WINDOW:
        telling, worded = _within(~(value | name)) >= PLAIN_WORDS, _within(~value) >= PLAIN_WORDS
        if item and telling.any():
            worded = telling
        add(np.flatnonzero(telling), _runs(np.where(name, _NAME, kinds), WINDOW), value | name)
        # Without names both readings are the same.
        add(np.flatnonzero(worded & (_within(name) > 0)), _runs(kinds, WINDOW), value)
    if item and len(own) and not sum(len(f[0]) for f in found):
        sizes = 1 << min(len(own), WINDOW)
    for size in range(1, WINDOW + 1):
        if sizes >> size & 1 and len(own) >= size:
            hashes = _exact(own, size)
            add(np.arange(len(hashes)) if item else np.sort(np.unique(hashes, return_index=True)[1]), hashes, size=size)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, WINDOW), np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _window_rows(rows: DataFrame, bitmap: np.ndarray | None = None, sizes: int = 0) -> DataFrame:
    """Windows (id, place, window, slots, size) of benchmark items (id, text), or with a bitmap those of documents that it lets pass."""

    def held(hashes: np.ndarray) -> np.ndarray:
        bit = hashes % np.uint64(FILTER_BITS)
        return bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [windows(text, bitmap is None, sizes, None if bitmap is None else held) for text in batch["text"]]
            if parts:
                place, window, slots, size = (np.concatenate(c) for c in zip(*parts, strict=True))
                ids = np.repeat(batch["id"].to_numpy(), [len(p[0]) for p in parts])
                yield pd.DataFrame({"id": ids, "place": place, "window": window, "slots": pd.Series(list(slots), dtype=object), "size": size})

    return rows.mapInPandas(cut, "id long, place long, window long, slots array<long>, size long")


def _bitmap(item_windows: DataFrame) -> tuple[np.ndarray, int]:
    """Bit set of the window hashes, and that of the exact sizes; at most FILTER_BITS / 64 rows reach the driver, whatever the benchmark's size."""
    # The unsigned remainder by a power of two is the low bits, in either sign.
    bit = F.col("window").bitwiseAND(FILTER_BITS - 1)
    words = (item_windows.select((bit / 64).cast("int").alias("at"), bit.bitwiseAND(63).cast("int").alias("bit"), F.col("size").cast("int").alias("size"))
             .distinct().groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"),
                                           F.expr("bit_or(shiftleft(1, size))").alias("sizes")).collect())
    bitmap, sizes = np.zeros(FILTER_BITS // 64, np.int64), 0
    for word in words:
        bitmap[word["at"]] = word["bits"]
        sizes |= word["sizes"]
    return bitmap.view(np.uint64), sizes


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: id_col, item_col, coverage and reworded.

    coverage is the share of the item's windows that the document has with
    consistent slots, and at least ``coverage``. reworded tells that numbers,
    names or units differ. Items without a telling window are found only word for word, in any letter case, those of
    fewer than eight words as a whole. Rows without id or text are never matched. Repeated rows change nothing.
    """
    items = (benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).distinct())
    item_windows = _window_rows(items).select(F.col("id").alias("item"), F.col("place").alias("item_place"), "window",
                                              F.col("slots").alias("item_slots"), "size").distinct()
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    matches = _window_rows(texts, *_bitmap(item_windows)).drop("size").join(item_windows.drop("size"), "window")
    slots = F.filter(F.arrays_zip(F.col("item_slots").alias("item_slot"), F.col("slots").alias("slot")), lambda s: s["slot"] != 0)
    runs = (matches.groupBy("id", "item", (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.collect_set("item_place").alias("places"),
                 F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
            .where(_consistent("slots")))
    found = runs.groupBy("id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
        F.max(F.exists("slots", lambda s: s["item_slot"] != s["slot"])).alias("reworded"))
    sizes = item_windows.groupBy("item").agg(F.count_distinct("item_place").alias("n_item"))
    return (found.join(sizes, "item").withColumn("coverage", F.col("n") / F.col("n_item"))
            .where(F.col("coverage") >= coverage)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "reworded"))


def _consistent(slots: str) -> Column:
    """Whether the pairs in ``slots`` give each item word one word of the document; different ones may get the same.

    One pair in five may contradict the others, for a misspelt value or a word
    that only its place in a sentence makes look like a name.
    """
    return 5 * F.size(F.array_distinct(F.transform(slots, lambda s: s["item_slot"]))) >= 4 * F.size(slots)


def remove_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without id stay."""
    return docs.join(found.select(id_col).distinct(), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
