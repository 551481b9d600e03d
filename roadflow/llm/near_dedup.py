"""Near-duplicate documents by five-word shingles, MinHash bands and odd sketches.

1. Copies with the same word sequence form a class under a 128-bit key; the
   smallest id stands for it from here on.
2. 128 MinHash samples of each text's shingles give 32 band keys. The samples are also
   folded into an odd sketch: a bitmap in which each sample flips one bit. The
   count of differing bits between two sketches estimates the similarity of the sets.
3. Texts that share a band key are compared by sketch. What is passed on is not
   every pair but a tree that spans each group of similar texts.
4. Within each group the full shingle sets are compared, and only true links stay.

Groups above a size are dealt out in pairs of blocks: no task holds a whole
large group, yet every two texts of it meet in some task. A search within a
task compares one text at a time with those not yet reached, so its work falls
as texts are linked, and it returns at most one link per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components, saved
from roadflow.llm.shingles import mix, sequence_key, shingle_hashes, word_hashes

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
# Texts at the default similarity of 0.75 fall below this estimate about once in 30,000 pairs.
SKETCH_MARGIN = 0.25
BLOCK_SKETCHES = 20_000
BLOCK_SHINGLES = 2_000_000

_FACTORS = (np.random.default_rng(11).integers(1, 2**62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_HALF = np.uint64(32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    low = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        x = shingles[None, at : at + 2048] * _FACTORS
        x ^= x >> _HALF
        x *= _FACTORS
        np.minimum(low, x.min(1), out=low)
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples; different bands have different keys."""
    parts = samples.reshape(BANDS, ROWS)
    key = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for i in range(ROWS):
        key = mix(key + parts[:, i])
    return key.view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    """Bitmap in which the bit of each sample, chosen by its value and place, is flipped once."""
    bits = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def estimated_similarity(differing: np.ndarray) -> np.ndarray:
    """Similarity of two sets whose sketches differ in so many bits."""
    even = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-6)
    return 1 + SKETCH_BITS * np.log(even) / (4 * SAMPLES)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects among ``size`` items.

    ``near(i, others)`` tells which of the others item i is linked with. Each
    item is asked once, about the items not reached before.
    """
    links, waiting = [], np.arange(size)
    while len(waiting) > 1:
        front, waiting = [int(waiting[0])], waiting[1:]
        while front and len(waiting):
            i = front.pop()
            found = near(i, waiting)
            reached = waiting[found]
            links += [(i, int(j)) for j in reached]
            front += reached.tolist()
            waiting = waiting[~found]
    return links


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``task`` regrouped so that no task's rows are cut apart."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch["task"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch.iloc[:last]
        rest = batch.iloc[last:].reset_index(drop=True)
    if rest is not None:
        yield rest


def _link_rows(ids: np.ndarray, links: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _sketch_links(similarity: float):
    cut = similarity - SKETCH_MARGIN

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            ids, tasks = rows["id"].to_numpy(), rows["task"].to_numpy()
            bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            starts = np.flatnonzero(np.concatenate(([True], tasks[1:] != tasks[:-1])))
            sizes = np.diff(np.append(starts, len(rows)))
            two = starts[sizes == 2]
            near = estimated_similarity(np.bitwise_count(bits[two] ^ bits[two + 1]).sum(1, dtype=int)) >= cut
            yield pd.DataFrame({"a": ids[two[near]], "b": ids[two[near] + 1]})
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = bits[start : start + size]

                def alike(i: int, others: np.ndarray, own=own) -> np.ndarray:
                    return estimated_similarity(np.bitwise_count(own[others] ^ own[i]).sum(1, dtype=int)) >= cut

                yield _link_rows(ids[start : start + size], spanning_links(size, alike))

    return link


def set_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links among sets whose common part is at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(flat.max(initial=0)) + 1, np.int64)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        # Sets of too different sizes cannot be linked and are not read.
        fits = (100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])
        found = np.zeros(len(others), bool)
        close = others[fits]
        if len(close):
            own = flat[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            lengths = sizes[close]
            first = np.cumsum(lengths) - lengths
            at = np.repeat(starts[close] - first, lengths) + np.arange(lengths.sum())
            common = np.add.reduceat(marked[flat[at]], first)
            marked[own] = 0
            found[fits] = 100 * common >= percent * (sizes[i] + lengths - common)
        return found

    return spanning_links(len(sets), alike)


def _text_links(percent: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            for _, group in rows.groupby("task", sort=False):
                sets = [shingle_hashes(word_hashes(t)) for t in group["text"]]
                yield _link_rows(group["id"].to_numpy(), set_links(sets, percent))

    return link


def _dealt(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """``rows`` with ``task``: one for each pair of blocks that a row's group is cut into, itself included."""
    own = F.pmod(F.xxhash64("id"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias("_other")
    rows = rows.withColumn("_own", own).select("*", other)
    # With several blocks, those of one pair meet; a block on its own is part of its pairs.
    rows = rows.where((F.col(blocks) == 1) | (F.col("_own") != F.col("_other")))
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return rows.withColumn("task", task).repartition("task").sortWithinPartitions("task")


def signatures(docs: DataFrame) -> DataFrame:
    """id, n_shingles, sequence (key of the word sequence), bands and sketch of each row of (id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = word_hashes(text)
                shingles = shingle_hashes(words)
                if not len(words):
                    out.append((0, None, None, None))
                elif len(shingles) == 1:
                    # A single shingle is linked with equal ones only, which the sequence or bands find.
                    samples = minhash(shingles)
                    out.append((1, sequence_key(words), band_keys(samples)[:1], odd_sketch(samples)))
                else:
                    samples = minhash(shingles)
                    out.append((len(shingles), sequence_key(words), band_keys(samples), odd_sketch(samples)))
            found = pd.DataFrame(out, columns=["n_shingles", "sequence", "bands", "sketch"])
            found.insert(0, "id", batch["id"].to_numpy())
            yield found

    return docs.mapInPandas(sign, "id long, n_shingles long, sequence binary, bands array<long>, sketch binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """id_col, n_shingles, component_id and kept for each row of ``docs``.

    Two texts are linked when 100 * common shingles >= ``percent`` * all their
    shingles. component_id is the smallest id that links lead to; kept marks the
    row that has it. Null, empty and blank texts have no shingles and no links.
    Rows that repeat an id count as one document and get equal results. A row
    without an id is never linked: its component_id is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(signatures(texts), "signatures")
    named = signed.where("id IS NOT NULL AND sequence IS NOT NULL")
    classes = (named.groupBy("sequence").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
               .where("n > 1").select("sequence", "first_id"))
    members = saved(signed.select("id", "n_shingles", "sequence").join(classes, "sequence", "left")
                    .select("id", "n_shingles", F.coalesce("first_id", "id").alias("class_id")), "members")

    firsts = named.join(classes, "sequence", "left").where("id = coalesce(first_id, id)")
    banded = firsts.select("id", "sketch", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", F.ceil(F.col("n") / BLOCK_SKETCHES).alias("blocks")))
    candidates = (_dealt(banded.join(shared, "band"), "band", "blocks").select("task", "id", "sketch")
                  .mapInPandas(_sketch_links(percent / 100), "a long, b long").distinct())
    groups = saved(connected_components(saved(candidates, "candidates")), "groups")

    sized = groups.join(members.select(F.col("id").alias("node"), "n_shingles"), "node")
    cut = sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    chosen = groups.join(cut, "root").select(F.col("node").alias("id"), "root", "blocks")
    links = (_dealt(texts.join(chosen, "id"), "root", "blocks").select("task", "id", "text")
             .mapInPandas(_text_links(percent), "a long, b long"))
    roots = connected_components(saved(links.distinct(), "links"))
    return (members.join(roots.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "class_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
