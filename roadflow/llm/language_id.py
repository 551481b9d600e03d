"""Language identification of whole texts with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is the product
of its letters' vectors, the first rotated by two places and the second by one,
so that order counts. A text's vector is the sum over its trigrams, a
language's prototype the sum over its training texts, and a text takes the
language whose prototype has the largest cosine with it.

Sums are linear, so training only counts trigrams per language, inside the
tasks that read the texts; the counts of all tasks are then added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
# Letters are told apart by 4,096 vectors; code points beyond that share them by remainder.
LETTERS = 4096
BLOCK_TEXTS = 256
# Training tasks add trigrams of so many kinds to the sums of their languages at a time.
HELD_TRIGRAMS = 200_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text as packed codes, and how often each occurs.

    Each run of other characters counts as one blank, as do both ends of the text.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = is_letter()[points]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letters, points % (LETTERS - 1) + 1, 0).astype(np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    packed = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    return np.unique(packed, return_counts=True)


def trigram_vectors(packed: np.ndarray) -> np.ndarray:
    """The bound vector of each packed trigram."""
    vectors = letter_vectors()
    first, second, third = packed // LETTERS**2, packed // LETTERS % LETTERS, packed % LETTERS
    return np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text; zero for texts without letters."""
    parts = [trigrams(t) for t in texts]
    packed, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(packed):
        row = np.repeat(np.arange(len(texts)), [len(p) for p, _ in parts])
        weight = np.concatenate([c for _, c in parts]).astype(np.float32)
        # Blocks of trigrams keep memory flat however many scripts the texts mix.
        for low in range(0, len(packed), 8192):
            inside = (at >= low) & (at < low + 8192)
            counts = np.zeros((len(texts), min(8192, len(packed) - low)), np.float32)
            counts[row[inside], at[inside] - low] = weight[inside]
            sums += counts @ trigram_vectors(packed[low : low + 8192]).astype(np.float32)
    return unit(sums)


def _fold(held: dict[str, dict[int, float]], vectors: dict[str, np.ndarray]) -> None:
    """Add the weighted trigrams held for each language to its vector, and forget them."""
    for lang, total in held.items():
        packed, weights = np.fromiter(total, np.int64), np.fromiter(total.values(), np.float32)
        vector = vectors.setdefault(lang, np.zeros(DIMENSIONS, np.float64))
        for low in range(0, len(packed), 8192):
            vector += weights[low : low + 8192] @ trigram_vectors(packed[low : low + 8192]).astype(np.float32)
    held.clear()


def language_prototypes(training: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language of ``training``; rows without language or letters teach nothing.

    Each text has the same weight whatever its length. Spark adds up one vector per
    language and task, so what reaches the driver is one vector per language.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors: dict[str, np.ndarray] = {}
        held: dict[str, dict[int, float]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                packed, counts = trigrams(text)
                if len(packed):
                    total = held.setdefault(lang, {})
                    for gram, share in zip(packed.tolist(), (counts / counts.sum()).tolist(), strict=True):
                        total[gram] = total.get(gram, 0.0) + share
                    if sum(map(len, held.values())) > HELD_TRIGRAMS:
                        _fold(held, vectors)
        _fold(held, vectors)
        for lang, vector in vectors.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    texts = (training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")))
    rows = (texts.mapInPandas(sums, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .orderBy("lang").collect())
    return {r["lang"]: unit(np.array([v["value"] for v in r["vector"]], np.float32)) for r in rows}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with that language's prototype (0 to 1).

    Texts that are null or have no letter get ``und`` and score 0, as does every
    text when there are no prototypes. Ties go to the first language by name.
    Every row is kept; existing columns of these two names are replaced.
    """
    names = [*prototypes, UNKNOWN]
    table = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [np.empty((0, len(names)), np.float32)]
        for low in range(0, len(texts), BLOCK_TEXTS):
            vectors = text_vectors(texts.iloc[low : low + BLOCK_TEXTS].tolist())
            cosines = vectors @ table.T
            cosines[:, -1] = np.where(vectors.any(1), -2, 2)
            found.append(cosines)
        cosines = np.concatenate(found)
        best = cosines.argmax(1)
        score = np.where(best == len(names) - 1, 0, cosines[np.arange(len(best)), best].clip(0, 1))
        return pd.DataFrame({"lang_pred": np.array(names, object)[best], "score": score.astype(float)})

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], predict(F.col(text_col)).alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], "_found.lang_pred", "_found.score")
