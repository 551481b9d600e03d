"""Word shingles of whole texts as 64-bit hashes, computed with NumPy inside tasks.

Words are the runs of characters other than ASCII white space, with A-Z
lower-cased. A text's shingles are its distinct runs of five words; a text of
fewer words has its whole word sequence as its only shingle, and a text
without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240501)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(_STEP, i, 2**64) for i in range(64)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(raw: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first place of each run of bytes between blanks; equal runs have equal hashes."""
    edge = np.diff(np.concatenate(([True], blank, [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    letters = raw[~blank]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    # Powers of one odd number by place in the run; runs over 64 bytes mix the block number in.
    codes = _BYTE_CODES[letters] * _STEPS[place & 63]
    if lengths.max() > 64:
        codes = mix(codes + (place >> 6).astype(np.uint64))
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64)), starts


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text`` in order; equal words have equal hashes."""
    # bytes.lower() and the white-space test touch ASCII only, which is the rule for words here.
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    return hash_runs(raw, (raw == 32) | ((raw >= 9) & (raw <= 13)))[0]


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole sequence when shorter."""
    if not len(words):
        return words
    runs = max(len(words) - size + 1, 1)
    total = np.full(runs, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        total = total + words[i : i + runs] * _PLACE[i]
    return np.unique(mix(total))


def sequence_key(words: np.ndarray) -> bytes:
    """A 128-bit key of the word sequence; empty for a text without words."""
    if not len(words):
        return b""
    at = np.arange(1, len(words) + 1, dtype=np.uint64)
    one = mix(words + mix(at)).sum(dtype=np.uint64)
    two = mix(words ^ mix(at * np.uint64(_STEP))).sum(dtype=np.uint64)
    return int(one).to_bytes(8, "little") + int(two).to_bytes(8, "little")
