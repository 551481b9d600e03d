"""Byte-pair encoding and decoding of whole texts through a tokenization automaton.

The automaton reads tokens: its state is the last token read, and an arc
exists where the next token can follow it in a correct encoding. It starts with
every symbol allowed after every other. Each merge (u, v), in rank order,
rewrites it by one gadget: the arc labelled v leaves the state reached by u;
the new token uv can be read wherever u can, and leads where v led. States and
labels that behave alike share a row or a column of the transition table, and
are split only when a merge tells them apart, so the table stays small.

Encoding reads a word from left to right. Each prefix of a word has exactly one
correct encoding, so its last token is found by looking up which vocabulary
entry that ends here can follow the state at its start. Decoding emits the
labels of the arcs taken.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import Regex, normalizers, pre_tokenizers

# Longer words seldom recur, and would let the cache grow with the texts.
CACHE_ENTRIES, CACHED_LENGTH = 700_000, 32
WORD_END = "</w>"
# From here on, Unicode versions differ in what is a letter; such texts are split into words
# by the tokenizer library's tables, so that ids agree with it.
NEWER_LETTERS = re.compile("[\u0530-\U0010ffff]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Automaton:
    """Transition table over the tokens of a vocabulary, compiled from its merges in rank order."""

    def __init__(self, merges: list[tuple[str, str]], symbols: list[str]):
        # Row 0 is the start state and is never changed; a token leaves it when it comes to differ.
        # Column 0 is the label of tokens that no encoding can contain.
        row, column = dict.fromkeys(symbols, 0), dict.fromkeys(symbols, 1)
        room = len(merges) // 3 + 64
        self.table = np.zeros((room, room), bool)
        self.table[0, 1] = True
        row_users, column_users = [len(symbols) + 1], [1, len(symbols)]
        for left, right in merges:
            joined = left + right
            if not self.table[row[left], column[right]]:
                row[joined], column[joined] = 0, 0
                row_users[0] += 1
                column_users[0] += 1
                continue
            row[joined] = row[right]
            row_users[row[right]] += 1
            r = self._own(row, left, row_users, 0)
            c = self._own(column, right, column_users, 1)
            self.table[r, c] = False
            column[joined] = column[left]
            column_users[column[left]] += 1
        self.arcs = {token: (r, column[token]) for token, r in row.items() if column[token]}
        self.longest = max(map(len, self.arcs), default=1)
        # One bit an arc, as bytes by state: an eighth of the memory, and quick to look up.
        used = self.table[: len(row_users), : len(column_users)]
        self.table = [np.packbits(r, bitorder="little").tobytes() for r in used]

    def _own(self, place: dict[str, int], token: str, users: list[int], axis: int) -> int:
        """Give ``token`` a row (axis 0) or column (axis 1) that no other token shares."""
        old = place[token]
        if users[old] == 1:
            return old
        new = len(users)
        if new == self.table.shape[axis]:
            self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=axis)
        if axis:
            self.table[:, new] = self.table[:, old]
        else:
            self.table[new] = self.table[old]
        users[old] -= 1
        users.append(1)
        place[token] = new
        return new

    def encode(self, word: str, end: str = "") -> list[str]:
        """Tokens of one word; its symbols are its characters, the last one with ``end`` attached."""
        arcs, table, longest, size = self.arcs, self.table, self.longest, len(word)
        states, steps = [0], [("", 0)]
        for i in range(1, size + 1):
            last = end if i == size else ""
            for j in range(max(0, i - longest), i):
                token = word[j:i] + last
                if token in arcs:
                    to, label = arcs[token]
                    if table[states[j]][label >> 3] >> (label & 7) & 1:
                        states.append(to)
                        steps.append((token, j))
                        break
        tokens, i = [], size
        while i:
            token, i = steps[i]
            tokens.append(token)
        return tokens[::-1]


class WordEncoder(dict):
    """Packed ids by word, filled on first use, for a byte-level vocabulary with word-end marks."""

    def __init__(self, definition: dict):
        super().__init__()
        model = definition["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.letters = byte_letters()
        self.automaton = Automaton(merges, self.letters + [c + WORD_END for c in self.letters])
        self.ids = {t: np.uint32(i).tobytes() for t, i in model["vocab"].items()}
        added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        size = max([*model["vocab"].values(), *added.values()]) + 1
        self.labels = [""] * size
        for token, i in [*model["vocab"].items(), *added.items()]:
            self.labels[i] = token
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.other_words = pre_tokenizers.Split(Regex(split), "removed", invert=True)
        self.other_letters = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

    def __missing__(self, word: str) -> bytes:
        letters = "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
        packed = b"".join([self.ids[t] for t in self.automaton.encode(letters, WORD_END)])
        if len(word) > CACHED_LENGTH:
            return packed
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian 32-bit integers; empty for null and empty texts."""
        if not text:
            return b""
        if "<|" not in text:
            return self._encode_plain(text)
        parts = self.marks.split(text)
        return b"".join(self.added[p] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        if NEWER_LETTERS.search(text):
            words = self.other_words.pre_tokenize_str(self.other_letters.normalize_str(text))
            return b"".join([self[w] for w, _ in words])
        # Lower-casing is by single characters, so a capital sigma never takes its word-final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def decode(self, packed: bytes | None) -> str:
        """The labels of the packed ids, joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def word_encoder(vocabulary_file: str) -> WordEncoder:
    """The encoder of a vocabulary file, compiled once per Python worker."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return WordEncoder(json.load(f))


def encoded(text: Column, vocabulary_file: str) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers."""

    @F.pandas_udf(BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        encoder = word_encoder(vocabulary_file)
        return pd.Series([encoder.encode(t) for t in texts], dtype="object")

    return encode(text)


def encoded_and_decoded(text: Column, vocabulary_file: str) -> Column:
    """Struct of token_ids (packed, see :func:`encoded`) and decoded, the text they stand for."""

    @F.pandas_udf("token_ids binary, decoded string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        encoder = word_encoder(vocabulary_file)
        ids = [encoder.encode(t) for t in texts]
        return pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(i) for i in ids]}, dtype="object")

    return encode_and_decode(text)


def decoded(token_ids: Column, vocabulary_file: str) -> Column:
    """Text of packed token ids.

    Where the ids are encoded in the same query, Spark would encode every text
    once more for this; ask :func:`encode_documents` for the decoded text instead.
    """

    @F.pandas_udf(StringType())
    def decode(ids: pd.Series) -> pd.Series:
        encoder = word_encoder(vocabulary_file)
        return pd.Series([encoder.decode(i) for i in ids], dtype="object")

    return decode(token_ids)


def encode_documents(docs: DataFrame, vocabulary_file: str | None = None, text_col: str = "text",
                     decoded_col: str | None = None) -> DataFrame:
    """``docs`` with token_ids (packed, see :func:`encoded`) and n_tokens.

    Null and empty texts have no tokens. Every row is kept, repeated rows
    included; existing columns of these names are replaced.
    ``vocabulary_file`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    With ``decoded_col``, that column holds the text the ids decode to.
    """
    vocabulary_file = vocabulary_file or default_vocabulary()
    if decoded_col:
        both = encoded_and_decoded(F.col(text_col), vocabulary_file)
        docs = docs.withColumns({"token_ids": both["token_ids"], decoded_col: both["decoded"]})
    else:
        docs = docs.withColumn("token_ids", encoded(F.col(text_col), vocabulary_file))
    return docs.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
