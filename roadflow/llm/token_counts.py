"""Token counts of whole texts under a sentencepiece byte-pair model, without building ids.

A text's characters form a linked list. A heap holds every adjacent pair that
the vocabulary can join; the pair of best rank, leftmost on ties, is popped and
joined until none is left. The count is the initial symbols minus the joins, so
no token ids are produced. Characters outside the vocabulary count one token
per UTF-8 byte, as the model's byte fallback does.

Texts are cut only where no vocabulary entry can reach across, so each distinct
short run of characters is counted once per worker and kept in a cache of bounded size.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACE = "▁"
# Longer runs seldom recur, and would let the cache grow with the texts.
CACHE_ENTRIES, CACHED_LENGTH = 1_000_000, 32
# Words apart from what follows them, or, for a vocabulary with entries across that border,
# everything up to the next space.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_CUTS = [re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+"),
         re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile("(?s).+")]


class PieceCounter(dict):
    """Counts by run of text, filled on first use; ``ranks`` orders the vocabulary, best first."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.cut = next(c for c in _CUTS if all(len(c.findall(piece)) == 1 for piece in ranks))

    def __missing__(self, run: str) -> int:
        count = self.count_run(run)
        if len(run) > CACHED_LENGTH:
            return count
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[run] = count
        return count

    def count_run(self, run: str) -> int:
        ranks, size = self.ranks, len(run)
        symbols: list[str | None] = list(run)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := run[i : i + 2]) in ranks]
        heapq.heapify(heap)
        joins = 0
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            # An entry is stale when either symbol has since been joined to another.
            if symbols[i] is None or j >= size or symbols[i] + symbols[j] != joined:
                continue
            symbols[i], symbols[j] = joined, None
            after[i] = k = after[j]
            joins += 1
            if k < size:
                before[k] = i
                if (pair := joined + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + joined) in ranks:
                heapq.heappush(heap, (ranks[pair], h, pair))
        extra_bytes = sum(len(c.encode("utf-8", "replace")) - 1 for c in run if c not in ranks)
        return size - joins + extra_bytes

    def count(self, text: str | None) -> int:
        """Tokens of one text; 0 for null and empty texts."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.cut.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a sentencepiece model file, loaded once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return PieceCounter({model.id_to_piece(i): -model.get_score(i) for i in plain})


def token_count(text: Column, model_file: str) -> Column:
    """Column of the token count of ``text``; the model file must be readable on every worker."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model_file)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str | None = None, text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Null and empty texts have 0 bytes and tokens. Every row is kept, repeated
    rows included; existing columns of these three names are replaced.
    ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.col(text_col)
    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "n_tokens": token_count(text, model_file)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
