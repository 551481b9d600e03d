"""What workers keep between texts stays small, however long the texts' words are."""

from __future__ import annotations

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadflow.llm import bpe_automaton, language_id, token_counts


def _long_words(n: int) -> list[str]:
    rng = random.Random(8)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(33, 3000))) for _ in range(n)]


def test_long_words_are_right_and_not_kept():
    folder, words = os.environ["TOKENIZER_DIR"], _long_words(60)
    counter = token_counts.PieceCounter(token_counts.piece_counter(os.path.join(folder, "piece_bpe_32k.model")).ranks)
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    assert [counter.count(w) for w in words] == [len(model.encode(w)) for w in words]
    assert len(counter) == 0

    encoder = bpe_automaton.word_encoder(os.path.join(folder, "word_bpe_49k.json"))
    encoder.clear()
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for word in words:
        ids = np.frombuffer(encoder.encode(word), "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids
    assert len(encoder) == 0


def test_prototypes_do_not_depend_on_how_often_trigrams_are_folded(spark):
    texts = [(w, lang) for lang, w in zip(["a", "b"] * 20, _long_words(40), strict=True)]
    held = language_id.language_prototypes(spark.createDataFrame(texts, "text string, lang string"))
    vectors: dict[str, np.ndarray] = {}
    for text, lang in texts:
        packed, counts = language_id.trigrams(text)
        language_id._fold({lang: dict(zip(packed.tolist(), (counts / counts.sum()).tolist(), strict=True))}, vectors)
    assert all(np.allclose(held[lang], language_id.unit(v), atol=1e-5) for lang, v in vectors.items())
