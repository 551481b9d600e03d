"""Spelling variants equal a comparison of all words with all words."""

from __future__ import annotations

import random

import pytest

from roadflow.llm import spelling_variants as sv


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(vocab: dict[str, int], factor: int) -> list[tuple]:
    forms, rows = {}, []
    for word, n in vocab.items():
        found = sorted((-vocab[o], o) for o in vocab if near(word, o))
        if found and -found[0][0] >= factor * n:
            forms[word] = found[0][1]
        rows.append((word, n, len(found)))
    out = []
    for word, n, n_near in rows:
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, n, n_near, vocab.get(forms.get(word))))
    return sorted(out)


@pytest.mark.parametrize("max_blocks", [sv.MAX_BLOCKS, 1])
def test_groups_equal_brute_force_with_large_and_overfull_filters(spark, max_blocks):
    rng = random.Random(3)
    vocab = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))): rng.choice([2, 2, 3, 25, 300]) for _ in range(400)}
    vocab |= {"x" * 3000: 2, "x" * 3001: 40, "x" * 2999 + "y": 2}
    words = spark.createDataFrame(list(vocab.items()), "word string, n long")
    got = sv.spelling_variants(words, 10, max_blocks).collect()
    assert sorted(map(tuple, got)) == expected(vocab, 10)


def test_forms_are_followed_to_the_last(spark):
    vocab = {"colouur": 2, "colour": 20, "color": 200, "colon": 2000, "thing": 5}
    got = {r["word"]: (r["form"], r["root"]) for r in sv.spelling_variants(
        spark.createDataFrame(list(vocab.items()), "word string, n long")).collect()}
    assert got == {"colouur": ("colour", "colon"), "colour": ("color", "colon"), "color": ("colon", "colon"),
                   "colon": (None, "colon"), "thing": (None, "thing")}


def test_words_of_odd_texts(spark):
    texts = ["Grüße an ÉCOLES, école-école", "GRÜßE grüße", None, "", "abc123defghijk x²", "defghijk"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = sv.vocabulary(sv.letter_runs(docs, min_letters=5), 5, 1)
    # Letters beyond A-Z keep their case.
    assert {r["word"]: r["n"] for r in got.collect()} == {"grüße": 2, "Écoles": 1, "école": 2, "grÜße": 1, "defghijk": 2}


def test_empty_vocabulary(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
