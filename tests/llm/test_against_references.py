"""Corpus operators against brute force, the tokenizer libraries and held-out rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roadflow.llm import (bpe_automaton, decontamination, fingerprints, language_id, license_scan, near_dedup, pii,
                          quality, queries, token_counts, warc)
from roadflow.llm.components import connected_components

# Made-up words for generated texts.
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo") for b in ("da", "fe", "gu", "ho", "pi", "ra", "su", "zo")]
ODD_PIECES = ["  ", "\n", "é", "Σ", "İ", "漢字", "🙂", "\x00", "<|endoftext|>", "</s>", "▁", "'s", "12", "!!", "ſ", "Ა"]


def _texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice([rng.choice(WORDS), " ", " ", rng.choice(ODD_PIECES)]) for _ in range(rng.randint(0, 60)))
            for _ in range(n)]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(40):
        base = [rng.choice(WORDS) for _ in range(rng.randint(3, 90))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " \n".join(copy))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["kept"] for i in range(len(texts))] == [r == i for i, r in enumerate(root)]


def test_large_groups_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    base = [w + str(i) for i, w in enumerate(WORDS * 2)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(40)], "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (99, 99)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 80: 80, 90: 80, 99: 99}


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    texts = _texts(400, 1) + ["", " ", "a" * 3000, "ab" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["n_tokens"] for r in token_counts.count_tokens(docs, _file("piece_bpe_32k.model")).orderBy("doc_id").collect()]
    assert found == [len(x) for x in SentencePieceProcessor(model_file=_file("piece_bpe_32k.model")).encode(texts)]


def test_encoding_and_decoding_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    texts = _texts(400, 2) + ["", " ", "a" * 3000]
    docs = bpe_automaton.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          _file("word_bpe_49k.json"))
    rows = docs.withColumn("back", bpe_automaton.decoded(F.col("token_ids"), _file("word_bpe_49k.json"))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_query_encodes_every_text_once(spark, scratch):
    from hashlib import sha256

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    texts = _texts(50, 3) + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_encoding(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\(text#", plan)) == 1
    for text, row in zip(texts, found.orderBy("doc_id").collect(), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_automaton_equals_merging_by_rank():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "a"), ("aa", "aa"), ("ab", "ab")]
    automaton = bpe_automaton.Automaton(merges, ["a", "b"])
    for n in range(1, 9):
        for k in range(2**n):
            word = "".join("ab"[k >> i & 1] for i in range(n))
            tokens = list(word)
            for left, right in merges:
                i = 0
                while i < len(tokens) - 1:
                    if (tokens[i], tokens[i + 1]) == (left, right):
                        tokens[i : i + 2] = [left + right]
                    i += 1
            assert automaton.encode(word) == tokens


def test_passages_are_found_with_new_values_but_not_with_mixed_ones(spark):
    item = "Alice has 12 apples and gives 5 apples to Bob before she walks 3 km to the market and buys some more"
    new = item.replace("Alice", "Clara").replace("Bob", "David").replace("12", "40").replace("km", "miles")
    docs = spark.createDataFrame([(1, f"Some words first. {item} And more."), (2, f"intro text {new} outro"),
                                  (3, "nothing of the kind " * 9), (4, item[:40])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "short item")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["reworded"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(1, 7, False), (2, 7, True)}


def test_values_in_the_last_words_are_checked(spark):
    item = "the farmer counts his sheep every day and finds 12 black 12 white 12 grey"
    copies = [item, item.replace("12", "40"), "the farmer counts his sheep every day and finds 5 black 6 white 7 grey"]
    short = "how many legs have 12 cows and dogs"
    docs = spark.createDataFrame(list(enumerate([*copies, short.replace("12", "9")])), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, short)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["reworded"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0, False), (1, 0, True), (3, 1, True)}


def _found(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()}


def test_passages_are_found_in_any_letter_case(spark):
    item = "Yesterday Alice met Bob near Élan Station. Then Carol gave David 12 old maps. Later Erin asked Frank about Paris"
    assert _found(spark, [f"so {t} end" for t in (item, item.lower(), item.upper(), item.title())], [item]) == {(i, 0) for i in range(4)}


def test_items_without_telling_windows_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "12 + 7 + 30 + 4 + 15 + 6 + 71 + 8 + 9 =", "Ann Bob Carl Dora Emil Fay Gus Hal Ida"]
    texts = [f"some text before: {t} and after" for t in items] + [items[0].lower(), "What is the capital of Spain?", "1 2 3 4 5 6 7 8 9 10"]
    assert _found(spark, texts, items) == {(0, 0), (1, 1), (2, 2), (3, 0)}


def test_different_values_may_become_the_same(spark):
    item = "she buys 12 apples and 7 pears at the market and then walks back home with her friend"
    assert _found(spark, [item.replace("12", "5").replace("7", "5")], [item]) == {(0, 0)}


def test_personal_data_equals_plain_search(spark):
    # All numbers and addresses are invented; 4111111111111111 is the usual test card.
    texts = ["a@b.c.d_e@f.gh x@y", "1.2.3.4.5.6.7.8 300.1.2.3.4 v1.2.3", "4111 1111-1111 1111 4111111111111112 12--34",
             "+1 (212) 555-0100, +49 1 +12345678901234567", "é🙂 ann@example.org " * 700, "4111 1111 1111 1111 5"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, value: str) -> bool:
        digits = re.sub(r"\D", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "phone": 8 <= len(digits) <= 15, "card": 16 <= len(digits) <= 19 and luhn,
                "ip": kind == "ip" and all(int(p) <= 255 for p in value.split("."))}[kind]

    want = [",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, t) if holds(k, m[0]))
            for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    spans = F.filter(pii.candidate_spans(F.col("text")), lambda s: s["base"])
    assert [r[0] for r in docs.orderBy("i").select(pii.spans_as_text(spans)).collect()] == want


def test_personal_data_is_counted_by_kind(spark, scratch):
    # All numbers and addresses are invented; 4111111111111111 is the usual test card.
    texts = ["4111 1111 1111 1111", "1.2.3.4 and 5.6.7.8", "a@b.org c@d.org e@f.org +1 212 555 0100", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data(spark, scratch).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(r) for r in found] == [(0, 0, 1, 0), (0, 2, 0, 0), (3, 0, 0, 1), (0, 0, 0, 0)]


def test_masking_leaves_nothing_of_overlapping_spans(spark):
    # The number and the address are invented; part of the number reads as an IP address.
    row = spark.createDataFrame([("call +33.1.23.45.67.89 or write to a@b.org now",)], "text string")
    spans = F.filter(pii.candidate_spans(F.col("text")), lambda s: s["base"])
    assert row.select(pii.masked(F.col("text"), spans)).first()[0] == "call <phone> or write to <email> now"


def test_fingerprints_fall_with_edits_and_order(spark):
    rng = random.Random(8)
    words = [f"{rng.choice(WORDS)}{rng.choice(WORDS)}{i}" for i in range(400)]
    texts = [words, words, words[:350] + ["new"] * 50, words[:200] + ["new"] * 200, words[200:] + words[:200], words[::-1]]
    row = spark.createDataFrame([[" ".join(t) for t in texts]], [f"t{i}" for i in range(6)])
    near = row.select(*[fingerprints.likeness(fingerprints.fingerprint(F.col("t0")), fingerprints.fingerprint(F.col(f"t{i}")))
                        for i in range(1, 6)]).first()
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[4] == 0 and near[3] > 0.8
    ids = spark.createDataFrame([(i,) for i in (3, 50_000, 7, 123_456, 7)], "doc_id long")
    assert dict(fingerprints.following(ids).collect()) == {123_456: 50_000, 50_000: 7, 7: 3, 3: 123_456}


def _murmur(values: list[int]) -> int:
    """Spark's hash of several longs."""
    def turned(x: int, by: int) -> int:
        return (x << by | x >> (32 - by)) & 0xFFFFFFFF

    h = 42
    for value in values:
        for half in (value & 0xFFFFFFFF, value >> 32 & 0xFFFFFFFF):
            h = turned(h ^ turned(half * 0xCC9E2D51 & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF, 13) * 5 + 0xE6546B64 & 0xFFFFFFFF
        h ^= 8
        h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
        h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
        h ^= h >> 16
    return h


def _order_minhash(words: list[str]) -> str:
    """A fingerprint by plain loops."""
    def signed(digest: int) -> int:
        return digest - 2**64 if digest >= 2**63 else digest

    seen: dict[int, int] = {}
    keys = []
    for place, word in enumerate(words):
        key = xxhash.xxh64(word.encode(), 42).intdigest()
        key = xxhash.xxh64(words[place - 1].encode(), key).intdigest() if place else key
        number = seen[key] = seen.get(key, -1) + 1
        twice = xxhash.xxh64(key.to_bytes(8, "little"), 42).intdigest()
        keys.append((signed(xxhash.xxh64(number.to_bytes(4, "little"), twice).intdigest()), place))
    chosen = [key for key, _ in sorted(sorted(keys)[: fingerprints.SELECTED], key=lambda k: k[1])]
    return "".join(f"{_murmur(([key, chosen[i - 1]] if i else [key])):08X}" for i, key in enumerate(chosen))


def test_fingerprints_equal_plain_loops_and_survive_small_edits(spark):
    rng = random.Random(6)
    lists = [f"{rng.choice(WORDS)}{i}" for i in range(2000)]
    letters = [chr(rng.randint(0x4E00, 0x4EFF)) for _ in range(5000)]
    texts = ["\n".join(lists), "\t ".join([*lists[:900], "new", *lists[901:]]), "".join(letters),
             "".join([*letters[:2500], "新", *letters[2501:]]), "one two one two one two", "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [r[0] for r in rows.orderBy("i").select(fingerprints.as_text(fingerprints.fingerprint(F.col("text")))).collect()]
    # The place after the last character of such a script ends a word too.
    words = [t.split() if i not in (2, 3) else [*t, ""] for i, t in enumerate(texts)]
    assert found == [_order_minhash(w) for w in words]

    def alike(one: str, other: str) -> float:
        sets = [{f[i : i + 8] for i in range(0, len(f), 8)} for f in (one, other)]
        return len(sets[0] & sets[1]) / len(sets[0] | sets[1])

    assert alike(found[0], found[1]) > 0.8 and alike(found[2], found[3]) > 0.8


def test_frequent_pairs_leave_room_for_the_rest_of_a_text(spark):
    # Made-up log lines: one word 300 times, then one of two ends.
    ends = [" ".join(f"{end}{i}" for i in range(100)) for end in "ab"]
    rows = [(i, f"word{i} " * 300 + end) for i in range(2000) for end in ends]
    found = spark.createDataFrame(rows, "i int, text string").select("i", fingerprints.fingerprint(F.col("text")).alias("f"))
    assert found.groupBy("i").agg(F.count_distinct("f").alias("n")).where("n < 2").count() == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/c/LICENSE.txt", "Licensed under CC BY 4.0."),
            (4, "a/c/d/y.py", "code"), (5, "z.py", "no notice"), (6, "a/c/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
            (7, None, "code"), (8, "a/w.py", "he lost his driving license on the way home that day")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r["doc_id"]: (r["license"], r["license_dir"]) for r in found.collect()} == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("CC-BY-4.0", None), 4: ("CC-BY-4.0", "a/c"), 5: (None, None),
        6: ("Apache-2.0", None), 7: (None, None), 8: ("MIT", "a")}


def test_archives_give_back_every_capture_in_order(spark, scratch):
    page = "<p>" + "same " * 40
    # A payload that looks like a record must not end the one that holds it.
    rows = [(5, "http://b.org/x", page), (2, "http://www.a.org/y#top", page), (9, "http://a.org/y", "\r\n\r\nWARC/1.1\r\n" * 20),
            (4, None, None), (None, "http://a.org", page), (6, "http://a.org/z", "é"), (7, "http://a.org/z", "é")]
    captures = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("captured_at", F.lit("2024-05-01").cast("timestamp"))
    warc.write_archives(captures, f"{scratch}/archives")
    records = warc.read_archives(spark, f"{scratch}/archives")
    read = {r["id"]: r for r in records.collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in read.items()} == {
        5: ("revisit", 2), **{i: ("response", None) for i in (2, 9, 4, None, 6, 7)}}
    assert all(read[i]["payload"] == (p or "") for i, _, p in rows if i != 5)
    assert read[5]["payload_digest"] == read[2]["payload_digest"] and read[5]["payload_bytes"] == len(page)
    index = warc.merged_index(records).orderBy("part", "row").collect()
    keys = [r["url_key"] for r in index]
    assert keys == sorted(keys) and len(index) == len(rows) and keys.count("org,a)/y") == 2


def test_runs_merge_in_order():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted((rng.randrange(50), None) for _ in range(rng.randrange(20))) for _ in range(count)]
        assert [o for o, _ in warc.merge_runs(runs)] == sorted(o for run in runs for o, _ in run)


def test_held_out_accuracy(spark, sf001):
    language = queries.language_identification(spark, sf001).join(queries.table(spark, sf001, "documents"), "doc_id")
    right, total = language.where("held_out").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.97 * total
    scored = queries.quality_classifier(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id")
    right, total = scored.where("held_out").agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert right >= 0.9 * total


def test_factorised_pairs_equal_the_double_sum():
    rng = np.random.default_rng(1)
    size = quality.SIZE
    model = quality.FactorisationMachine(0.1, rng.normal(size=size), rng.normal(size=(size, 3)), np.zeros(size), np.ones(size))
    x = np.where(rng.random(size) < 0.05, rng.normal(size=size), 0)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(size) for j in range(i))
    assert np.isclose(model.margin(x[None])[0], 0.1 + x @ model.weights + pairs)
