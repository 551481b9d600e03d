"""Every corpus operator and pipeline stage on nulls, empty and very long texts, repeats and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import (bpe_automaton, decontamination, fingerprints, language_id, license_scan, near_dedup, pii,
                          quality, queries, token_counts)

# Made-up texts; the card number and the addresses are invented for the test.
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog near the old river bank", "en", "a", 66),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank", "en", "a", 66),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank", "en", "a", 66),
    (3, "", None, None, None), (4, None, None, None, None), (None, "text without an id", "en", None, 18),
    (None, None, None, None, None), (5, "   \n\t ", "en", "b", 6), (6, "word " * 60_000, "en", "b", 300_000),
    (7, "x" * 150_000, "en", "b", 150_000), (8, "Mail me: ann@example.org or +1 (212) 555-0100", "en", "b", 45),
    (9, "漢字 Ünïcode 🙂 ΣΑΣ", "de", "c", 17),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Extra columns that share names with results or intermediate columns.
CLASHES = ["score", "predicted", "n_tokens", "token_ids", "lang_pred", "id", "task", "candidates", "root", "best", "held"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("mine") for c in CLASHES})


def _operators(spark):
    files = {n: os.path.join(os.environ["TOKENIZER_DIR"], f) for n, f in
             (("piece", "piece_bpe_32k.model"), ("word", "word_bpe_49k.json"))}
    items = spark.createDataFrame([(1, None), (None, "x"), (2, ""), (3, "old river bank")], "item_id long, text string")
    labelled = spark.createDataFrame([], "text string, quality int")
    model = quality.train_quality_model(labelled)
    return {
        "near_dedup": (near_dedup.near_duplicates, True),
        "quality": (lambda d: quality.classify_quality(d, model), True),
        "language": (lambda d: language_id.identify_language(d, language_id.language_prototypes(d)), True),
        "token_counts": (lambda d: token_counts.count_tokens(d, files["piece"]), True),
        "encoding": (lambda d: bpe_automaton.encode_documents(d, files["word"]), True),
        "fingerprints": (lambda d: d.select("doc_id", fingerprints.fingerprint(F.col("text"))), True),
        "personal_data": (lambda d: d.select("doc_id", pii.candidate_spans(F.col("text"))), True),
        "licences": (lambda d: license_scan.scan_licenses(d.withColumn("path", F.concat("source", F.lit("/f")))), True),
        "decontamination": (lambda d: decontamination.find_passages(d, items), False),
    }


def test_operators_keep_every_odd_row(spark, docs):
    for name, (operator, keeps_rows) in _operators(spark).items():
        result = operator(docs)
        found = result.collect()
        if keeps_rows:
            assert len(found) == len(ROWS), name
        else:
            # Both texts end with the words of item 3.
            assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 3), (2, 3)], name
        assert len({c.lower() for c in result.columns}) == len(result.columns), name
        assert operator(docs.limit(0)).count() == 0, name


def test_fingerprint_query_gives_one_row_per_document(spark, docs, scratch):
    changed = spark.createDataFrame([(2, "another text with the same id")], "doc_id long, text string")
    docs.select("doc_id", "text").union(changed).write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_fingerprints(spark, scratch).collect()
    ids = [r[0] for r in ROWS] + [2]
    assert sorted(str(r["doc_id"]) for r in found) == sorted(map(str, ids))
    assert all(r["fingerprint"] and (r["near_next"] is None) == (r["doc_id"] is None) for r in found)
    assert len({r["fingerprint"] for r in found if r["doc_id"] == 2}) == 2


def test_stages_return_the_columns_they_got(spark, docs, scratch):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for start in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, start, scratch)
            assert result.columns == docs.columns, name
            rows = result.collect()
            lost = {2} if name == "near_duplicates" else set()
            assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in start.collect()} - lost, name
    assert corpus_pipeline.run(spark, scratch).where("doc_id = 8").first()["text"] == "Mail me: <email> or <phone>"


def test_equal_rows_leave_one(spark):
    text = "one document of more than five words that stands in the table twice"
    docs = spark.createDataFrame([(1, text), (1, text), (2, "another text"), (None, "no id")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "None"]
