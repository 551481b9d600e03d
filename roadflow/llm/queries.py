"""Corpus jobs by name: each reads the tables of a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe_automaton, decontamination, fingerprints, language_id, main_text, near_dedup
from roadflow.llm import page_layouts, pii, quality, token_alignment, token_counts, warc
from roadflow.llm.components import saved
from roadflow.session import new_run_dir

TOKENIZERS = "TOKENIZER_DIR"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int):
    """Fold of a row by the CRC-32 of its key as text, so a row keeps its fold in every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return decontamination.find_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                         table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document.

    In the edited copy the last third of the text is replaced by the start of
    the next document, by descending id. Every row gives one row. Of several texts with one id, one is
    the next document of the id before; rows without id have no next document, so their copy only lacks its end.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars, digest = F.length("text"), F.xxhash64("text")
    with_id = docs.where("doc_id IS NOT NULL")
    # One row per id: its longest text, as those with an equal digest are the same.
    signed = saved(with_id
                   .select("doc_id", F.struct(n_chars.alias("n_chars"), digest.alias("digest"), fingerprints.fingerprint(F.col("text")).alias("signature")).alias("one"))
                   .groupBy("doc_id").agg(F.max("one").alias("one")).select("doc_id", "one.*"), "fingerprints")
    known = signed.select("doc_id", F.col("digest").alias("known"), "signature")
    # Of the next text, only as much is sent on as the edited copy takes.
    wanted = signed.select("doc_id", _third("n_chars").alias("cut")).join(fingerprints.following(signed), "doc_id").select(
        F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "cut")
    # Both joins of the texts use the same columns and key, so the texts are shuffled once.
    chosen = digest == F.col("known")
    given = (with_id.join(wanted.join(known, "doc_id"), "doc_id").groupBy(F.col("for_id").alias("doc_id"))
             .agg(F.max(F.when(chosen, F.expr("left(text, cut)"))).alias("start"), F.max("signature").alias("following")))
    edited = with_id.join(given.join(known, "doc_id"), "doc_id").unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
    edited = edited.withColumns({"n_chars": n_chars, "digest": digest}).withColumn("cut", _third("n_chars"))
    edited = edited.withColumn("edited", F.expr("concat(left(text, n_chars - cut), left(coalesce(start, ''), cut))"))
    edited = edited.withColumns({
        "signature": F.when(F.col("digest") == F.col("known"), F.col("signature")).otherwise(fingerprints.fingerprint(F.col("text"))),
        "edited_signature": fingerprints.fingerprint(F.col("edited"))})
    return edited.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("signature")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(F.col("signature"), F.col("following")).alias("near_next"))


def _third(length: str) -> Column:
    return F.floor(F.col(length) / 3).cast("int")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", pii.candidate_spans(F.col("text")).alias("candidates"))
    docs = saved(docs, "candidates")
    chosen = pii.chosen_spans(F.col("candidates"), pii.train_span_classifier(docs))
    base = F.filter("candidates", lambda s: s["base"])
    counts = [pii.count_kind(base, kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return docs.select("doc_id", *counts, F.sha2(pii.spans_as_text(base), 256).alias("base_sha256"),
                       pii.spans_as_text(chosen).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, and the one that stays of each."""
    return near_dedup.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows outside fold 0 of 5."""
    docs = table(spark, folder, "documents")
    model = fit_quality(spark, folder)
    scored = quality.classify_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def fit_quality(spark: SparkSession, folder: str) -> quality.FactorisationMachine:
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "quality")
    return quality.train_quality_model(table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the rows outside fold 2 of 4."""
    docs = table(spark, folder, "documents")
    prototypes = language_id.language_prototypes(docs.where(fold("doc_id", 4) != 2).select("text", "lang"))
    found = language_id.identify_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ[TOKENIZERS], "word_bpe_49k.json")
    docs = bpe_automaton.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), vocabulary,
                                          decoded_col="decoded")
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in every document."""
    a, b = (os.path.join(os.environ[TOKENIZERS], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), a, b)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    model = main_text.train_page_model(page_layouts.labelled_pages())
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"), model)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return their merged index."""
    path = new_run_dir(spark, "archives")
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages.withColumn("captured_at", F.current_timestamp()), path)
    # Cutting ranges reads the entries more than once; the archives are parsed once.
    entries = saved(warc.read_archives(spark, path).drop("payload"), "captures")
    return warc.merged_index(entries).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", "refers_to", "url_key", "captured_at", "part", "row")
