"""From raw documents to token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, as it
changed them; the last one adds their token ids. ``run`` writes every stage's result to the
cluster's shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe_automaton, decontamination, near_dedup, pii, quality, queries
from roadflow.llm.components import saved

QUALITY_THRESHOLD = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the folder's labels, scores at the threshold or above."""
    model = queries.fit_quality(spark, folder)
    return docs.where(quality.quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each component of near-duplicates, the document with the smallest id; of equal rows with an id, one."""
    # Only rows whose id is repeated are compared, so the other texts are not shuffled for it.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    docs = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").distinct())
    found = near_dedup.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(found.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the folder's benchmark."""
    found = decontamination.find_passages(docs.select("doc_id", "text"), queries.table(spark, folder, "benchmark"))
    return decontamination.remove_contaminated(docs, found)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    classifier = pii.train_span_classifier(docs.select(pii.candidate_spans(F.col("text")).alias("candidates")))
    spans = pii.chosen_spans(pii.candidate_spans(F.col("text")), classifier)
    masked = docs.withColumn("text", pii.masked(F.col("text"), spans))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with token_ids, packed as 32-bit integers, and n_tokens."""
    return bpe_automaton.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
