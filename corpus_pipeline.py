"""Turn a folder of documents into packed training sequences.

The stages run in order, each on what the one before it kept.  A stage takes
``(spark, docs, data_dir)``; all but the last return the columns of ``docs``.
Every stage's result is written to the cluster's shared folder and read back, so
a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.packing import pack_documents
from creditflow.llm.queries import held_out
from creditflow.llm.repeated_passages import remove_repeated_passages
from creditflow.llm.scratch import stored
from creditflow.llm.similar_documents import similar_documents
from creditflow.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, scores below one half.

    Documents without an id stay: a score could not be traced back to them.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group that shares most of its word shingles.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = stored(similar_documents(docs), "groups")
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has.

    Texts without such passages stay as they are; documents of which nothing is
    left go.  ``n_chars``, where there is one, follows the text.
    """
    cut = remove_repeated_passages(docs, carry=True).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars"))
    return cut.select(
        *(changed.get(f.name, F.col(f"document.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema.fields)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
