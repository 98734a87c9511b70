"""Jobs of ``(spark, data_dir)`` that run the text and embedding operators on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.licenses import document_licenses, known_license_digests
from creditflow.llm.near_vectors import near_duplicate_vectors
from creditflow.llm.nearest import nearest_neighbours
from creditflow.llm.packing import pack_documents
from creditflow.llm.scratch import scratch_path
from creditflow.llm.toxicity import fit_toxicity, score_toxicity
from creditflow.llm.repeated_passages import remove_repeated_passages
from creditflow.llm.sentence_pieces import decode_documents, encode_documents
from creditflow.llm.similar_documents import similar_documents
from creditflow.llm.token_store import read_token_store, write_token_store
from creditflow.llm.url_rules import judge_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scanned_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return document_licenses(_table(spark, data_dir, "documents"), known_license_digests(spark))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id, from which no label is learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that never saw the labels of the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    packed = pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token store and read back: places and checksums."""
    path = scratch_path(spark, "token-store")
    write_token_store(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with SentencePiece and decoded again: checksums of both."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", "n_tokens", F.crc32("token_ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words that an earlier one has: counts and a checksum."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents linked by four fifths of their five-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl's host and path rules on every page."""
    rules = spark.sql(
        """SELECT * FROM VALUES
        ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
        AS rules(host, path, verdict)"""
    )
    return judge_pages(_table(spark, data_dir, "pages"), rules)
