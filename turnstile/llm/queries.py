"""The operators applied to the tables of a data folder, with their usual settings.

Every function takes a session and the folder and returns one row per document, vector or
conversation.  Long results are given as digests; the operators themselves return the real ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (bpe, chat, divergence, embeddings, fingerprints, language_model, mixing, packing, quality,
                           sharding, simhash, toxicity, whitening)
from turnstile.llm.tables import id_remainder, pin, table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKED_TOKENIZER = "byte_bpe_50k.json"
#: Scores from which a document counts as toxic, and as good enough.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights 1, 2, 3 takes of every document."""
    return mixing.mix_amounts(table(spark, root, "documents"))


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    encoded = bpe.encode(table(spark, root, "documents"), ranks_path())
    return bpe.decode(encoded, ranks_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"))


def conversation_format(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted strings."""
    return chat.conversation_digests(chat.format_conversations(turns))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of three-word shingles, linked at two or fewer differing bits."""
    return simhash.near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", (id_remainder(F.col("doc_id")) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; documents of the held-out fold lent no labels."""
    docs = table(spark, root, "documents")
    score = toxicity.scorer(spark, toxicity.train(docs, table(spark, root, "labels")))
    return _scored(docs, score(F.col("text")), TOXIC_FROM)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; documents of the held-out fold lent no labels."""
    docs = table(spark, root, "documents")
    score = quality.scorer(spark, quality.train(docs, table(spark, root, "labels")))
    return _scored(docs, score(F.col("text")), GOOD_FROM)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of the text with its second half exchanged."""
    return fingerprints.edited_likeness(table(spark, root, "documents"))


def text_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts kept together."""
    return sharding.balanced_shards(table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, by a model of the documents whose id remainder is not 1."""
    docs = table(spark, root, "documents")
    held_out = id_remainder(F.col("doc_id")) == 1
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and its own words."""
    return divergence.source_divergences(table(spark, root, "documents")).select("lang", "source", "part", "item", "value", "rank")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened principal components of every embedding."""
    return whitening.whitened(table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PACKED_TOKENIZER))
    slim = pin(pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32")))
    return packing.pack(slim)
