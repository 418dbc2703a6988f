"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before has kept and returns those it keeps; the last
returns token ids.  ``run`` writes every stage's result to the shared checkpoint folder and goes on
from there, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import bpe, mixing, quality, simhash, toxicity
from turnstile.llm.queries import GOOD_FROM, TOXIC_FROM, ranks_path
from turnstile.llm.tables import pin, table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't read as toxic."""
    score = toxicity.scorer(spark, toxicity.train(docs, table(spark, root, "labels")))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of sufficient quality."""
    score = quality.scorer(spark, quality.train(docs, table(spark, root, "labels")))
    return docs.where(score(F.col("text")) >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources mixed to their weights: documents repeated or left out."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and where each token ends in it."""
    return bpe.encode(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, root))
    return docs
