"""From raw documents to training input: filter, de-duplicate, cut repeats, mix sources, encode.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` from the folder and returns the encoded documents. Each stage
is written as Parquet before the next one reads it, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm import minhash, mixing, pieces, queries, repeats, toxicity
from eventscope.llm.components import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, data_dir), queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80 percent or more."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the 100-byte strings that occur earlier in the corpus."""
    texts = repeats.texts_without_repeats(docs)
    return texts.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else texts


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by source weight, up to three times each, in shuffled shards."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each text, with the digest of the text they decode to."""
    return pieces.encoded_and_decoded(docs, queries.vocabulary(queries.PIECES))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
