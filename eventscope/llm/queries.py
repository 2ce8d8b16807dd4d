"""Corpus jobs over a folder of tables (``documents``, ``labels``, ``pages``, ``embeddings`` as ``<name>.parquet``)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm import centroids, decontamination, hamming, importance, main_text, manifest, minhash, mixing, order_minhash, pieces, repeats, toxicity

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
TOXIC_FROM = 0.7
MOST_EXAMPLES = 20_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a fixed third, to measure classifiers on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def examples(labels: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """A fixed random choice of ``most`` labelled rows at most: few enough to broadcast, so no text is shuffled."""
    return F.broadcast(labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    drawn = mixing.draws(table(spark, data_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 100-byte strings that occur earlier in the corpus, as a digest with counts."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, data_dir, "pages")
    return main_text.extracted(pages, main_text.fit_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by 85 percent or more."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), 85)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(table(spark, data_dir, "documents").select("doc_id", "text").join(examples(labels), "doc_id"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, and the decision at 0.7."""
    scores = toxicity.toxicity_scores(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints that follow edit distance, checked against an edited version of each document."""
    return order_minhash.edit_fingerprints(table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by likeness to those labelled as good, as many as the labels' share of good ones suggests."""
    labels = table(spark, data_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resampled(documents, 1.0 if share is None else share, ratios=importance.fit_ratios_to(documents, good))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the digest of the text they decode to."""
    return pieces.encoded_and_decoded(table(spark, data_dir, "documents"), vocabulary(PIECES))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = table(spark, data_dir, "embeddings")
    return hamming.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle tree over all, and whether a fifth of them, with lower-cased texts, are found out."""
    documents = table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    records = documents.select(
        "doc_id",
        "source",
        manifest.record_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, manifest.record_digest(*fields, lowered)).alias("changed_leaf"),
    )
    proven = manifest.manifest(records, "leaf", "source", "doc_id").withColumn(
        "folded_root", manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("siblings"))
    )
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.proof_text(F.col("siblings")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word windows of benchmark items, and in those of which items."""
    found = decontamination.benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster among 16, found in three rounds, with its distance from the centroid."""
    found = centroids.clusters(table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", centroids.centroid_digest(F.col("centroid"))).drop("centroid")
