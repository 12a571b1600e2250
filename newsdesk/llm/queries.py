"""The operators applied to the tables of a data folder; each takes (spark, data folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import (centroid_clustering, chunk_dedup, html_extraction, merge_dropout, packing, periodic_runs, quality_classifier,
                          quality_rules, simhash_dedup, token_counts, token_files, top_k_search)
from newsdesk.sources.tables import shared_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring and never learnt from (about a third)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels that models may learn from."""
    return (table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
            .select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on part of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality_classifier.fit(docs, quality_labels(spark, data_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for white space, and name the one that stays."""
    return chunk_dedup.equal_texts(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by text counts and by its n-grams' likeness to trusted documents."""
    docs = table(spark, data_dir, "documents")
    ratio = quality_rules.corpus_ratio(docs, quality_labels(spark, data_dir).where("label = 1"))
    return docs.select("doc_id", quality_rules.judge(F.col("text"), ratio).alias("rules")).select("doc_id", "rules.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those linked by at most two differing bits."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; each piece with a checksum of its ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files in ascending doc_id order, and describe what is read back."""
    folder = f"{shared_root(spark)}/llm-tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, folder).select(
        "doc_id", "start", (F.length("ids") / token_files.ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def varied_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with merge-dropout and check that it decodes to its text."""
    encoded = merge_dropout.encode_documents(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "lossless")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens under a unigram vocabulary whose scores are learnt from all documents."""
    docs, model = table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    count = token_counts.token_count(F.col("text"), model, token_counts.learn_scores(docs, model))
    return docs.select("doc_id", count.alias("n_tokens"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_main_text(table(spark, data_dir, "pages"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids in ten rounds of exact integer arithmetic."""
    return centroid_clustering.cluster_vectors(table(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    return top_k_search.highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: how many periodic runs its text has, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("brief"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.brief")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.brief")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
