"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and works on everything the stage
before it kept. All but the last return the columns of ``documents``. Models and
corpus statistics are learnt from the folder's own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import chunk_dedup, packing, quality_classifier, quality_rules, simhash_dedup
from newsdesk.llm.groups import staged
from newsdesk.llm.queries import quality_labels, table, tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text counts or read unlike trusted documents."""
    ratio = quality_rules.corpus_ratio(table(spark, data_dir, "documents"), quality_labels(spark, data_dir).where("label = 1"))
    return docs.where(quality_rules.judge(F.col("text"), ratio)["kept"])


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = quality_classifier.fit(table(spark, data_dir, "documents"), quality_labels(spark, data_dir))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    return chunk_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of linked fingerprints."""
    return simhash_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left and cut it into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
