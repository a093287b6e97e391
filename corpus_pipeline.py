"""From crawled documents to packed training sequences.

Each stage gets what the one before kept and decides for good: toxic and poor
documents go, one document of each group of near duplicates stays, secrets are
masked, and what remains is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import corpus, near_duplicates, packing, quality, secret_scan, toxicity

#: Documents that share this percentage of their word shingles are taken for one.
SAME_PERCENT = 80


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.train(docs, corpus.table(spark, sf_dir, "labels")))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.drop_poor(docs, quality.train(docs, corpus.table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs, SAME_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored and read again."""
    folder = corpus.run_folder(spark, "pipeline")
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.store(stage(spark, docs, sf_dir), folder, name.replace(" ", "-"))
    return docs
