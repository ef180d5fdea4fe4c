"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents its predecessor kept and the folder
of the stored tables, and returns documents with the same columns; the last one
adds their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import bytebpe, contamination, linededup, simhash, toxicity
from wxlake.llm.tables import crc_remainder, stored

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labelled ones outside the held-out quarter, is below TOXIC_FROM."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(crc_remainder(F.col("doc_id"), 4) != 2)
    model = toxicity.train(*toxicity.training_sample(docs, labels))
    return toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus."""
    return linededup.without_repeated_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are at most two bits apart."""
    return simhash.one_of_each(spark, docs, words_per_shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not largely repeat passages of the benchmark."""
    return contamination.without_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the byte-level BPE ids of their texts in ``ids``."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return bytebpe.encode_documents(docs, bytebpe.BpeFile(spark, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
