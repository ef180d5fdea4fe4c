"""The training-data operators over the stored tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Each function takes the session and the folder of the tables and returns one
row per input row (per query and rank for the vector search), with digests in
place of long texts and id lists.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import (bytebpe, collocations, contamination, linededup, piecebpe, pitmanyor, repeats, simhash, tokenfiles, toxicity,
                        urlfilter, vectorcodes, vectors)
from wxlake.llm.tables import crc_remainder

URL_RULES = [urlfilter.Rule("net", "/", "block"), urlfilter.Rule("example.net", "/en/", "allow"),
             urlfilter.Rule("example.com", "/de/", "block"), urlfilter.Rule("org", "/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for each one whose id is divisible by 20."""
    return vectors.nearest_vectors(spark, _table(spark, root, "embeddings"), F.col("id") % 20 == 0)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document inside 13-word passages of the benchmark, and the items they come from."""
    found = contamination.contamination(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, give or take two characters."""
    return linededup.repeated_lines(spark, _table(spark, root, "documents")).drop("row")


def byte_bpe_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the many-language byte-level vocabulary, decode it again, and digest both."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return bytebpe.encoding_digests(_table(spark, root, "documents"), bytebpe.BpeFile(spark, path))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents by fingerprints of three-word shingles at most two bits apart."""
    found = simhash.near_duplicates(spark, _table(spark, root, "documents"), 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token ids in doc_id order, each closed by id 1, and read the files back."""
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    tokenizer = json.loads(definition)
    size = 1 + max([*tokenizer["model"]["vocab"].values(), *(t["id"] for t in tokenizer["added_tokens"])])
    return tokenfiles.write_and_read(spark, _table(spark, root, "documents"), definition, size, end_id=1)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a model learnt from the documents outside the held-out seventh."""
    return pitmanyor.score_texts(spark, _table(spark, root, "documents"), crc_remainder(F.col("doc_id"), 7) == 2)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by host and path rules, the rest by unwanted host names."""
    return urlfilter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the bytes of 100-byte strings that started earlier in the corpus."""
    found = repeats.without_repeats(spark, _table(spark, root, "documents"), 100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out quarter."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train(*toxicity.training_sample(docs, labels.where(~held_out)))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of up to five words that hold together best in the documents of each language."""
    return collocations.collocations(spark, _table(spark, root, "documents"))


def piece_bpe_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary, project its pieces to bytes, decode it, and digest all three."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return piecebpe.piece_digests(_table(spark, root, "documents"), piecebpe.PieceFile(spark, path))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 codes of one byte, with the error this makes, by codebooks of 64 entries."""
    return vectorcodes.compress_vectors(spark, _table(spark, root, "embeddings"))
