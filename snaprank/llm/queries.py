"""Each corpus operator applied to a whole table with its production settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm import (context_mixing, embedding_dedup, exact_dedup, lexicon, line_dedup, mixing, packing, quality,
                          sharding, simhash, token_files)
from snaprank.llm.shared import new_folder
from snaprank.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's ids, written to packed token files and read back."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer_path(), vocabulary=50_257, end_id=0)
    return token_files.read_documents(spark, path)


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts are at most one apart."""
    placed = sharding.shard_rows(read_table(spark, sf_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as the first load of a new digest index."""
    index = exact_dedup.open_index(spark, new_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(read_table(spark, sf_dir, "documents"), index, load="documents")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes of each document."""
    return mixing.mix(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path())


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, most_bits=3)


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


def lines_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a model of nine tenths of them."""
    return context_mixing.score_documents(read_table(spark, sf_dir, "documents"))


def quality_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    return quality.classify(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = lexicon.encode(docs, tokenizer_path(), check=True)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
