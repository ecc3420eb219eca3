"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.alignment import align_tokenizers
from demandcast.llm.bit_slices import find_top_products
from demandcast.llm.exact_dedup import find_copies
from demandcast.llm.language import identify_languages
from demandcast.llm.mixing import mix_sources
from demandcast.llm.near_dedup import find_near_copies
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality import score_quality
from demandcast.llm.ranking import rank_in_groups
from demandcast.llm.repeated_text import remove_repeats
from demandcast.llm.sharding import assign_shards
from demandcast.llm.storage import read_input, stored
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.vectors import find_near_vectors
from demandcast.llm.whitening import whiten_vectors

#: Documents with more tokens don't fit a short context.
TOKEN_LIMIT = 512
SHARDS = 40


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in ``folder``, or else in the one that TOKENIZER_DIR names; the byte-level BPE by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with weighted sources."""
    mixed = mix_sources(read_input(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a short context."""
    counted = count_tokens(read_input(spark, data_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, told by their id, is never learned from."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    return remove_repeats(read_input(spark, data_dir, "documents")).drop("kept_text")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return find_near_vectors(read_input(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    packed = pack_documents(read_input(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from those with labels."""
    return score_quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies but for the case of A to Z, and the one that stays of each group."""
    return find_copies(read_input(spark, data_dir, "documents"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return find_near_copies(read_input(spark, data_dir, "documents"), words=4)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    docs = read_input(spark, data_dir, "documents")
    size, crc = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16, F.crc32(F.coalesce("text", F.lit("")))
    sized = docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"))
    placed = assign_shards(assign_shards(sized, "doc_id", [1] * SHARDS), "doc_id", [1] * (SHARDS + 1), "grown_shard")
    slots = rank_in_groups(stored(placed, "shards"), ["shard"], ["doc_id"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("rank").alias("slot"), "grown_shard")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, scaled to variance 1."""
    return whiten_vectors(read_input(spark, data_dir, "embeddings"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, among all others."""
    vectors = read_input(spark, data_dir, "embeddings")
    return find_top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    aligned = align_tokenizers(read_input(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"))
    return aligned.drop("groups")
