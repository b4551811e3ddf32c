"""The operators applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlag.inputs import read_table
from transitlag.llm.bpe import encode_documents
from transitlag.llm.captures import archived_captures
from transitlag.llm.languages import predict_held_out
from transitlag.llm.lines import remove_repeated_lines
from transitlag.llm.mixing import mix_sources
from transitlag.llm.passages import remove_repeated_passages
from transitlag.llm.quality import judge_quality
from transitlag.llm.search import search
from transitlag.llm.simhash import near_duplicates
from transitlag.llm.token_files import token_stream


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of all sources at their target weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs)
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it passes the quality rules."""
    verdicts = judge_quality(read_table(spark, folder, "documents"), keep=["doc_id"])
    return verdicts.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance",
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_documents(read_table(spark, folder, "documents"), path)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_archive(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Where every document lies in the stream of all token ids, read back from compressed files."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stream = token_stream(read_table(spark, folder, "documents"), path, end_id)
    return stream.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    groups = near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a digest of what is left."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive says, in the order of the merged capture index."""
    captures = archived_captures(read_table(spark, folder, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or but for two edits."""
    left = remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_lines", "n_removed", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each document whose id is divisible by 100, by all its words."""
    docs = read_table(spark, folder, "documents")
    queries = docs.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries, k=10)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text, learned from three quarters of the documents and tested on the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return predict_held_out(docs, F.coalesce(held_out, F.lit(False))).select("row.doc_id", "held_out", "lang_pred", "score")
