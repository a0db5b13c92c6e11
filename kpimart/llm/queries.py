"""Ready-made corpus jobs: each reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpimart.llm import (
    backoff_scores, bit_planes, byte_pairs, decontamination, near_duplicates, packing, pii_surrogates, quality_rules, url_aliases,
)
from kpimart.sources.tables import read_table
from kpimart.sources.workspace import fresh_folder

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def surrogate_key() -> str:
    """The secret that stand-ins for personal data depend on.

    Set SURROGATE_KEY to get the same stand-ins in every run. Without it, each
    process draws a random key, so that nobody can test guesses.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, by URL_RULES and the page's aliases."""
    pages = read_table(spark, folder, "pages")
    return url_aliases.judge_urls(pages, url_aliases.page_links(pages), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token planes and read the written file document by document."""
    path = fresh_folder(spark, "token-planes")
    bit_planes.write_token_planes(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return bit_planes.read_token_planes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the passage that holds each."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal or nearly equal texts that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with stand-ins for the personal data in their texts."""
    return pii_surrogates.replace_personal_data(read_table(spark, folder, "documents"), surrogate_key())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return backoff_scores.backoff_scores(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and name both results by their digests."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
