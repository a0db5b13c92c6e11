"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept. Between stages the documents are written to the session's shared folder,
so a lost executor costs one stage's tasks, not the run. All stages but the
last return the columns of `documents`; further columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpimart.llm import decontamination, near_duplicates, packing, pii_surrogates, quality_rules, queries
from kpimart.sources.tables import read_table
from kpimart.sources.workspace import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject, null and empty texts among it."""
    return quality_rules.judge_documents(docs, carry=COLUMNS).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each class of near-duplicates.

    Documents with a null doc_id stay; rows that share a doc_id stay or go together.
    """
    classes = near_duplicates.duplicate_classes(docs)
    copies = stored(classes.where("doc_id != class_id").select("doc_id").distinct(), "copies")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Those with a null doc_id go together if one of them does."""
    leaks = decontamination.leaked_items(docs, read_table(spark, folder, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked")
    return docs.select(*COLUMNS).join(leaked, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put stand-ins in place of personal data; every document stays."""
    return pii_surrogates.replace_personal_data(docs.select(*COLUMNS), queries.surrogate_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
