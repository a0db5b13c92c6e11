"""Token totals kept up to date by signed changes instead of recounting.

Each batch of changes is reduced to additive differences per source, language
and tokenizer version and written under its own id. The totals are the sum over
all batches. Committing a batch again replaces its own differences, so a retry
counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")


def differences(changes: DataFrame) -> DataFrame:
    """Signed document and token counts per key.

    changes: `change` (insert, delete or revise), the keys, `tokens` (the count
    from now on, or that of the deleted document) and `old_tokens` (before a
    revision). Null counts are 0 and null keys form a group of their own.
    Unknown changes are an error.
    """
    known = F.col("change").isin("insert", "delete", "revise")
    kind = F.when(known, F.col("change")).otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    sign = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    tokens, before = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    added = F.when(kind == "revise", tokens - before).otherwise(sign * tokens)
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("docs_n"), F.sum(added).cast("long").alias("tokens_n"))


def commit_batch(changes: DataFrame, store: str, batch_id: int) -> None:
    """Write the differences of one batch; readers see them once the write has finished."""
    differences(changes).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch_id}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches.

    Keys whose documents are all deleted are left out.
    """
    schema = "source string, lang string, tokenizer string, docs_n long, tokens_n long, batch long"
    return spark.read.schema(schema).parquet(store).groupBy(*KEYS).agg(
        F.sum("docs_n").alias("docs_n"), F.sum("tokens_n").alias("tokens_n")).where("docs_n != 0 or tokens_n != 0")
