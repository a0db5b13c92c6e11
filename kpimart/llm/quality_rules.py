"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Each text is measured once. Per language and source, mergeable quantile
sketches of the measures give the usual range, and a document far outside the
range of its own group is rejected. A few plain rules come first, and what they
reject does not shape the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpimart.llm import text_measures as M
from kpimart.sources.workspace import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Counts that are judged per word, each with the quantiles that bound its usual range.
#: Most texts repeat nothing, so the middle half says nothing about repetition.
RANGES: dict[str, tuple[float, float]] = {
    "n_symbols": (0.25, 0.75),
    "word_chars": (0.25, 0.75),
    "n_repeat_words": (0.05, 0.95),
    "n_dup_lines": (0.05, 0.95),
}


def measure(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The counts of each text, beside a struct `doc` with the columns to carry along."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.struct(*carry).alias("doc"), F.col("lang").cast("string").alias("lang"),
                        F.col("source").cast("string").alias("source"), text.alias("text"), M.words(text).alias("words"))
    return split.select(
        "doc", "lang", "source",
        F.size("words").cast("long").alias("n_words"), M.word_characters(F.col("words")).alias("word_chars"),
        M.symbol_count(F.col("text")).alias("n_symbols"), M.repeated_lines(F.col("text")).alias("n_dup_lines"),
        M.repeated_words(F.col("words")).alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def group_limits(measured: DataFrame, *, reach: float = 3.0, language_weight: int = 200, precision: int = 800) -> DataFrame:
    """Per language and source: the lowest and highest usual value of each count per word.

    The usual range, read from the group's sketches, is widened by `reach` times
    its width. Rates that the length of a typical text cannot tell apart (three
    events in its words) are the least width. Quantiles of the language count
    like `language_weight` documents beside those of the group, so small
    groups lean on their language. precision: the sketches' size parameter.
    """
    size = F.lit(precision)
    values = {"n_words": F.col("n_words").cast("double"), **{name: F.col(name) / F.col("n_words") for name in RANGES}}
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs_n"), *[F.kll_sketch_agg_double(value, size).alias(name) for name, value in values.items()])
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name, size).alias(f"lang_{name}") for name in values])
    both = sketches.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def quantile(name: str, rank: float) -> Column:
        own, wider = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (name, f"lang_{name}"))
        return (F.col("docs_n") * own + language_weight * wider) / (F.col("docs_n") + language_weight)

    ends = [quantile(name, rank).alias(f"{name}_{end}") for name, ranks in RANGES.items() for end, rank in zip(("low", "high"), ranks)]
    usual = both.select("s.lang", "s.source", quantile("n_words", 0.5).alias("typical_words"), *ends)
    limits = []
    for name in RANGES:
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        width = reach * F.greatest(high - low, 3 / F.col("typical_words"))
        limits += [(low - width).alias(f"{name}_low"), (high + width).alias(f"{name}_high")]
    return usual.select("lang", "source", *limits)


def _usual(name: str, doubt: float = 3.0) -> Column:
    """Whether a count fits its limits, give or take `doubt` times the chance error of a count, which matters in short texts."""
    count, chance = F.col(name), doubt * F.sqrt(name)
    return (count + chance >= F.col(f"{name}_low") * F.col("n_words")) & (count - chance <= F.col(f"{name}_high") * F.col("n_words"))


def judge_documents(docs: DataFrame, carry: Sequence[str] = ("doc_id",), **limits) -> DataFrame:
    """Measure every document and say which to keep.

    docs: columns text, lang, source and those named in `carry`, which come
    back in the struct `doc`; others are ignored. Further columns: the counts,
    `base_failed` and `kept`. limits: parameters of `group_limits`.

    Null texts count as empty and fail the plain rules. Null languages and
    sources form groups of their own. Equal rows get equal verdicts; an empty
    table gives no rows.
    """
    measured = stored(measure(docs, carry), "measured")
    ranges = stored(group_limits(measured, **limits), "limits")
    same_group = F.col("m.lang").eqNullSafe(F.col("r.lang")) & F.col("m.source").eqNullSafe(F.col("r.source"))
    usual = reduce(Column.__and__, [_usual(name) for name in RANGES])
    return measured.alias("m").join(ranges.alias("r"), same_group, "left").select(
        "doc", *COUNTS, "base_failed",
        F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual, F.lit(True))).alias("kept"))
