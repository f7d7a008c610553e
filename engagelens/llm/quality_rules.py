"""Quality rules whose thresholds follow each language and source.

Every document gets a few counts.  Their distribution per (language, source) is
kept in quantile sketches, which merge, so a source with few documents borrows
the sketch of its language, and a rare language that of the corpus.  A document
is rejected when a measure lies far outside its group's middle half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.llm.texts import let
from engagelens.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Fence:
    """How far a measure may lie from its group's middle half.

    ``spread`` counts interquartile ranges; ``gap`` is the least distance from
    the quartile, so that a group of nearly equal documents rejects none for a
    trifle.  ``low`` also rejects values that are too small.
    """

    spread: float
    gap: float
    low: bool = False


FENCES = {
    "symbol_share": Fence(3.0, 0.05),
    "dup_line_share": Fence(3.0, 0.3),
    "repeat_share": Fence(3.0, 0.2),
    "word_length": Fence(3.0, 2.0, low=True),
}


def repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, place) pairs puts
    equal windows side by side, so the cost is n log n for any text.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(pairs, lambda p: F.filter(p, lambda x, i: F.coalesce(
            x.h == F.get(p, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(p, i + 1).h, F.lit(False))))
        ordered = F.sort_array(F.transform(places, lambda x: x.i))
        steps = let(ordered, lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                  .otherwise(covered(h)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document: doc_id, lang, source and the columns below.

    A null or empty text has no words, and every count is 0.
    """
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = (docs.select("doc_id", "lang", "source", text.alias("text"))
               .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
               .withColumn("lines", with_word))
    return counted.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def shares(measured: DataFrame) -> DataFrame:
    """Add the size-free measures that the fences judge; null without words."""
    return measured.withColumns({
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
    })


def thresholds(measured: DataFrame, fences: dict[str, Fence] = FENCES, min_docs: int = 200) -> DataFrame:
    """Lowest and highest accepted value of each measure per (lang, source).

    A group's own sketch counts from ``min_docs`` documents on; below that the
    merged sketch of the language, then of the corpus, takes its place.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("word_length").alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in fences])

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in fences])

    by_lang = merged("lang").select(F.col("lang").alias("of_lang"), F.struct("n", *fences).alias("wide"))
    corpus = merged().select(F.struct("n", *fences).alias("all"))
    chosen = (sketches.select("lang", "source", F.struct("n", *fences).alias("own"))
              .join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .crossJoin(F.broadcast(corpus))  # one row
              .select("lang", "source", F.when(F.col("own.n") >= min_docs, F.col("own"))
                      .when(F.col("wide.n") >= min_docs, F.col("wide"))
                      .otherwise(F.col("all")).alias("s"))
              .where("s.n > 0"))
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(f"s.{m}", F.lit(q))
    bounds = []
    for m, f in fences.items():
        q1, q3 = quartile(m, 0.25), quartile(m, 0.75)
        reach = F.greatest(f.spread * (q3 - q1), F.lit(f.gap))
        bounds += [(q3 + reach).alias(f"{m}_max"),
                   (q1 - reach if f.low else F.lit(float("-inf"))).alias(f"{m}_min")]
    return chosen.select("lang", "source", *bounds)


def judge(docs: DataFrame, workspace: Workspace, fences: dict[str, Fence] = FENCES) -> DataFrame:
    """Measure all documents, derive the thresholds, and decide on each document.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated windows; they are never kept.  All others are kept unless a
    measure lies outside its fence.  Documents with null language or source
    form groups of their own; repeated rows are each judged alike.
    """
    measured = shares(workspace.write(measure(docs), "measured"))
    limits = thresholds(measured, fences).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    inside = F.lit(True)
    for m in fences:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max")), F.lit(True))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & inside).alias("kept"),
                    *fences))
