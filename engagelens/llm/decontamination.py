"""Find and remove passages of evaluation benchmarks in a training corpus.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window; an
item with fewer words is one window of its own length.  Benchmark windows are
far fewer than those of the corpus, so one pass over the corpus first looks for
their longest words (anchors) in a broadcast hash set, and spells out only the
corpus windows around an anchor.  Those are then looked up among the benchmark's
windows as text, with only A-Z lower-cased, so that every hit is a true one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.llm.texts import ascii_lower, spaced_words
from engagelens.workspace import Workspace

WINDOW = 10
#: Beyond this many anchors (per window length) the set isn't broadcast, and every corpus window is looked up.
BROADCAST_ANCHORS = 50_000


def word_list(spaced: Column) -> Column:
    """The words of a text made by ``spaced_words`` as an array; empty without words."""
    return F.when(spaced == " ", F.array().cast("array<string>")).otherwise(F.split(F.trim(spaced), " "))


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: passage, n_window_words, anchor, items.

    Items whose text is null or holds no word have none.  Copies of an item and
    items that share a passage share its windows.  An item without an id has
    windows too, but isn't listed in ``items``.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              word_list(ascii_lower(spaced_words(F.col("text")))).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("n", F.least(F.size("words"), F.lit(length))))
    passages = items.select("item_id", F.col("n").alias("n_window_words"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda i: F.slice("words", i, F.col("n")))).alias("w"))
    longest = F.array_max(F.transform(F.transform("w", F.lower), lambda x: F.struct(F.length(x).alias("n"), x.alias("word"))))
    return (passages.groupBy(F.array_join("w", " ").alias("passage"), "n_window_words", longest["word"].alias("anchor"))
            .agg(F.collect_set("item_id").alias("items")))


def candidates(words: Column, keys: Column, length: int, anchors: list[str] | None) -> Column:
    """Windows of ``length`` words that hold an anchor: array of (place, passage).

    ``keys`` are the fully lower-cased ``words``.  Without anchors all windows count.
    """
    last = F.size(words) - length
    if anchors is None:
        starts = F.sequence(F.lit(0), last)
    else:
        held = F.array_compact(F.transform(keys, lambda w, i: F.when(w.isin(anchors), i)))
        starts = F.array_distinct(F.flatten(F.transform(held, lambda i: F.sequence(
            F.greatest(F.lit(0), F.least(i - length + 1, last)), F.least(i, last)))))
    return F.when(last >= 0, F.transform(starts, lambda i: F.struct(
        i.alias("place"), F.lit(length).alias("n_window_words"),
        ascii_lower(F.array_join(F.slice(words, i + 1, length), " ")).alias("passage"))))


def find(docs: DataFrame, benchmark: DataFrame, workspace: Workspace, length: int = WINDOW,
         most_anchors: int = BROADCAST_ANCHORS) -> tuple[DataFrame, DataFrame]:
    """Documents (doc_id, n_words) and hits (doc_id, place, n_window_words, items).

    Places count words from 0.  A null text has no words.
    """
    table = workspace.write(benchmark_windows(benchmark, length), "benchmark_windows")
    sizes = table.groupBy("n_window_words").agg(F.count_distinct("anchor").alias("anchors")).collect()
    scans = []
    for n, count in sorted((r.n_window_words, r.anchors) for r in sizes):
        anchors = None if count > most_anchors else [
            r.anchor for r in table.where(F.col("n_window_words") == n).select("anchor").distinct().collect()]
        scans.append(candidates(F.col("words"), F.col("keys"), n, anchors))
    spaced = docs.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
    texts = spaced.select("doc_id", word_list(F.col("spaced")).alias("words"),
                          word_list(F.lower("spaced")).alias("keys"))
    none = F.array().cast("array<struct<place:int,n_window_words:int,passage:string>>")
    scanned = workspace.write(texts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.concat(none, *[F.coalesce(s, none) for s in scans]).alias("windows")), "scanned")
    hits = (scanned.select("doc_id", F.inline("windows")).join(table, ["passage", "n_window_words"])
            .select("doc_id", "place", "n_window_words", "items"))
    return scanned.select("doc_id", "n_words"), hits


def report(docs: DataFrame, benchmark: DataFrame, workspace: Workspace, length: int = WINDOW) -> DataFrame:
    """One row per document: words, words inside benchmark passages, and the items.

    A word counts once however many windows cover it.  Documents without a hit
    have no items and an empty list; repeated document ids share their hits.
    """
    counted, hits = find(docs, benchmark, workspace, length)
    end = F.col("place") + F.col("n_window_words")
    covered = lambda spans: F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a.to, s.end).alias("to"),
                              (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.to, s.place))).alias("n"))).n
    found = hits.groupBy("doc_id").agg(
        covered(F.collect_set(F.struct("place", end.alias("end")))).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (counted.join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean(docs: DataFrame, benchmark: DataFrame, workspace: Workspace, length: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    The ids of the others are stored first.  Spark then knows their size, and
    doesn't move the texts where the ids are few.
    """
    _, hits = find(docs, benchmark, workspace, length)
    return docs.join(workspace.write(hits.select("doc_id").distinct(), "hit_documents"), "doc_id", "left_anti")
