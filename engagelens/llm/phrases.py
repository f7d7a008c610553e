"""Phrases whose words stand together more often than their parts suggest.

The text is read as streams of counts.  Every place in it gives the window of up
to five words that starts there.  Windows are sorted by their words, so that the
count of every phrase is the length of a run of neighbours, whatever its length.
Two streams of phrase counts follow, one in the order of first words (prefix
order) and one in the order of last words (suffix order).  Reading them in step
with the phrases gives the count of each left part, of each right part and of the
most frequent extension, by merging sorted rows and without a hash table.

Words travel as 64-bit codes.  No two words of the corpus share one: if any did,
all codes would be made anew from another seed.  A filter of fixed size leaves
out most words that are too rare for any phrase before windows are built; it
never leaves out a frequent one.  Equal windows are added up before they move,
and ranges of whole windows are dealt out, so a frequent word or phrase doesn't
fill one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelens.llm.texts import ascii_lower
from engagelens.workspace import Workspace

LONGEST = 5
LEAST = 100
TOP = 2000
WORDS = [f"w{i + 1}" for i in range(LONGEST)]
#: Ends of a piece of text, no phrase crosses them; words are split by these and by spaces and tabs.
BREAKS = r".,;:!?\n-\r"
TOKEN = re.compile(rf"[{BREAKS}]+|[^ \t{BREAKS}]+".encode())
#: Bits in the filter of frequent words (16 MB), and in one row of it.
FILTER_BITS, ROW_BITS = 2**27, 2**15
CHUNK_CHARACTERS = 2_000_000
REMEMBERED_WORDS = 500_000


def language() -> Column:
    return F.coalesce("lang", F.lit("und"))


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word and count of every word, A-Z as lower case."""
    words = F.explode(F.split(F.coalesce("text", F.lit("")), rf"[ \t{BREAKS}]+"))
    written = docs.select(language().alias("lang"), words.alias("written")).groupBy("lang", "written").count()
    return (written.where("written <> ''").groupBy("lang", ascii_lower(F.col("written")).alias("word"))
            .agg(F.sum("count").alias("count")))


def word_code(seed: int) -> Column:
    return F.xxhash64(F.concat(F.lit(f"{seed} "), "lang"), "word")


def frequent_filter(codes: DataFrame) -> np.ndarray:
    """A bit for every code, at its remainder.  The result has the same size for any number of codes."""
    place = F.pmod("code", F.lit(FILTER_BITS)) + 1
    filled = codes.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row in filled.toLocalIterator():
        table[row["row"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


class WordCodes(dict):
    """Codes of one language's words as they stand in texts; 0 for breaks and for words outside the filter."""

    def __init__(self, lang: str, seed: int, bits: np.ndarray):
        self.seed, self.bits = xxhash.xxh64_intdigest(f"{seed} {lang}".encode(), seed=42), bits

    def __missing__(self, word: bytes) -> int:
        code = 0
        if word[0] not in b".,;:!?\n\x0b\x0c\r":
            code = xxhash.xxh64_intdigest(word, seed=self.seed)
            place = code % FILTER_BITS
            if not self.bits[place >> 3] >> (place & 7) & 1:
                code = 0
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of two to five codes, zeros behind shorter ones, and how often each occurs."""
    columns = [codes]
    for ahead in range(1, LONGEST):
        following = np.zeros_like(codes)
        following[:-ahead or None] = codes[ahead:]
        following[columns[-1] == 0] = 0
        columns.append(following)
    rows = np.stack(columns)[:, (columns[0] != 0) & (columns[1] != 0)]
    mixed = np.zeros(rows.shape[1], dtype=np.uint64)
    for column in rows:  # brings equal windows together; they are compared in full below
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
    rows = rows[:, np.argsort(mixed)]
    starts = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[:rows.shape[1]])
    return rows[:, starts], np.diff(starts, append=rows.shape[1])


def window_stream(docs: DataFrame, seed: int, bits: np.ndarray) -> DataFrame:
    """Windows of frequent words with their counts, added up over some documents each."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordCodes] = {}

        def emit(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows, counts = windows(np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows] + [pa.array(counts)],
                                              [*WORDS, "count"])

        parts, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = (text.as_py() or "").encode().lower()
                if lang not in known:
                    known[lang] = WordCodes(lang, seed, shared.value)
                codes = known[lang]
                found = TOKEN.findall(text)
                parts.append(np.fromiter(map(codes.__getitem__, found), dtype=np.uint64, count=len(found)))
                parts.append(np.zeros(1, dtype=np.uint64))
                size += len(text)
                if size >= CHUNK_CHARACTERS:
                    yield emit(parts)
                    parts, size = [], 0
        if parts:
            yield emit(parts)

    return docs.select(language().alias("lang"), "text").mapInArrow(
        run, ", ".join(f"{w} long" for w in WORDS) + ", count long")


def count_runs(least: int):
    """Counts of phrases from windows in order: a phrase is a run of windows that start with its words.

    Runs at either end of a partition may go on in the next one and are passed on whatever their count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        open_ = np.zeros(LONGEST + 1, dtype=np.int64)  # count of the run in progress, by length
        at_edge = np.ones(LONGEST + 1, dtype=bool)  # whether that run began with the partition

        def phrases(rows: np.ndarray, length: int, counts: np.ndarray) -> pa.RecordBatch:
            rows = rows.copy()
            rows[length:] = 0
            return pa.RecordBatch.from_arrays([pa.array(c) for c in rows] + [pa.array(counts)], [*WORDS, "count"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(w).to_numpy() for w in WORDS])
            counts = batch.column("count").to_numpy()
            before = np.concatenate([rows[:, :1] if last is None else last, rows[:, :-1]], axis=1)
            new = rows != before
            for length in range(2, LONGEST + 1):
                starts = np.flatnonzero(new[:length].any(axis=0))
                sums = np.add.reduceat(np.concatenate([[open_[length]], counts]), np.concatenate([[0], starts + 1]))
                ended, edge = sums[:-1], np.zeros(len(starts), dtype=bool)
                edge[:1] = at_edge[length]
                wanted = (edge | (ended >= least)) & (before[length - 1, starts] != 0)
                if wanted.any():
                    yield phrases(before[:, starts[wanted]], length, ended[wanted])
                at_edge[length] &= not len(starts)
                open_[length] = sums[-1]
            last = rows[:, -1:]
        for length in range(2, LONGEST + 1):
            if last is not None and last[length - 1, 0] != 0:
                yield phrases(last, length, open_[length:length + 1])

    return run


def count_phrases(docs: DataFrame, words: DataFrame, seed: int, least: int) -> DataFrame:
    """phrase (codes of two to five words) and count of each phrase that occurs ``least`` times."""
    bits = frequent_filter(words.where(F.col("count") >= least).select(word_code(seed).alias("code")))
    ordered = window_stream(docs, seed, bits).repartitionByRange(*WORDS).sortWithinPartitions(*WORDS)
    runs = ordered.mapInArrow(count_runs(least), ", ".join(f"{w} long" for w in WORDS) + ", count long")
    return (runs.groupBy(*WORDS).agg(F.sum("count").alias("count")).where(F.col("count") >= least)
            .select(F.filter(F.array(*WORDS), lambda w: w != 0).alias("phrase"), "count"))


def mine(docs: DataFrame, workspace: Workspace, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Columns: lang, rank, phrase, a (its count), l and r (counts of the left and
    right part at the weakest cut), n (words of the language) and score, the
    whole part of 1000 a n / (l r).  Phrases have two to five words and at least
    ``least`` occurrences.  One that nearly always stands inside the same longer
    phrase, so that both have one count, is left out.

    Ties in score go to the higher count, then to the phrase that comes first.
    A null language counts as ``und``, a null text as empty; ids aren't read.
    """
    words = workspace.write(count_words(docs), "words")
    code = lambda seed: word_code(seed).alias("code")
    seed = next(s for s in count() if words.groupBy(code(s)).count().where("count > 1 or code = 0").isEmpty())
    phrases = workspace.write(count_phrases(docs, words, seed, least), "phrases")
    frequent = words.where(F.col("count") >= least).select(code(seed), "lang", "word", "count")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))

    size, whole = F.size("phrase"), F.col("phrase")
    counts = phrases.unionByName(frequent.select(F.array("code").alias("phrase"), "count"))
    part = lambda name, count_name: counts.select(whole.alias(name), F.col("count").alias(count_name)).hint("merge")
    cuts = phrases.select("phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("cut")).alias("left"),
                       F.slice("phrase", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    longer = phrases.where(size > 2)
    extended = (longer.select(F.slice("phrase", F.lit(1), size - 1).alias("phrase"), "count")  # by a word behind
                .union(longer.select(F.slice("phrase", F.lit(2), size - 1), "count"))  # by a word before
                .groupBy("phrase").agg(F.max("count").alias("most")))
    free = cuts.join(extended.hint("merge"), "phrase", "left").where("most is null or most < a")
    parts = free.join(part("left", "l"), "left").join(part("right", "r"), "right")

    spelled = (phrases.select("phrase", F.posexplode("phrase").alias("place", "code"))
               .join(frequent.select("code", "lang", "word").hint("merge"), "code").groupBy("phrase")
               .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
               .select("phrase", "lang", F.array_join("spelled.word", " ").alias("text")))
    score = F.expr("cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(17,0)) as decimal(38,0)) "
                   "div cast(cast(l as decimal(19,0)) * cast(r as decimal(19,0)) as decimal(38,0))")
    scored = parts.join(spelled, "phrase").join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "text", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
    order = Window.partitionBy("lang").orderBy(F.desc("x.score"), F.desc("a"), "text")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "x.l", "x.r", "n", "x.score")
