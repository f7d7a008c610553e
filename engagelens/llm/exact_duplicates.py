"""Exact duplicates, found by comparing recipes of content-defined chunks.

Texts count as equal when they are identical without ASCII white space.  Each
text is cut into chunks: a chunk has at least ``LEAST`` characters and ends at
the next mark that closes a sentence, so equal passages give equal chunks
wherever they stand.  Chunks are deduplicated by their content and each gets an
identifier; should two different chunks share one, all identifiers are made anew
with another seed, so equal identifiers always mean equal chunks.  A document is
then its ordered list of identifiers, its recipe, and only recipes are grouped
and joined.  Each distinct chunk moves once; whole documents never do.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.workspace import Workspace

SPACE = " \t\n\x0b\f\r"
LEAST, MOST = 1024, 8192
CHUNK = rf"(?s).{{1,{LEAST}}}[^.!?。！？]{{0,{MOST - LEAST}}}+[.!?。！？]?"
#: A group with more than one in so many rows is joined by broadcast; there are fewer such groups than this.
HOT_SHARE = 1000


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def identifiers(chunk: Column, seed: int) -> list[Column]:
    """Two 64-bit numbers that stand for a chunk."""
    return [F.xxhash64(chunk, F.lit(2 * seed)), F.xxhash64(chunk, F.lit(2 * seed + 1))]


def shared_identifiers(docs: DataFrame, seed: int, identify: Callable[[Column, int], list[Column]]) -> DataFrame:
    """Identifiers that stand for several different chunks."""
    chunks = docs.select(F.explode(F.regexp_extract_all(without_space(F.col("text")), F.lit(CHUNK), F.lit(0)))
                         .alias("chunk")).distinct()
    return chunks.groupBy(F.array(*identify(F.col("chunk"), seed))).count().where("count > 1")


def find(docs: DataFrame, workspace: Workspace,
         identify: Callable[[Column, int], list[Column]] = identifiers) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Of equal texts the row with the longest original text stays, then that with
    the smallest doc_id; rows without an id come last.  Rows that repeat an id
    are told apart, so exactly one row of each group has ``kept``.  Null texts,
    empty texts and texts of white space are equal to each other.
    """
    seed = next(n for n in count() if shared_identifiers(docs, n, identify).isEmpty())
    plain = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_space(F.col("text")).alias("plain"))
    chunks = F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0))
    recipes = workspace.write(plain.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("plain", 256).alias("text_sha256"),
        F.flatten(F.transform(chunks, lambda c: F.array(*identify(c, seed)))).alias("recipe")), "recipes")

    order = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    groups = workspace.write(recipes.groupBy("recipe").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
                             .where("group_size > 1"), "groups")
    hot = F.col("group_size") * HOT_SHARE > recipes.count()
    common, others = F.broadcast(groups.where(hot)), groups.where(~hot)
    grouped = recipes.join(common, "recipe").unionByName(
        recipes.join(common, "recipe", "left_anti").join(others, "recipe", "left"))
    alone = F.col("keep").isNull()
    return grouped.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"), "text_sha256")
