"""Candidate videos from landed listings, their yield, and the pending crawl list.

Listing priority: weekly lists newest first, then the precious list, then
popular pages 1, 2, ... up to the first missing or empty one, then ranking
lists by region id; within a list by page and item position.  The first
sighting of an id wins, computed with one ``min_by`` aggregation per bvid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.sources import schemas
from engagelens.sources.payloads import latest_response

_TAG = r"^(weekly|popular|ranking)#(-?[0-9]+)$"


def listing_lists(parsed: DataFrame) -> DataFrame:
    """OK listing responses, one per (request_key, page), with priority keys.

    Columns: _source, page, items (array of bvid/aid), grp, ord.
    """
    ok = parsed.filter((F.col("kind") == "listing") & (F.col("status") == "ok"))
    latest = latest_response(ok.select("request_key", "page", "fetched_at", "data"),
                             ["request_key", "page"])
    family = F.regexp_extract("request_key", _TAG, 1)
    number = F.regexp_extract("request_key", _TAG, 2).try_cast("bigint")
    grp = (F.when(family == "weekly", 0).when(F.col("request_key") == "precious", 1)
           .when(family == "popular", 2).when(family == "ranking", 3))
    ordk = (F.when(family == "weekly", -number).when(F.col("request_key") == "precious", F.lit(0))
            .otherwise(number))
    items = F.from_json("data", schemas.LISTING_DATA)["list"]
    return (latest.select(F.col("request_key").alias("_source"), "page",
                          grp.alias("grp"), ordk.alias("ord"), items.alias("items"))
            .where(F.col("grp").isNotNull() & F.col("ord").isNotNull()))


def taken_lists(lists: DataFrame) -> DataFrame:
    """Drop popular pages from the first number whose list is missing or empty on.

    The popular page table is bounded by the number of popular requests, so
    a small window finds the first gap in 1, 2, 3, ...
    """
    popular = lists.filter(F.col("grp") == 2)
    good = (popular.groupBy("ord").agg(F.max(F.coalesce(F.size("items"), F.lit(0))).alias("_m"))
            .filter((F.col("_m") > 0) & (F.col("ord") >= 1)).select("ord"))
    w = Window.orderBy("ord")
    run = good.withColumn("_i", F.row_number().over(w)).filter(F.col("ord") == F.col("_i"))
    cutoff = run.agg(F.coalesce(F.max("ord"), F.lit(0)).alias("_cut"))
    return (lists.crossJoin(F.broadcast(cutoff))
            .filter((F.col("grp") != 2) | (F.col("ord").between(1, F.col("_cut"))))
            .drop("_cut"))


def listing_items(lists: DataFrame) -> DataFrame:
    return (lists.select("_source", "grp", "ord", "page",
                         F.posexplode_outer("items").alias("pos", "it"))
            .select("_source", "grp", "ord", "page", "pos",
                    F.col("it.bvid").alias("bvid"), F.col("it.aid").alias("aid")))


def collect_candidates(parsed: DataFrame) -> DataFrame:
    """One row per bvid (case-sensitive): aid and source of its first sighting."""
    items = listing_items(taken_lists(listing_lists(parsed))).where(F.col("bvid").isNotNull())
    first = items.groupBy("bvid").agg(
        F.min_by(F.struct("aid", "_source"), F.struct("grp", "ord", "page", "pos")).alias("_f"))
    return first.select("bvid", "_f.aid", "_f._source")


def source_yield(parsed: DataFrame) -> DataFrame:
    """Per list taken, in priority order: items listed, new ids, running total."""
    lists = taken_lists(listing_lists(parsed))
    items = listing_items(lists)
    per_source = (lists.groupBy("_source", "grp", "ord")
                  .agg(F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("listed")))
    first = (items.where(F.col("bvid").isNotNull()).groupBy("bvid")
             .agg(F.min_by("_source", F.struct("grp", "ord", "page", "pos")).alias("_source")))
    new = first.groupBy("_source").agg(F.count(F.lit(1)).alias("new"))
    rows = per_source.join(new, "_source", "left").withColumn("new", F.coalesce("new", F.lit(0)))
    # One row per listing request: a small table, ordered by one window.
    w = Window.orderBy("grp", "ord", "_source")
    return (rows.withColumn("priority", F.row_number().over(w).cast("int"))
            .withColumn("cumulative", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("_source", "priority", F.col("listed").cast("bigint"),
                    F.col("new").cast("bigint"), F.col("cumulative").cast("bigint")))


def ledger_ids(ledger: DataFrame) -> DataFrame:
    """Distinct ids of the crawl ledger: lines trimmed, blank lines dropped."""
    line = F.regexp_replace("line", r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$", "")
    return ledger.select(line.alias("bvid")).where(F.col("bvid") != "").distinct()


def pending_crawl(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    return candidates.join(ledger_ids(ledger), "bvid", "left_anti")
