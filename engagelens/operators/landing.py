"""Landed API responses to crawler-shaped raw records.

Details become raw video records; reply pages become one row per reply
(honouring the crawler's stop rules) and then one comment document per
video.  A document groups at most ``max_pages`` pages of one video, so the
grouping is bounded by the page cap, not by the video's popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.ids import decimal_id
from engagelens.sources import schemas
from engagelens.sources.payloads import latest_response

RAW_VIDEO_COLUMNS = ["bvid", "aid", "category", "title", "desc", "pubdate", "duration", "owner",
                     "stat", "tname", "tid", "_source", "fetched_at"]


def land_raw_videos(parsed: DataFrame, candidates: DataFrame) -> DataFrame:
    """One raw video record per detail bvid from its latest OK response."""
    details = parsed.filter((F.col("kind") == "detail") & (F.col("status") == "ok")
                            & F.col("has_data"))
    d = details.select("fetched_at", F.from_json("data", schemas.DETAIL_DATA).alias("d")).select(
        "fetched_at", "d.*").where(F.col("bvid").isNotNull())
    latest = latest_response(d, ["bvid"])
    src = candidates.select("bvid", "_source")
    return (latest.join(src, "bvid", "left")
            .withColumn("category", F.col("tname"))
            .select(*RAW_VIDEO_COLUMNS))


def flatten_reply_pages(parsed: DataFrame, max_pages: int = 50) -> DataFrame:
    """One row per reply on the pages a crawler would have taken.

    Per aid, pages 1, 2, ... are taken while the page exists, is OK, holds
    replies and is within ``max_pages``.  A reply missing a required field
    is skipped; a missing reply count is 0.
    """
    pages = parsed.filter(F.col("kind") == "replies").withColumn(
        "aid", decimal_id("request_key")).where(F.col("aid").isNotNull())
    latest = latest_response(pages.select("aid", "page", "fetched_at", "status", "data"),
                             ["aid", "page"])
    replies = F.from_json("data", schemas.REPLIES_DATA)["replies"]
    good = (latest.withColumn("replies", F.when(F.col("status") == "ok", replies))
            .where((F.size("replies") > 0) & F.col("page").between(1, max_pages))
            .select("aid", "page", "replies"))
    # The taken run is 1..end where end is the first good page whose successor
    # is not good; it exists only when page 1 is good.
    succ = good.select("aid", (F.col("page") - 1).alias("page"))
    ends = good.join(succ, ["aid", "page"], "left_anti").groupBy("aid").agg(
        F.min("page").alias("_end"))
    starts = good.filter(F.col("page") == 1).select("aid")
    taken = good.join(ends.join(starts, "aid", "left_semi"), "aid").where(
        F.col("page") <= F.col("_end"))
    rows = taken.select("aid", "page", F.posexplode("replies").alias("position", "r"))
    required = ["r.rpid", "r.mid", "r.ctime", "r.like", "r.content.message", "r.member.uname",
                "r.member.level_info.current_level"]
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(
        "aid", "page", "position", F.col("r.rpid").alias("rpid"), F.col("r.mid").alias("uid"),
        F.col("r.member.uname").alias("uname"),
        F.col("r.member.level_info.current_level").alias("level"),
        F.col("r.ctime").alias("ctime"), F.col("r.like").alias("like"),
        F.coalesce(F.col("r.rcount"), F.lit(0).cast("bigint")).alias("rcount"),
        F.col("r.content.message").alias("message"))


def land_raw_comments(replies: DataFrame, raw_videos: DataFrame) -> DataFrame:
    """One comment document per landed video with replies, in page/position order."""
    entry = F.struct(
        "page", "position", F.col("rpid").cast("string").alias("rpid"),
        F.col("uid").cast("string").alias("uid"), "uname", "level", "ctime", "like", "rcount",
        "message")
    docs = replies.groupBy("aid").agg(F.sort_array(F.collect_list(entry)).alias("_c"))
    fields = ["rpid", "uid", "uname", "level", "ctime", "like", "rcount", "message"]
    comments = F.transform("_c", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    videos = raw_videos.select("bvid", "aid").where(F.col("aid").isNotNull())
    return docs.join(videos, "aid").select("bvid", "aid", comments.alias("comments"))
