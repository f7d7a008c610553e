"""Cleaning of crawled video records and comment documents.

Every "one row per key" step is an aggregation (``max_by`` / ``min`` of a
struct) rather than a window: the aggregate is combined map-side before the
shuffle, so a key repeated in a third of all rows still leaves each task a
bounded amount of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.ids import decimal_id
from engagelens.functions.text import clean_text, passes_length
from engagelens.functions.times import DEFAULT_ZONE, epoch_to_local

CLEAN_VIDEO_COLUMNS = [
    "bvid", "aid", "category", "title", "desc", "tname", "tid", "duration", "pubdate",
    "owner_uid", "owner_name", "view_count", "like_count", "coin_count", "favorite_count",
    "share_count", "reply_count", "danmaku_count",
]

CLEAN_COMMENT_COLUMNS = [
    "bvid", "aid", "rpid", "uid", "uname", "level", "ctime", "like_count", "reply_count", "message",
]


# ---------------------------------------------------------------- videos

def video_is_valid() -> F.Column:
    """Id and title present (an empty title passes) and more than zero views."""
    return (F.col("bvid").isNotNull() & F.col("title").isNotNull()
            & F.coalesce(F.col("stat.view") > 0, F.lit(False)))


def valid_videos(video_raw: DataFrame) -> DataFrame:
    return video_raw.filter(video_is_valid())


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (ties: any).

    A null counts as the least value, so a key without any is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(order_col)).alias("_row"))
            .select(*keys, "_row.*"))


def flatten_video(df: DataFrame, zone: str = DEFAULT_ZONE, *keep: str) -> DataFrame:
    """Lift owner and stat fields into the 18 clean video columns; ``keep`` names others to keep."""
    return df.select(
        "bvid", "aid", "category", "title", "desc", "tname", "tid", "duration",
        epoch_to_local("pubdate", zone).alias("pubdate"),
        decimal_id("owner.mid").alias("owner_uid"),
        F.col("owner.name").alias("owner_name"),
        F.col("stat.view").alias("view_count"),
        F.col("stat.like").alias("like_count"),
        F.col("stat.coin").alias("coin_count"),
        F.col("stat.favorite").alias("favorite_count"),
        F.col("stat.share").alias("share_count"),
        F.col("stat.reply").alias("reply_count"),
        F.col("stat.danmaku").alias("danmaku_count"),
        *keep,
    )


def latest_videos(video_raw: DataFrame, zone: str = DEFAULT_ZONE, order_col: str = "crawled_at") -> DataFrame:
    """Clean videos together with the time of the crawl they come from."""
    cols = ["bvid", "aid", "category", "title", "desc", "pubdate", "duration", "owner",
            "stat", "tname", "tid", order_col]
    latest = latest_per_key(valid_videos(video_raw).select(*cols), "bvid", order_col)
    return flatten_video(latest, zone, order_col)


def clean_videos(video_raw: DataFrame, zone: str = DEFAULT_ZONE,
                 order_col: str = "crawled_at") -> DataFrame:
    """Valid records, one per (case-sensitive) bvid: the latest crawl wins."""
    return latest_videos(video_raw, zone, order_col).select(*CLEAN_VIDEO_COLUMNS)


# -------------------------------------------------------------- comments

def explode_comments(comment_raw: DataFrame) -> DataFrame:
    """One row per array element with its document's bvid, aid and crawl time.

    A null or empty array yields no rows.  ``position`` is the element's
    0-based index, i.e. its fetch order within the document.
    """
    return (comment_raw
            .select("bvid", "aid", "crawled_at", F.posexplode("comments").alias("position", "c"))
            .select("bvid", "aid", "crawled_at", "position", "c.*"))


def clean_comment_text(comment_raw: DataFrame) -> DataFrame:
    """Every element's message before and after cleaning, and the length rule."""
    return (explode_comments(comment_raw)
            .select("bvid", "rpid", "message",
                    clean_text("message").alias("cleaned"))
            .withColumn("passes", passes_length("cleaned")))


def prepared_comments(comment_raw: DataFrame) -> DataFrame:
    """Exploded elements with numeric ids, cleaned text and a validity flag.

    Ids and text are derived inside a ``transform`` over the array, before
    the explode.  Filters on the derived columns therefore cannot be pushed
    below their computation and re-evaluate the regex chain; each element is
    cleaned exactly once.
    """
    def derive(c):
        return F.struct(
            decimal_id(c["rpid"]).alias("rpid"), decimal_id(c["uid"]).alias("uid"),
            c["uname"].alias("uname"), c["level"].alias("level"), c["ctime"].alias("ctime"),
            c["like"].alias("like_count"), c["rcount"].alias("reply_count"),
            clean_text(c["message"]).alias("message"))

    rows = (comment_raw
            .select("bvid", "aid", "crawled_at",
                    F.posexplode(F.transform("comments", derive)).alias("position", "c"))
            .select("bvid", "aid", "crawled_at", "position", "c.*"))
    return rows.withColumn("valid", F.col("rpid").isNotNull() & passes_length("message"))


def latest_per_rpid(prepared: DataFrame) -> DataFrame:
    """Valid elements, one per rpid, taken from the most recent crawl."""
    return latest_per_key(prepared.filter("valid").drop("valid"), "rpid", "crawled_at")


def repeat_groups(rows: DataFrame) -> DataFrame:
    """Group equal (bvid, uid, message) rows; keep the lowest rpid of each.

    Null uids group together.  ``copies`` is the group size, so ``copies - 1``
    rows of the group are removed as repeats.
    """
    rest = [c for c in rows.columns if c not in ("bvid", "uid", "message", "rpid")]
    return (rows.groupBy("bvid", "uid", "message")
            .agg(F.min(F.struct("rpid", *rest)).alias("_keep"), F.count(F.lit(1)).alias("copies"))
            .select("bvid", "uid", "message", "_keep.*", "copies"))


def finish_comments(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The clean comment columns, with ctime as local wall-clock time."""
    return df.withColumn("ctime", epoch_to_local("ctime", zone)).select(*CLEAN_COMMENT_COLUMNS)


def clean_comments(comment_raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Exploded, cleaned, length-checked, one per rpid, repeats of a user removed."""
    groups = repeat_groups(latest_per_rpid(prepared_comments(comment_raw)))
    return finish_comments(groups, zone)


def per_video_text_dedup(comment_raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep the first fetched copy of each cleaned text per video, whoever wrote it.

    Fetch order is the crawl time of the element's document, then its
    position in that document.
    """
    rows = latest_per_rpid(prepared_comments(comment_raw))
    rest = [c for c in rows.columns if c not in ("bvid", "message", "crawled_at", "position")]
    first = (rows.groupBy("bvid", "message")
             .agg(F.min(F.struct("crawled_at", "position", *rest)).alias("_first"))
             .select("bvid", "message", "_first.*"))
    return finish_comments(first, zone)


def spam_report(comment_raw: DataFrame) -> DataFrame:
    """Users whose repeated texts were removed, with counts.

    removed: rows dropped as repeats; videos: distinct videos among them;
    kept: the user's rows that survive in the clean comments.
    """
    groups = repeat_groups(latest_per_rpid(prepared_comments(comment_raw)))
    return (groups.groupBy("uid")
            .agg(F.sum(F.col("copies") - 1).alias("removed"),
                 F.count_distinct(F.when(F.col("copies") > 1, F.col("bvid"))).alias("videos"),
                 F.count(F.lit(1)).alias("kept"))
            .filter(F.col("removed") > 0)
            .select("uid", "removed", "videos", "kept"))


def cleaning_funnel(video_raw: DataFrame, comment_raw: DataFrame) -> DataFrame:
    """Row counts after each cleaning stage, one row per dataset and stage."""
    v = (video_raw.select("bvid", video_is_valid().alias("valid"))
         .agg(F.count(F.lit(1)).alias("read"),
              F.count_if("valid").alias("valid"),
              F.count_distinct(F.when(F.col("valid"), F.col("bvid"))).alias("deduplicated")))
    exploded = comment_raw.agg(F.coalesce(F.sum(F.coalesce(F.size("comments"), F.lit(0))), F.lit(0)).alias("exploded"))
    # One row per rpid and then per repeated text, each with what it stands for, so every comment is cleaned once.
    latest = (prepared_comments(comment_raw).filter("valid").groupBy("rpid")
              .agg(F.max_by(F.struct("bvid", "uid", "message"), F.struct("crawled_at")).alias("text"), F.count("*").alias("copies")))
    texts = latest.groupBy("text").agg(F.sum("copies").alias("copies"), F.count("*").alias("ids"))
    c = texts.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("valid"), F.coalesce(F.sum("ids"), F.lit(0)).alias("distinct_rpid"),
                  F.count("*").alias("deduplicated"))
    videos = v.select(F.expr(
        "stack(3, 'read', 1, `read`, 'valid', 2, valid, 'deduplicated', 3, deduplicated)"
        " as (stage, stage_order, row_count)")).withColumn("dataset", F.lit("video"))
    comments = exploded.crossJoin(c).select(F.expr(
        "stack(4, 'exploded', 1, exploded, 'valid', 2, valid, 'distinct_rpid', 3, distinct_rpid,"
        " 'deduplicated', 4, deduplicated) as (stage, stage_order, row_count)")
    ).withColumn("dataset", F.lit("comment"))
    return (videos.unionByName(comments)
            .select("dataset", "stage", F.col("stage_order").cast("int"),
                    F.col("row_count").cast("bigint")))
