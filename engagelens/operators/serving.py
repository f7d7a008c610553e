"""Serving tables and the read queries over them.

The three serving tables are ``videos`` (bvid), ``video_scores`` (bvid) and
``comments`` (rpid).  Scores and comments only exist for published videos,
which the publish steps enforce with a left-semi join.  Read queries take the
tables as DataFrames and return one page or one report each; paging always
ends the sort with the key so pages are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelens import config
from engagelens.functions.numeric import nan_to_null
from engagelens.operators.quality import QUALITY_COLUMNS, video_quality
from engagelens.operators.ranking import dual_rank
from engagelens.operators.scoring import static_dynamic_scores

MAX_PAGE = 1000

SCORE_COLUMNS = ["bvid", "s_score", "c_score", "d_score", "quality_q", "comment_count_used",
                 "score_static", "score_dynamic", "rank_static", "rank_dynamic", "rank_change"]

VIDEO_COLUMNS = ["bvid", "aid", "category", "title", "description", "tname", "tid", "duration",
                 "pubdate", "owner_uid", "owner_name", "view_count", "like_count", "coin_count",
                 "favorite_count", "share_count", "reply_count", "danmaku_count"]

COMMENT_COLUMNS = ["rpid", "bvid", "aid", "uid", "uname", "user_level", "ctime", "like_count",
                   "reply_count", "message", "sentiment_label", "sentiment_score", "confidence"]


def score_videos(clean_videos: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Quality, both scores and both global ranks for every clean video."""
    return rank_videos(unranked_scores(clean_videos, analyzed))


def unranked_scores(clean_videos: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Quality and both scores of every clean video."""
    scores = static_dynamic_scores(clean_videos, video_quality(analyzed))
    return scores.select(*QUALITY_COLUMNS, "score_static", "score_dynamic")


def rank_videos(scores: DataFrame) -> DataFrame:
    """Add both global ranks.  ``scores`` should be stored, as ranks are joined on its values."""
    return dual_rank(scores).select(*SCORE_COLUMNS)


# ------------------------------------------------------------- publishing

def publish_videos(clean_videos: DataFrame) -> DataFrame:
    """Serving rows: desc renamed, text cut to the column widths, null text as ''."""
    def text(c: str, width: int | None = None) -> Column:
        v = F.col(c) if width is None else F.substring(F.col(c), 1, width)
        return F.coalesce(v, F.lit(""))

    return clean_videos.select(
        "bvid", "aid", text("category").alias("category"),
        text("title", config.VIDEO_TITLE_WIDTH).alias("title"),
        text("desc", config.VIDEO_DESCRIPTION_WIDTH).alias("description"),
        text("tname").alias("tname"), "tid", "duration", "pubdate", "owner_uid",
        text("owner_name").alias("owner_name"),
        "view_count", "like_count", "coin_count", "favorite_count", "share_count",
        "reply_count", "danmaku_count")


def publish_video_scores(scored: DataFrame, videos: DataFrame, as_of: Column) -> DataFrame:
    """Scores of published videos, with ranks if ``scored`` has them, NaN as null, stamped with ``as_of``."""
    doubles = {"s_score", "c_score", "d_score", "quality_q", "score_static", "score_dynamic"}
    cols = [nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c)
            for c in SCORE_COLUMNS if c in scored.columns]
    return (scored.join(videos.select("bvid"), "bvid", "left_semi")
            .select(*cols, as_of.cast("timestamp").alias("updated_at")))


def publish_comments(clean_comments: DataFrame, analyzed: DataFrame, videos: DataFrame) -> DataFrame:
    """Clean comments with their sentiment, only for published videos."""
    sentiment = analyzed.select("rpid", "sentiment_label", "sentiment_score", "confidence")
    return (clean_comments.join(sentiment, "rpid")
            .join(videos.select("bvid"), "bvid", "left_semi")
            .select("rpid", "bvid", "aid", "uid", "uname", F.col("level").alias("user_level"),
                    "ctime", "like_count", "reply_count",
                    F.substring("message", 1, config.COMMENT_MESSAGE_WIDTH).alias("message"),
                    F.coalesce("sentiment_label", F.lit("neutral")).alias("sentiment_label"),
                    "sentiment_score", "confidence"))


# ----------------------------------------------------------- read queries

def _page_size(limit: int, offset: int) -> int:
    """The rows a page may hold: at most ``MAX_PAGE``, however many are asked for."""
    if limit < 1 or offset < 0:
        raise ValueError("limit must be positive and offset must not be negative")
    return min(limit, MAX_PAGE)


def _page(df: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    """Rows offset+1 .. offset+limit in ``order``, plus the matching total.

    The total is one global count attached by a broadcast cross join; the
    page itself is a top-k (TakeOrderedAndProject) of offset+limit rows.
    """
    total = df.agg(F.count(F.lit(1)).alias("total"))
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.crossJoin(F.broadcast(total))


def leaderboard(videos: DataFrame, scores: DataFrame, category: str | None = None,
                mode: str = "dynamic", limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of videos by dynamic or static score, optionally in one category.

    An empty category doesn't filter, like none.
    """
    if mode not in ("dynamic", "static"):
        raise ValueError("mode must be 'dynamic' or 'static'")
    limit = _page_size(limit, offset)
    rows = videos.select("bvid", "title", "category", "owner_name", "view_count", "like_count",
                         "coin_count", "favorite_count").join(
        scores.select("bvid", "quality_q", "score_static", "score_dynamic", "rank_static",
                      "rank_dynamic", "rank_change"), "bvid")
    if category:
        rows = rows.filter(F.col("category") == category)
    score = f"score_{mode}"
    rows = rows.withColumn("current_rank", F.col(f"rank_{mode}"))
    page = _page(rows, [F.desc(score), F.asc("bvid")], limit, offset)
    pos = Window.orderBy(F.desc(score), F.asc("bvid"))
    return page.withColumn("list_position", (F.lit(offset) + F.row_number().over(pos)).cast("bigint"))


# Sort key of each comment order: (column, descending).
COMMENT_SORTS = {
    "hot": ("like_count", True),
    "latest": ("ctime", True),
    "sentiment_pos": ("sentiment_score", True),
    "sentiment_neg": ("sentiment_score", False),
}


def comment_browser(comments: DataFrame, bvid: Column | str, sort: str = "hot",
                    label: str | None = None, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of a video's comments, with each one's ``position`` in the full list.

    Unknown sorts fall back to 'hot' and unknown labels don't filter.
    """
    limit = _page_size(limit, offset)
    key = F.lit(bvid) if isinstance(bvid, str) else bvid
    rows = comments.filter(F.col("bvid") == key)
    if label in ("positive", "negative", "neutral"):
        rows = rows.filter(F.col("sentiment_label") == label)
    col, descending = COMMENT_SORTS.get(sort, COMMENT_SORTS["hot"])
    order = [F.desc(col) if descending else F.asc(col), F.asc("rpid")]
    page = _page(rows, order, limit, offset).withColumn(
        "position", (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))
    return page.select("position", "rpid", "uname", "user_level", "ctime", "like_count", "message",
                       "sentiment_label", "sentiment_score", "confidence", "total")


def rank_movers(videos: DataFrame, scores: DataFrame, direction: str = "up",
                limit: int = 20) -> DataFrame:
    """Videos whose rank moves most once quality counts, up or down; no sign filter."""
    if direction not in ("up", "down"):
        raise ValueError("direction must be 'up' or 'down'")
    limit = _page_size(limit, 0)
    rows = videos.select("bvid", "title", "category", "owner_name", "view_count").join(
        scores.select("bvid", "quality_q", "rank_static", "rank_dynamic", "rank_change",
                      "score_static", "score_dynamic"), "bvid")
    first = F.desc("rank_change") if direction == "up" else F.asc("rank_change")
    return rows.orderBy(first, F.asc("bvid")).limit(limit)


def video_detail(videos: DataFrame, scores: DataFrame, requested: DataFrame) -> DataFrame:
    """All video and score fields of the requested bvids that are published."""
    wanted = requested.select("bvid").where(F.col("bvid").isNotNull()).distinct()
    rows = videos.join(wanted, "bvid", "left_semi")
    return rows.join(scores.drop("updated_at"), "bvid", "left").select(
        *VIDEO_COLUMNS, *[c for c in SCORE_COLUMNS if c != "bvid"])


def category_summary(videos: DataFrame, scores: DataFrame) -> DataFrame:
    """Videos, mean Q and mean dynamic score per category, largest first."""
    return (videos.select("bvid", "category")
            .join(scores.select("bvid", "quality_q", "score_dynamic"), "bvid", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("video_count"), F.avg("quality_q").alias("avg_q"),
                 F.avg("score_dynamic").alias("avg_score"))
            .orderBy(F.desc("video_count"), F.asc("category")))


def video_label_breakdown(comments: DataFrame, bvid: str | None = None) -> DataFrame:
    rows = comments if bvid is None else comments.filter(F.col("bvid") == bvid)
    return (rows.groupBy("bvid", "sentiment_label")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("sentiment_score").alias("avg_score")))


def video_score_histogram(comments: DataFrame, bvid: str | None = None) -> DataFrame:
    """Comments per score bucket of width 0.2; a score of exactly 1 is bucket 10."""
    rows = comments if bvid is None else comments.filter(F.col("bvid") == bvid)
    bucket = F.floor((F.col("sentiment_score") + 1) * 5).cast("bigint")
    return (rows.where(F.col("sentiment_score").isNotNull())
            .groupBy("bvid", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


def stats_overview(videos: DataFrame, comments: DataFrame, scores: DataFrame) -> DataFrame:
    """One row of headline counts; each table is aggregated once."""
    v = videos.agg(F.count(F.lit(1)).alias("total_videos"),
                   F.count_distinct("category").alias("total_categories"),
                   F.avg("view_count").alias("avg_view"))
    c = comments.agg(F.count(F.lit(1)).alias("total_comments"))
    s = scores.agg(F.avg("quality_q").alias("avg_q"))
    return v.crossJoin(c).crossJoin(s).select(
        "total_videos", "total_comments", "total_categories", "avg_q", "avg_view")


def stats_label_counts(comments: DataFrame) -> DataFrame:
    return comments.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("n"))
