"""A stored corpus that new crawls bring up to date: jobs take (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import cleaning, sentiment, serving
from engagelens.sources.buckets import BucketTable
from engagelens.sources.tables import Tables
from engagelens.workspace import Workspace

CLEAN_VIDEO = """bvid string, aid bigint, category string, title string, desc string, tname string, tid int, duration int,
pubdate timestamp_ntz, owner_uid bigint, owner_name string, view_count bigint, like_count bigint, coin_count bigint,
favorite_count bigint, share_count bigint, reply_count bigint, danmaku_count bigint"""
COMMENT = """bvid string, aid bigint, rpid bigint, uid bigint, uname string, level int, ctime {ctime}, like_count bigint,
reply_count bigint, message string"""
PROBS = "rpid bigint, model_id string, probs array<double>, scored_at timestamp"


class CrawledCorpus:
    """Clean videos and comments in one lasting folder.

    ``replies`` holds the latest crawl of every valid comment, repeats included:
    which copy of a repeated text counts can change with a later crawl.
    ``probs`` holds the latest usable model result of each comment, for corpora
    that store results as they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = lambda name, schema: BucketTable(spark, f"{folder}/{name}", schema)
        self.videos = table("clean_videos", f"{CLEAN_VIDEO}, crawled_at timestamp")
        self.replies = table("replies", COMMENT.format(ctime="bigint") + ", crawled_at timestamp, position int")
        self.comments = table("clean_comments", COMMENT.format(ctime="timestamp_ntz"))
        self.probs = BucketTable(spark, f"{folder}/probs", PROBS, by="rpid")

    def add_videos(self, video_raw: DataFrame) -> list[int]:
        """Take in crawled video records; returns the buckets that changed."""
        return self.videos.upsert(cleaning.latest_videos(video_raw), "bvid", "crawled_at")

    def add_comments(self, comment_raw: DataFrame) -> list[int]:
        """Take in crawled comment documents; returns the buckets that changed."""
        self.replies.upsert(cleaning.latest_per_rpid(cleaning.prepared_comments(comment_raw)), "rpid", "crawled_at")
        return self.comments.follow(self.replies, lambda rows: cleaning.finish_comments(cleaning.repeat_groups(rows)))

    def add_probs(self, comment_probs: DataFrame, model_id: str = "v2") -> list[int]:
        """Take in results of one model; returns the buckets that changed."""
        usable = comment_probs.where((F.col("model_id") == model_id) & F.col("probs").isNotNull())
        latest = cleaning.latest_per_key(usable.select("rpid", "model_id", "probs", "scored_at"), "rpid", "scored_at")
        return self.probs.upsert(latest, "rpid", "scored_at")

    def ranked(self, comment_probs: DataFrame, workspace: Workspace, name: str = "scored") -> DataFrame:
        """Scores and ranks of all stored videos; writes the scores."""
        analyzed = sentiment.label_sentiment(self.comments.read(), comment_probs)
        return serving.rank_videos(workspace.write(
            serving.unranked_scores(self.videos.read().drop("crawled_at"), analyzed), f"{name}_unranked"))

    def scored(self, comment_probs: DataFrame, workspace: Workspace, name: str) -> DataFrame:
        """Score and rank all stored videos and write the result."""
        views = self.videos.read().select("bvid", "view_count")
        return workspace.write(self.ranked(comment_probs, workspace, name).join(views, "bvid"), name)


def utc_day(moment: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(moment) / 86_400_000_000)


def apply_crawl(corpus: CrawledCorpus, video_raw: DataFrame, comment_raw: DataFrame, comment_probs: DataFrame,
                workspace: Workspace) -> DataFrame:
    """Bring a stored corpus up to date and report how each video moved.

    Columns: bvid, status ('new', 'recrawled' or 'untouched'), view_gain, and
    quality_q and rank_dynamic before and after.  New videos have no values before.
    """
    value = lambda df, when: df.select("bvid", "view_count", F.col("quality_q").alias(f"quality_q_{when}"),
                                       F.col("rank_dynamic").alias(f"rank_dynamic_{when}"))
    before = value(corpus.scored(comment_probs, workspace, "scored_before"), "before").withColumnRenamed("view_count", "views_before")
    corpus.add_videos(video_raw)
    corpus.add_comments(comment_raw)
    after = value(corpus.scored(comment_probs, workspace, "scored_videos"), "after")
    crawled = video_raw.select("bvid").union(comment_raw.select("bvid")).distinct().withColumn("crawled", F.lit(True))
    status = F.when(F.col("rank_dynamic_before").isNull(), "new").when(F.col("crawled"), "recrawled").otherwise("untouched")
    return after.join(before, "bvid", "left").join(crawled, "bvid", "left").select(
        "bvid", status.alias("status"), (F.col("view_count") - F.col("views_before")).alias("view_gain"),
        "quality_q_before", "quality_q_after", "rank_dynamic_before", "rank_dynamic_after")


def apply_new_crawl_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store all but the latest day's crawl, then apply that day's and report what it changed.

    ``folder`` may name a stored corpus to go on with; by default a new one is made.
    """
    tables, ws = Tables(spark, data_dir), Workspace(spark, name="apply-new-crawl")
    days = tables.video_raw.select(utc_day("crawled_at").alias("day")).union(tables.comment_raw.select(utc_day("crawled_at")))
    latest = days.agg(F.max("day")).first()[0]
    corpus = CrawledCorpus(spark, folder or ws.path("corpus"))
    new = F.coalesce(utc_day("crawled_at") == F.lit(latest), F.lit(False))
    corpus.add_videos(tables.video_raw.where(~new))
    corpus.add_comments(tables.comment_raw.where(~new))
    return apply_crawl(corpus, tables.video_raw.where(new), tables.comment_raw.where(new), tables.comment_probs, ws)
