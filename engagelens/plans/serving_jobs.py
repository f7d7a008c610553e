"""Publishing and read-query jobs: each takes (spark, data_dir).

Jobs that need a single video or a set of videos derive it from the data
(the video with the most published comments, the ids users asked for), so
every query runs over the whole tables.  Read jobs that take a ``store``
read its published tables and write nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions.ids import parse_bvid
from engagelens.operators import serving
from engagelens.plans.analyze_jobs import ServingStore
from engagelens.plans.corpus import Corpus
from engagelens.workspace import Workspace


def published(spark: SparkSession, data_dir: str, store: str | None) -> Corpus | ServingStore:
    """Where a read job finds the serving tables: those stored in ``store``, or else built from the data folder."""
    return ServingStore(spark, store) if store else Corpus(spark, data_dir)


def publish(spark: SparkSession, data_dir: str, store: str | None, name: str) -> DataFrame:
    """Full refresh of one serving table in ``store``, by default in a new store of the run folder."""
    c = Corpus(spark, data_dir, Workspace(spark, name="publish"))
    return ServingStore(spark, store or c.ws.path("serving")).publish(name, getattr(c, name))


def publish_videos_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Full refresh of the serving videos table."""
    return publish(spark, data_dir, store, "videos")


def publish_video_scores_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Full refresh of the serving scores table, which holds published videos only."""
    return publish(spark, data_dir, store, "video_scores")


def publish_comments_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Full refresh of the serving comments table, which holds comments of published videos only."""
    return publish(spark, data_dir, store, "comments")


LEADERBOARD_COLUMNS = ["bvid", "title", "category", "owner_name", "view_count", "like_count", "coin_count",
                       "favorite_count", "quality_q", "score_static", "score_dynamic", "rank_static",
                       "rank_dynamic", "rank_change", "current_rank", "list_position", "total"]


def leaderboard_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """First page (20 rows) of the dynamic-score leaderboard over all categories."""
    c = published(spark, data_dir, store)
    return serving.leaderboard(c.videos, c.video_scores).select(*LEADERBOARD_COLUMNS)


def numbered(pages: list[DataFrame]) -> DataFrame:
    """All pages in one table; ``call`` numbers them from 1."""
    return reduce(DataFrame.unionByName, [
        page.select(F.lit(i).alias("call"), "*") for i, page in enumerate(pages, start=1)])


def leaderboard_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four leaderboard pages: the largest category in both modes, and two over all categories."""
    c = Corpus(spark, data_dir, publish=True)
    largest = (c.videos.where("category <> ''").join(c.video_scores.select("bvid"), "bvid", "left_semi")
               .groupBy("category").count().orderBy(F.desc("count"), "category").first())
    category = largest.category if largest else None
    page = lambda *call: serving.leaderboard(c.videos, c.video_scores, *call).select(*LEADERBOARD_COLUMNS)
    return numbered([page(category, "static", 10, 3), page(category, "dynamic", 20, 0),
                     page(None, "static", 5000, 15), page("", "dynamic", 10, 5)])


def busiest_video(comments: DataFrame) -> DataFrame:
    """One row: the bvid with the most published comments (ties: smallest bvid)."""
    return (comments.groupBy("bvid").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc("bvid")).limit(1).select("bvid"))


def comment_browser_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """First page of the most discussed video's comments, hottest first."""
    rows = busiest_comments(published(spark, data_dir, store))
    return serving.comment_browser(rows, F.col("bvid")).drop("position")


def busiest_comments(c: Corpus | ServingStore) -> DataFrame:
    """The published comments of the video that has most of them."""
    return c.comments.join(F.broadcast(busiest_video(c.comments)), "bvid", "left_semi")


def comment_browser_params_job(spark: SparkSession, data_dir: str, bvid: str | None = None) -> DataFrame:
    """Five pages of one video's comments in different orders; by default the most discussed video's."""
    c = Corpus(spark, data_dir)
    rows = c.ws.write(c.comments.where(F.col("bvid") == bvid) if bvid else busiest_comments(c), "one_video")
    page = lambda *call: serving.comment_browser(rows, F.col("bvid"), *call)
    return numbered([page("latest", None, 10, 5), page("sentiment_pos", "negative", 10, 0),
                     page("sentiment_neg", "positive", 20, 4), page("hot", "neutral", 10, 2),
                     page("newest", "Positive", 5000, 3)])


def rank_movers_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The 20 videos that rise most once comment quality counts."""
    c = published(spark, data_dir, store)
    return serving.rank_movers(c.videos, c.video_scores)


def video_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fields of every video users asked to analyse that is published."""
    c = Corpus(spark, data_dir)
    requested = c.tables.analyze_request.select(parse_bvid("text").alias("bvid"))
    return serving.video_detail(c.videos, c.video_scores, requested)


def category_summary_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    c = published(spark, data_dir, store)
    return serving.category_summary(c.videos, c.scores_without_ranks)


def video_label_breakdown_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return serving.video_label_breakdown(published(spark, data_dir, store).comments)


def video_score_histogram_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return serving.video_score_histogram(published(spark, data_dir, store).comments)


def stats_overview_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    c = published(spark, data_dir, store)
    return serving.stats_overview(c.videos, c.comments, c.scores_without_ranks)


def stats_label_counts_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return serving.stats_label_counts(published(spark, data_dir, store).comments)
