"""The batch pipeline as named stages over one data folder.

``Corpus`` builds each stage lazily from the stages before it:

    video_raw   -> clean_videos --------------------------+-> scored -> published tables
    comment_raw -> clean_comments -> analyzed (model v2) -+

Stages that several later plans read (clean tables, analyzed comments, the
scored table, the serving tables) are written once into the run workspace and
read back, which both avoids recomputation and cuts the lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions.times import instant_to_local
from engagelens.operators import cleaning, sentiment, serving
from engagelens.sources.tables import Tables
from engagelens.workspace import Workspace


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 materialize: bool = True, model_id: str = "v2", publish: bool = False):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.ws = workspace or Workspace(spark, name="corpus")
        self.materialize = materialize
        self.model_id = model_id
        # The serving tables are projections and joins of stages that are
        # already written; they are written themselves only when publishing.
        self.publish = publish

    def _stage(self, df: DataFrame, name: str, cluster_by: str | None = None,
               serving: bool = False) -> DataFrame:
        if not self.materialize or (serving and not self.publish):
            return df
        if cluster_by:
            # Range partitioning keeps one key's rows in neighbouring files so
            # scans filtered on it skip row groups, and splits a hot key over
            # several partitions instead of one.
            df = df.repartitionByRange(cluster_by, "rpid").sortWithinPartitions(cluster_by, "rpid")
        return self.ws.write(df, name)

    def store_comments(self, clean: DataFrame) -> DataFrame:
        """The clean comment table, clustered by video."""
        return self._stage(clean, "clean_comments", cluster_by="bvid")

    # ------------------------------------------------------------ inputs
    @property
    def video_raw(self) -> DataFrame:
        return self.tables.video_raw

    @property
    def comment_raw(self) -> DataFrame:
        return self.tables.comment_raw

    @property
    def comment_probs(self) -> DataFrame:
        return self.tables.comment_probs

    # ------------------------------------------------------------ stages
    @cached_property
    def clean_videos(self) -> DataFrame:
        return self._stage(cleaning.clean_videos(self.video_raw), "clean_videos")

    @cached_property
    def clean_comments(self) -> DataFrame:
        return self.store_comments(cleaning.clean_comments(self.comment_raw))

    @cached_property
    def analyzed(self) -> DataFrame:
        return self._stage(sentiment.label_sentiment(self.clean_comments, self.comment_probs,
                                                     self.model_id),
                           f"analyzed_comments_{self.model_id}")

    @cached_property
    def unranked(self) -> DataFrame:
        """Quality and scores without ranks, for reports that need none."""
        return self._stage(serving.unranked_scores(self.clean_videos, self.analyzed), "unranked_scores")

    @cached_property
    def scored(self) -> DataFrame:
        return self._stage(serving.rank_videos(self.unranked), "scored_videos")

    @cached_property
    def videos(self) -> DataFrame:
        """Serving videos table (full refresh)."""
        return self._stage(serving.publish_videos(self.clean_videos), "serving_videos",
                           serving=True)

    def _published_scores(self, scores: DataFrame) -> DataFrame:
        stamp = self.video_raw.agg(F.max("crawled_at").alias("_as_of"))
        return serving.publish_video_scores(scores.crossJoin(F.broadcast(stamp)), self.videos, F.col("_as_of"))

    @cached_property
    def video_scores(self) -> DataFrame:
        """Serving scores table (full refresh), stamped with the latest crawl time."""
        return self._stage(self._published_scores(self.scored), "serving_video_scores", serving=True)

    @property
    def scores_without_ranks(self) -> DataFrame:
        """The serving scores for reports that need no ranks, which saves ranking all videos."""
        return self._published_scores(self.unranked)

    @cached_property
    def comments(self) -> DataFrame:
        """Serving comments table (full refresh)."""
        return self._stage(serving.publish_comments(self.clean_comments, self.analyzed, self.videos),
                           "serving_comments", serving=True)

    def latest_crawl_local(self) -> DataFrame:
        """One row: the latest crawl time as Asia/Shanghai wall clock (``as_of``)."""
        return self.video_raw.agg(instant_to_local(F.max("crawled_at")).alias("as_of"))
