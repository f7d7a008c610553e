"""One corpus from crawled records and landed responses: jobs take (spark, data_dir)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import cleaning, landing, listings, taxonomy
from engagelens.plans.analyze_jobs import ServingStore
from engagelens.plans.corpus import Corpus
from engagelens.sources import payloads
from engagelens.workspace import Workspace


class MergedCorpus(Corpus):
    """The batch pipeline over crawled records together with those in landed responses.

    A landed video counts as crawled when its response was fetched, landed
    comments as crawled after all others.  Missing categories are filled in
    from the taxonomy.
    """

    @cached_property
    def parsed(self) -> DataFrame:
        return self.ws.write(payloads.parse_envelopes(self.tables.api_payload), "parsed_payload")

    @cached_property
    def landed_videos(self) -> DataFrame:
        return self.ws.write(landing.land_raw_videos(self.parsed, listings.collect_candidates(self.parsed)), "landed_videos")

    @cached_property
    def video_raw(self) -> DataFrame:
        crawled = self.tables.video_raw
        merged = crawled.unionByName(self.landed_videos.withColumnRenamed("fetched_at", "crawled_at"), allowMissingColumns=True)
        repaired = taxonomy.repair_categories(merged, self.tables.tid_category, self.tables.tid_range)
        return self.ws.write(repaired.select(*crawled.columns), "video_raw")

    @cached_property
    def comment_raw(self) -> DataFrame:
        crawled = self.tables.comment_raw
        landed = landing.land_raw_comments(landing.flatten_reply_pages(self.parsed), self.landed_videos)
        after = crawled.agg((F.coalesce(F.max("crawled_at"), F.timestamp_seconds(F.lit(0))) + F.expr("INTERVAL 1 SECOND")).alias("crawled_at"))
        return self.ws.write(crawled.unionByName(landed.crossJoin(F.broadcast(after))), "comment_raw")


def full_corpus_refresh_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge, repair, clean, score, rank and publish everything that was crawled or landed.

    Replaces the serving tables in ``store``, by default a new one in the run
    folder.  The run folder also gets the corrupt responses as ``quarantine``, the
    clean and scored tables, and the rows at each cleaning stage as ``row_counts``.
    """
    c = MergedCorpus(spark, data_dir, Workspace(spark, name="full-refresh"))
    c.ws.write(payloads.quarantine(c.parsed), "quarantine")
    c.ws.write(cleaning.cleaning_funnel(c.video_raw, c.comment_raw), "row_counts")
    serving = ServingStore(spark, store or c.ws.path("serving"))
    serving.refresh(c)
    return serving.videos.select("bvid", "title", "category", "view_count").join(c.scored.select(
        "bvid", "quality_q", "comment_count_used", "score_static", "score_dynamic", "rank_static", "rank_dynamic", "rank_change"), "bvid")
