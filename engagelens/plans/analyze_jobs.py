"""On-demand analysis, idempotent appends and re-ranking over the serving tables.

The serving tables live in one folder per table.  Appends add files and are
idempotent (insert-if-absent on the key).  New rows are written to the run
workspace first and appended from there, so no plan ever reads a table it is
writing.  Comments and scores are appended before the video rows: a crash
in between leaves children whose video is not yet known, and the replay
(which only skips videos already present) completes the append.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import incremental, landing, listings, ranking
from engagelens.plans.corpus import Corpus
from engagelens.sources.payloads import parse_envelopes
from engagelens.sources.snapshots import SnapshotTable
from engagelens.workspace import Workspace


class ServingStore:
    """The three serving tables of one deployment.

    Each table is a :class:`SnapshotTable`: a full refresh writes a new
    snapshot version (videos first, then scores and comments), readers take
    the newest committed snapshot, and appends add files to it only after
    the new rows were staged in a folder of their own.
    """

    TABLES = ("videos", "video_scores", "comments")
    KEYS = {"videos": "bvid", "video_scores": "bvid", "comments": "rpid"}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        df = self.table(name).latest()
        if df is None:
            raise RuntimeError(f"serving table {name} has not been published yet")
        return df

    @property
    def videos(self) -> DataFrame:
        return self.read("videos")

    @property
    def video_scores(self) -> DataFrame:
        return self.read("video_scores")

    @property
    def scores_without_ranks(self) -> DataFrame:
        """The stored scores, whose ranks cost nothing to leave unread."""
        return self.video_scores

    @property
    def comments(self) -> DataFrame:
        return self.read("comments")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table by a new snapshot of it."""
        table = self.table(name)
        return table.write(rows, table.next_version())

    def refresh(self, corpus: Corpus) -> None:
        """Full refresh of every table from a batch corpus."""
        for name in self.TABLES:
            self.publish(name, getattr(corpus, name))

    def append_absent(self, name: str, rows: DataFrame) -> int:
        """Append rows whose key is not stored yet; returns the number written."""
        current = self.read(name)
        fresh = incremental.insert_if_absent(current, rows, self.KEYS[name]).select(*current.columns)
        staged = f"{self.folder}/_staging/{name}-{uuid.uuid4().hex}"
        fresh.write.mode("errorifexists").parquet(staged)
        staged_df = self.spark.read.parquet(staged)
        staged_df.write.mode("append").parquet(self.table(name).latest_path())
        return staged_df.count()


def landed_inputs(corpus: Corpus, max_pages: int = incremental.ON_DEMAND_MAX_PAGES):
    """Parsed payloads (written once to the workspace), landed raw videos and reply pages."""
    parsed = corpus.ws.write_once(parse_envelopes(corpus.tables.api_payload), "parsed_payload")
    candidates = listings.collect_candidates(parsed)
    raw_videos = landing.land_raw_videos(parsed, candidates)
    replies = landing.flatten_reply_pages(parsed, max_pages)
    return parsed, raw_videos, replies


def run_analysis(store: ServingStore, corpus: Corpus, requests: DataFrame,
                 ws: Workspace, tag: str) -> DataFrame:
    """Analyse requests against ``store``, append the results, return the result rows."""
    _, raw_videos, replies = landed_inputs(corpus)
    stamp = corpus.video_raw.agg(F.max("crawled_at").alias("as_of"))
    result = incremental.analyze(requests, raw_videos, replies, corpus.comment_probs,
                                 store.read("videos"), store.read("video_scores"), stamp,
                                 stage=lambda df, name: ws.write(df, f"{tag}/{name}"))
    # Materialise everything computed against the pre-run state before the
    # first append, so the appends cannot change what is being computed.
    results = ws.write(result.results, f"{tag}/results")
    comments = ws.write(result.new_comments, f"{tag}/new_comments")
    scores = ws.write(result.new_scores, f"{tag}/new_scores")
    tables = corpus.tables
    videos = ws.write(incremental.stored_form(result.new_videos, tables.tid_category, tables.tid_range),
                      f"{tag}/new_videos")
    store.append_absent("comments", comments)
    store.append_absent("video_scores", scores)
    store.append_absent("videos", videos)
    return results


def _store(spark: SparkSession, data_dir: str, name: str) -> tuple[Corpus, ServingStore, Workspace]:
    ws = Workspace(spark, name=name)
    corpus = Corpus(spark, data_dir, ws)
    store = ServingStore(spark, ws.path("serving"))
    store.refresh(corpus)
    return corpus, store, ws


def parse_request_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.parse_request_ids(Corpus(spark, data_dir).tables.analyze_request)


def known_new_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    parsed = incremental.parse_request_ids(c.tables.analyze_request)
    return incremental.known_new_split(parsed, c.videos)


def _frozen_scores(c: Corpus) -> DataFrame:
    _, raw_videos, replies = landed_inputs(c)
    new = incremental.landed_clean_videos(raw_videos).join(c.videos.select("bvid"), "bvid",
                                                            "left_anti")
    comments = incremental.on_demand_comments(replies, new, c.comment_probs, stage=c.ws.write)
    return incremental.frozen_corpus_score(new, comments, c.videos).select(
        "bvid", "comment_count_used", "quality_q", "score_static", "score_dynamic")


def frozen_corpus_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed video not yet published, scored against the published corpus."""
    return _frozen_scores(Corpus(spark, data_dir))


def rank_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ranks of the landed new videos among the scored corpus."""
    c = Corpus(spark, data_dir)
    new = c.ws.write(_frozen_scores(c), "frozen_scores")
    return ranking.rank_estimate(new, c.scored).select("bvid", "est_rank_static",
                                                       "est_rank_dynamic")


def analyze_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse every newly requested video and append it to the serving tables."""
    corpus, store, ws = _store(spark, data_dir, "analyze")
    return run_analysis(store, corpus, corpus.tables.analyze_request, ws, "run1")


def insert_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed videos not yet stored to the serving videos table."""
    corpus, store, ws = _store(spark, data_dir, "insert-if-absent")
    _, raw_videos, _ = landed_inputs(corpus)
    rows = incremental.publish_landed(raw_videos)
    fresh = ws.write(incremental.insert_if_absent(store.read("videos"), rows, "bvid"), "appended")
    written = store.append_absent("videos", fresh)
    ws.write(spark.createDataFrame([(written,)], "rows_written long"), "rows_written")
    return fresh


def three_table_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each serving table before and after appending the analysed videos."""
    corpus, store, ws = _store(spark, data_dir, "three-table-append")

    def sizes(label: str) -> DataFrame:
        parts = [store.read(t).agg(F.count(F.lit(1)).alias(label)).withColumn("table_name", F.lit(t))
                 for t in ServingStore.TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return ws.write(out, f"sizes_{label}")

    before = sizes("rows_before")
    run_analysis(store, corpus, corpus.tables.analyze_request, ws, "run1")
    after = sizes("rows_after")
    return (before.join(after, "table_name")
            .withColumn("rows_appended", F.col("rows_after") - F.col("rows_before"))
            .select("table_name", "rows_before", "rows_appended", "rows_after"))


def settle_ranks(store: ServingStore, ws: Workspace) -> DataFrame:
    """Replace all stored ranks by those over the whole store; flags the rows that changed."""
    stored = store.read("video_scores")
    ranked = ws.write(ranking.rerank(stored), "rerank")
    snapshot = stored.drop("rank_static", "rank_dynamic", "rank_change").join(
        ranked.select("bvid", "rank_static", "rank_dynamic", "rank_change"), "bvid")
    scores_table = store.table("video_scores")
    scores_table.write(snapshot.select(*stored.columns), scores_table.next_version())
    ws.write(ranked.agg(F.count_if("changed").alias("changed_rows")), "rerank_changed_rows")
    return ranked


def rerank_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the stored scores after analysed videos were appended.

    Writes the re-ranked scores table as a new snapshot folder and the
    number of changed rows beside it.
    """
    corpus, store, ws = _store(spark, data_dir, "rerank")
    run_analysis(store, corpus, corpus.tables.analyze_request, ws, "run1")
    ranked = settle_ranks(store, ws)
    return ranked.select("bvid", "rank_static", "rank_dynamic", "rank_change", "changed")


def serving_store_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one store, add all requested videos, settle the ranks and read every stored video.

    The requests are then handled again, which finds the added videos stored.
    """
    corpus, store, ws = _store(spark, data_dir, "store-cycle")
    crawled = ws.write(store.read("videos").select("bvid", F.lit("crawled").alias("origin")), "crawled")
    run_analysis(store, corpus, corpus.tables.analyze_request, ws, "run1")
    settle_ranks(store, ws)
    run_analysis(store, corpus, corpus.tables.analyze_request, ws, "run2")
    return (store.read("videos").select("bvid", "category").join(crawled, "bvid", "left")
            .join(store.read("video_scores"), "bvid", "left")
            .select("bvid", F.coalesce("origin", F.lit("requested")).alias("origin"), "category", "quality_q",
                    "comment_count_used", "score_static", "score_dynamic", "rank_static", "rank_dynamic",
                    "rank_change"))
