"""Structured Streaming jobs over landing folders.

Every job reads a folder of arriving Parquet files with a declared schema,
processes each micro-batch with ``foreachBatch`` and keeps its progress in
a checkpoint folder, so a stopped job resumes where it left off and a
replayed batch changes nothing.  ``trigger(availableNow=True)`` processes
what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import incremental, landing, listings, sentiment
from engagelens.plans.analyze_jobs import ServingStore
from engagelens.plans.crawl_jobs import CrawledCorpus
from engagelens.sources import payloads, schemas
from engagelens.sources.snapshots import SnapshotTable
from engagelens.workspace import Workspace

BATCH_BYTES = 4 << 30


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    """Arriving files as a stream, by default in batches of up to ``BATCH_BYTES``.

    Every batch reads tables stored before it, so the number of batches must not
    follow from how many files the arriving rows happen to be divided into.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


# ------------------------------------------------------- clean comments

def stream_clean_comments(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Clean arriving comment documents into an upserted clean comment table.

    The latest crawl of each comment is kept, because a later crawl can change
    which copy of a repeated text has the lowest rpid.  A batch rewrites only the
    buckets that hold its videos, and a replayed one rewrites nothing.  Returns
    the final clean table.
    """
    corpus = CrawledCorpus(spark, target)
    _run(_source(spark, source, schemas.COMMENT_RAW, files_per_batch),
         lambda batch, _: corpus.add_comments(batch), checkpoint)
    return corpus.comments.read()


# --------------------------------------------------------- live ranking

def stream_live_ranking(spark: SparkSession, videos: str, comments: str, probs: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the scored and ranked videos current while videos, comments and model results arrive.

    Each of the three folders is a stream of its own.  A batch rewrites only the
    buckets of the stored corpus that it touches, and which copy of a row counts
    depends on its crawl or scoring time, so rows may arrive in any order and more
    than once.  After what has arrived is stored, all videos are scored anew, as one
    new video can change every score, and written as the next version of the table
    ``scored_videos``.  A run that stopped before that is made up for by the next.
    """
    corpus = CrawledCorpus(spark, target)
    for name, folder, schema, add in (("videos", videos, schemas.VIDEO_RAW, corpus.add_videos),
                                      ("comments", comments, schemas.COMMENT_RAW, corpus.add_comments),
                                      ("probs", probs, schemas.COMMENT_PROBS, corpus.add_probs)):
        _run(_source(spark, folder, schema, files_per_batch), lambda batch, _, add=add: add(batch), f"{checkpoint}/{name}")
    scored = SnapshotTable(spark, f"{target}/scored_videos")
    return scored.write(corpus.ranked(corpus.probs.read(), Workspace(spark, name="live-ranking")), scored.next_version())


# ------------------------------------------------------ payload ingest

def stream_payload_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Land arriving API responses as raw video records and comment documents.

    Each batch's parsed rows are kept in a log (one committed snapshot per
    batch id, reused on replay); corrupt rows go to quarantine.  Raw video
    records and comment documents are then rebuilt from the log as a new
    snapshot, which upserts them by key.  Returns the final raw video records.
    """
    log = SnapshotTable(spark, f"{target}/parsed_log")
    quarantine = SnapshotTable(spark, f"{target}/quarantine")
    videos = SnapshotTable(spark, f"{target}/raw_videos")
    docs = SnapshotTable(spark, f"{target}/raw_comments")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if docs.has(batch_id):
            return
        parsed = log.write(payloads.parse_envelopes(batch), batch_id)
        quarantine.write(payloads.quarantine(parsed), batch_id)
        all_parsed = log.read_all()
        raw = videos.write(landing.land_raw_videos(all_parsed,
                                                   listings.collect_candidates(all_parsed)),
                           batch_id)
        docs.write(landing.land_raw_comments(landing.flatten_reply_pages(all_parsed), raw),
                   batch_id)

    _run(_source(spark, source, schemas.API_PAYLOAD, files_per_batch), handle, checkpoint)
    final = videos.latest()
    if final is None:
        parsed = payloads.parse_envelopes(spark.createDataFrame([], schemas.API_PAYLOAD))
        return landing.land_raw_videos(parsed, listings.collect_candidates(parsed))
    return final


# ------------------------------------------------------ analyze stream

def stream_analyze_requests(spark: SparkSession, source: str, store: ServingStore,
                            raw_videos: DataFrame, replies: DataFrame, comment_probs: DataFrame,
                            target: str, checkpoint: str, as_of: DataFrame, taxonomy: tuple[DataFrame, DataFrame],
                            files_per_batch: int | None = None) -> DataFrame:
    """Analyse arriving requests batch by batch against the serving tables.

    ``taxonomy`` holds the sub-categories and the ranges that name a stored video's category.

    Each batch is analysed against the tables as stored before it; its
    results are committed under the batch id before any append (a replay
    keeps the first committed result), then comments, scores and videos are
    appended if absent.  A video stored
    by an earlier batch comes back as cached and is never handled again.
    Returns one row per requested bvid from its first handling.
    """
    results = SnapshotTable(spark, f"{target}/results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_dir = f"{target}/stage/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"

        def stage(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("errorifexists").parquet(f"{stage_dir}/{name}")
            return spark.read.parquet(f"{stage_dir}/{name}")

        result = incremental.analyze(batch, raw_videos, replies, comment_probs,
                                     store.read("videos"), store.read("video_scores"), as_of,
                                     stage=stage)
        # The first committed result of a batch is kept; a replay only
        # completes the appends, which skip rows already stored.
        results.write(result.results.withColumn("batch", F.lit(batch_id)), batch_id)
        store.append_absent("comments", stage(result.new_comments, "new_comments"))
        store.append_absent("video_scores", stage(result.new_scores, "new_scores"))
        store.append_absent("videos", stage(incremental.stored_form(result.new_videos, *taxonomy), "new_videos"))

    _run(_source(spark, source, schemas.ANALYZE_REQUEST, files_per_batch), handle, checkpoint)
    rows = results.read_all()
    if rows is None:
        return spark.createDataFrame([], incremental.RESULT_SCHEMA)
    first = rows.groupBy("bvid").agg(F.min_by(F.struct(*[c for c in rows.columns
                                                          if c not in ("bvid", "batch")]),
                                              F.col("batch")).alias("_r"))
    return first.select("bvid", "_r.*").select(*incremental.RESULT_COLUMNS)


# ---------------------------------------------------- sentiment stream

def stream_sentiment_scoring(spark: SparkSession, source: str, scorer, model_id: str,
                             target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Score arriving clean comments once per model, appending probability rows.

    ``scorer`` maps a message column to the positive-class probability.  A
    comment already scored by ``model_id`` (in any earlier batch) is
    skipped, so replays and overlapping arrivals append nothing twice.  Each
    batch is a committed table of its own; what a stopped write left is ignored.
    """
    log = SnapshotTable(spark, f"{target}/comment_probs")
    schema = "bvid string, aid bigint, rpid bigint, uid bigint, uname string, level int, " \
             "ctime timestamp_ntz, like_count bigint, reply_count bigint, message string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        todo, stored = batch.dropDuplicates(["rpid"]), log.read_all()
        if stored is not None:
            todo = incremental.without_stored(todo, stored.where(F.col("model_id") == model_id), "rpid")
        log.write(sentiment.score_comments(todo, scorer, model_id, batch_id), batch_id)

    _run(_source(spark, source, schema, files_per_batch), handle, checkpoint)
    stored = log.read_all()
    return sentiment.score_comments(spark.createDataFrame([], schema), scorer, model_id, 0) if stored is None else stored
