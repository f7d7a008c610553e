"""Jobs over stored files and tables: JSON records, dates as text, and one lasting set of serving tables."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from engagelens.functions import display
from engagelens.operators import cleaning, incremental, reports, sentiment, serving
from engagelens.plans import analyze_jobs, crawl_jobs, report_jobs, serving_jobs
from engagelens.sources.tables import Tables
from engagelens.streaming import jobs


def test_store_cycle(spark, sf001):
    rows = analyze_jobs.serving_store_cycle_job(spark, sf001).collect()
    results = {r.bvid: r for r in analyze_jobs.analyze_requests_job(spark, sf001).collect()}
    added = {b for b, r in results.items() if r.status == "analyzed"}
    assert len({r.bvid for r in rows}) == len(rows)
    assert {r.bvid for r in rows if r.origin == "requested"} == added != set()
    for score, rank in (("score_static", "rank_static"), ("score_dynamic", "rank_dynamic")):
        values = sorted({round(r[score], 9) for r in rows}, reverse=True)
        assert all(values[r[rank] - 1] == round(r[score], 9) for r in rows)
    assert all(r.category and abs(r.quality_q - results[r.bvid].quality_q) < 1e-9 for r in rows if r.bvid in added)


def test_streams_without_arrivals_are_empty_tables(spark, tmp_path):
    (tmp_path / "none").mkdir()
    args = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
    source = str(tmp_path / "none")
    raw = jobs.stream_payload_ingest(spark, source, *args("payload"))
    assert raw.isEmpty() and {"bvid", "stat", "fetched_at"} <= set(raw.columns)
    scored = jobs.stream_sentiment_scoring(spark, source, sentiment.lexicon_scorer(), "m", *args("scores"))
    assert scored.isEmpty() and {"rpid", "model_id", "probs"} <= set(scored.columns)


def test_pages_reject_unknown_modes_and_offsets(spark):
    none = spark.range(0)
    with pytest.raises(ValueError, match="mode"):
        serving.leaderboard(none, none, mode="newest")
    with pytest.raises(ValueError, match="offset"):
        serving.leaderboard(none, none, offset=-1)


def test_comment_stream_leaves_other_videos_files(spark, odd, tmp_path):
    source, args = tmp_path / "in", (str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    docs = Tables(spark, odd).comment_raw
    one = docs.where("size(comments) > 3").select("bvid").first().bvid
    docs.where(F.col("bvid") != one).coalesce(1).write.mode("append").parquet(str(source))
    jobs.stream_clean_comments(spark, str(source), *args)
    table = crawl_jobs.CrawledCorpus(spark, args[0]).comments
    before = table.entries()
    docs.where(F.col("bvid") == one).coalesce(1).write.mode("append").parquet(str(source))
    got = jobs.stream_clean_comments(spark, str(source), *args)
    assert sorted(map(str, got.collect())) == sorted(map(str, cleaning.clean_comments(docs).collect()))
    assert sum(before.get(b) != entry for b, entry in table.entries().items()) == 1
    docs.where(F.col("bvid") == one).coalesce(1).write.mode("append").parquet(str(source))  # delivered again
    before = table.entries()
    jobs.stream_clean_comments(spark, str(source), *args)
    assert table.entries() == before


def batches(checkpoint) -> int:
    return len([p for p in Path(checkpoint).rglob("commits/*") if p.name.isdigit()])


def test_comments_in_many_files_are_one_batch(spark, odd, tmp_path):
    docs = Tables(spark, odd).comment_raw
    docs.repartition(6).write.parquet(str(tmp_path / "in"))
    got = jobs.stream_clean_comments(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert batches(tmp_path / "checkpoint") == 1
    assert rows(got) == rows(cleaning.clean_comments(docs))


def rows(df):
    return sorted(map(str, df.collect()))


def test_scoring_stream_restarts_after_a_stopped_first_write(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    clean = "bvid string, aid bigint, rpid bigint, uid bigint, uname string, level int, ctime timestamp_ntz, " \
            "like_count bigint, reply_count bigint, message string"
    comment = lambda rpid: ("BV1", 1, rpid, 1, "u", 1, None, 0, 0, "great")  # made up for the test
    (out / "comment_probs/v=000000000000-dead/_temporary").mkdir(parents=True)
    for batch in ([1, 2], [2, 3]):
        spark.createDataFrame([comment(i) for i in batch], clean).coalesce(1).write.mode("append").parquet(str(source))
        got = jobs.stream_sentiment_scoring(spark, str(source), sentiment.lexicon_scorer(), "m", str(out), str(tmp_path / "c"))
    assert sorted(r.rpid for r in got.collect()) == [1, 2, 3]


def test_stream_stores_the_categories_of_the_batch(spark, sf001, tmp_path):
    corpus, batch, ws = analyze_jobs._store(spark, sf001, "batch")
    requests = corpus.tables.analyze_request
    analyze_jobs.run_analysis(batch, corpus, requests, ws, "run")
    streamed = analyze_jobs.ServingStore(spark, str(tmp_path / "store"))
    streamed.refresh(corpus)
    requests.repartition(5).write.parquet(str(tmp_path / "in"))
    _, raw_videos, replies = analyze_jobs.landed_inputs(corpus)
    jobs.stream_analyze_requests(spark, str(tmp_path / "in"), streamed, raw_videos, replies, corpus.comment_probs,
                                 str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                                 corpus.video_raw.agg(F.max("crawled_at").alias("as_of")),
                                 (corpus.tables.tid_category, corpus.tables.tid_range))
    stored = lambda store: sorted((r.bvid, r.category, r.owner_name or "") for r in store.read("videos").collect())
    assert stored(streamed) == stored(batch)
    assert batches(tmp_path / "checkpoint") == 1  # however many files hold the requests


def test_analysis_needs_stored_videos(spark):
    none = spark.createDataFrame([], "bvid string")
    with pytest.raises(ValueError, match="no videos are stored"):
        incremental.analyze(none, none, none, none, none, none, none)


def test_read_jobs_use_one_published_store(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    for job in (serving_jobs.publish_videos_job, serving_jobs.publish_video_scores_job, serving_jobs.publish_comments_job):
        job(spark, sf001, store)
    reads = [serving_jobs.leaderboard_job, serving_jobs.category_summary_job, serving_jobs.stats_overview_job]
    want = [sorted(map(str, job(spark, sf001).collect())) for job in reads]
    before = sorted(tmp_path.rglob("*"))
    got = [sorted(map(str, job(spark, "no data folder", store).collect())) for job in reads]
    assert got == want and sorted(tmp_path.rglob("*")) == before


def test_append_counts_match_the_stored_tables(spark, sf001):
    added = [r.bvid for r in analyze_jobs.analyze_requests_job(spark, sf001).collect() if r.status == "analyzed"]
    got = {r.table_name: r for r in analyze_jobs.three_table_append_job(spark, sf001).collect()}
    assert set(got) == {"videos", "video_scores", "comments"}
    assert all(r.rows_after == r.rows_before + r.rows_appended for r in got.values())
    assert got["videos"].rows_appended == got["video_scores"].rows_appended == len(added) > 0


def test_a_new_model_is_compared_with_the_stored_one(spark, sf001):
    always = lambda message: F.when(message.isNotNull(), F.lit(0.9))
    got = {r.model_id: r for r in report_jobs.swap_model_rescore_job(spark, sf001, "bright", always).collect()}
    new, old = got["bright"], got["v2"]
    assert (new.positive_share, new.negative_share, new.score_stddev) == (1, 0, 0) and new.mean_score == pytest.approx(0.8)
    assert new.positive_share_change == pytest.approx(1 - old.positive_share) and old.positive_share_change == 0
    assert new.n == report_jobs.Corpus(spark, sf001).clean_comments.count()


def test_category_reports_are_ordered(spark):
    videos = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "y"), ("d", "w"), ("e", "v")], "bvid string, category string")
    scores = spark.createDataFrame([("a", 0.9, 0.1), ("b", 0.2, 0.1), ("c", 0.4, 0.1), ("d", 0.9, 0.1), ("e", None, 0.1)],
                                   "bvid string, quality_q double, score_dynamic double")
    assert [r.category for r in serving.category_summary(videos, scores).collect()] == ["y", "v", "w", "x"]
    assert [r.category for r in reports.category_quality_ranking(scores, videos).collect()] == ["w", "x", "y", "v"]


def test_label_names(spark):
    rows = spark.createDataFrame([(x,) for x in ("positive", "negative", "neutral", "other", None)], "label string")
    got = [r[0] for r in rows.select(display.sentiment_label_display("label")).collect()]
    assert got == ["正向", "负向", "中性", "other", None]
