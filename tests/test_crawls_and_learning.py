"""Stored tables that new crawls change in part, and a sentiment model learned from labels."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from engagelens.operators import cleaning, learned_sentiment
from engagelens.plans import crawl_jobs, report_jobs, scoring_jobs
from engagelens.sources.buckets import BucketTable
from engagelens.sources.tables import Tables
from engagelens.workspace import Workspace


def files(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "owner string, id long, at int, note string", by="owner")
    first = [(f"o{i % 40}", i, 5, "old") for i in range(400)]
    assert len(table.upsert(spark.createDataFrame(first, table.schema), "id", "at")) > 20
    before = dict(table.entries())
    changes = [("o1", 1, 6, "newer"), ("o2", 2, 4, "older"), ("o3", 3, None, "undated"), ("o9", 10, 7, "moved"), ("o1", 999, 1, "new")]
    touched = table.upsert(spark.createDataFrame(changes, table.schema), "id", "at")
    homes = {r.b for r in spark.createDataFrame([("o1",), ("o9",), ("o10",)], "owner string").select(table.bucket().alias("b")).collect()}
    assert set(touched) == homes
    assert {b for b, entry in table.entries().items() if before.get(b) != entry} == homes
    want = {i: (o, at, note) for o, i, at, note in first} | {1: ("o1", 6, "newer"), 10: ("o9", 7, "moved"), 999: ("o1", 1, "new")}
    assert {r.id: (r.owner, r["at"], r.note) for r in table.read().collect()} == want and table.read().count() == len(want)
    assert table.upsert(spark.createDataFrame(changes, table.schema), "id", "at") == []


def test_first_rows_are_stored_without_a_join(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "bvid string, n long")
    table.upsert(spark.range(1000).select(F.lit("popular").alias("bvid"), F.col("id").alias("n")), "n", "n")
    assert {p.name for p in (tmp_path / "t/arrived").glob("*/*")} == {"fresh"}
    assert table.read().agg(F.sum("n")).first()[0] == 499500 and len(files(tmp_path / "t/rows")) == 1


def test_derived_table_makes_up_for_a_stopped_run(spark, tmp_path):
    source, derived = (BucketTable(spark, str(tmp_path / n), "bvid string, n long") for n in "sd")
    double = lambda df: df.withColumn("n", F.col("n") * 2)
    source.upsert(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], source.schema), "bvid", "n")
    derived.follow(source, double)
    source.upsert(spark.createDataFrame([("b", 5)], source.schema), "bvid", "n")  # and the run stops here
    assert len(derived.follow(source, double)) == 1
    assert {r.bvid: r.n for r in derived.read().collect()} == {"a": 2, "b": 10, "c": 6}
    assert derived.follow(source, double) == []


def test_a_crawl_applied_to_the_stored_corpus_equals_a_full_run(spark, odd, tmp_path):
    tables, corpus = Tables(spark, odd), crawl_jobs.CrawledCorpus(spark, str(tmp_path / "corpus"))
    day = crawl_jobs.utc_day("crawled_at")
    last = tables.video_raw.agg(F.max(day)).first()[0]
    late = (day == last) | (F.abs(F.xxhash64("bvid")) % 9 == 0)  # the last crawl, and some videos in whole
    corpus.add_videos(tables.video_raw.where(~late))
    corpus.add_comments(tables.comment_raw.where(~late))
    got = crawl_jobs.apply_crawl(corpus, tables.video_raw.where(late), tables.comment_raw.where(late),
                                 tables.comment_probs, Workspace(spark))
    report = {r.bvid: r for r in got.collect()}
    full = {r.bvid: r for r in scoring_jobs.score_videos_job(spark, odd).collect()}
    assert {b: r.rank_dynamic_after for b, r in report.items()} == {b: r.rank_dynamic for b, r in full.items()}
    assert all(r.quality_q_after == pytest.approx(full[b].quality_q) for b, r in report.items())
    assert {r.status for r in report.values()} == {"new", "recrawled", "untouched"}
    assert all((r.view_gain is None) == (r.status == "new") for r in report.values())
    assert all(r.view_gain == 0 for r in report.values() if r.status == "untouched")

    assert rows(corpus.videos.read().drop("crawled_at")) == rows(cleaning.clean_videos(tables.video_raw))
    assert rows(corpus.comments.read()) == rows(cleaning.clean_comments(tables.comment_raw))
    stored = corpus.videos.entries(), corpus.replies.entries(), corpus.comments.entries()
    assert (corpus.add_videos(tables.video_raw), corpus.add_comments(tables.comment_raw)) == ([], [])
    assert stored == (corpus.videos.entries(), corpus.replies.entries(), corpus.comments.entries())


def test_learned_sentiment(spark, sf001, tmp_path):
    folder = str(tmp_path / "model")
    scored = {r.rpid: r for r in report_jobs.train_domain_sentiment_job(spark, sf001, folder).collect()}
    labels = {r.rpid: r for r in report_jobs.label_sentiment_job(spark, sf001).collect()}
    held = [r for r in scored.values() if r.split == "test"]
    assert len(held) > 100 and all(r.rpid % 10 == 0 for r in held)
    agreeing = sum((r.p_positive > 0.5) == (labels[r.rpid].sentiment_label == "positive") for r in held)
    assert agreeing / len(held) >= 0.85
    by_text = {}
    for rpid, r in labels.items():
        assert by_text.setdefault(r.message, scored[rpid].p_positive) == scored[rpid].p_positive
    before = files(folder)
    again = {r.rpid: r.p_positive for r in report_jobs.train_domain_sentiment_job(spark, sf001, folder).collect()}
    assert files(folder) == before and again == {rpid: r.p_positive for rpid, r in scored.items()}


@pytest.mark.parametrize("labels, base", [([], 0.5), ([True, True], 0.75), ([False], 1 / 3)])
def test_learning_from_one_kind_of_label(spark, labels, base, tmp_path):
    model = learned_sentiment.train(spark.createDataFrame([("x", b) for b in labels], "message string, positive boolean"))
    model.save(spark, str(tmp_path / "m"))
    got = learned_sentiment.load(spark, str(tmp_path / "m")).score(spark.createDataFrame([("x",), (None,)], "message string"))
    assert [r.p_positive for r in got.collect()] == pytest.approx([base, base])


def test_the_latest_day_is_applied_as_a_crawl(spark, sf001):
    report = crawl_jobs.apply_new_crawl_job(spark, sf001).groupBy("status").agg(F.count("*").alias("n"), F.max("view_gain").alias("gain"))
    found = {r.status: r for r in report.collect()}
    assert found["recrawled"].gain > 0 and found["untouched"].gain == 0
    assert sum(r.n for r in found.values()) == cleaning.clean_videos(Tables(spark, sf001).video_raw).count()
