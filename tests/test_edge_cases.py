"""Wall clocks, labels, strict payloads, raw files and appends on small rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from engagelens.functions import display, times
from engagelens.operators import cleaning, incremental, reports
from engagelens.plans import ingest_jobs
from engagelens.sources import payloads, schemas
from engagelens.sources.tables import Tables


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clocks_ignore_the_session_zone(spark, zone):
    seconds = [1699162200, 1699165800]  # one hour apart, across a clock change in New York
    rows = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = rows.select(times.epoch_to_local("s").alias("a"), times.instant_to_local(F.timestamp_seconds("s")).alias("b"))
    want = [dt.datetime(2023, 11, 5, 13, 30), dt.datetime(2023, 11, 5, 14, 30)]
    assert [tuple(r) for r in got.collect()] == [(w, w) for w in want]


def test_age_spans_a_clock_change(spark, zone):
    row = spark.sql("select timestamp_ntz'2023-11-05 12:00:00' a, timestamp_ntz'2023-11-04 12:00:00' t")
    assert row.select(display.age_label(F.col("a"), "t")).first()[0] == "1 天前"


def test_count_labels_round_once(spark):
    values = [104_999_999, 105_000_000, 10_499, 10_500, 9_999]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in rows.select(display.count_label("v")).collect()] == ["1.0亿", "1.1亿", "1.0万", "1.1万", "9,999"]


def test_only_strict_envelopes_are_accepted(spark):
    # Response bodies made up for the test, most of them broken on purpose.
    bodies = {'{"code":0,"data":{"a":1}}': ("ok", True), '{"code":0,"data":"{x"}': ("ok", False),
              '{"code":0,"data":null}': ("ok", False), '{"code":-412}': ("throttled", False),
              '{"code":"0"}': ("corrupt", False), "{'code':0}": ("corrupt", False),
              '{"code":0} trailing': ("corrupt", False), '{"code":0},{"code":0}': ("corrupt", False),
              '{"code":0': ("corrupt", False), "": ("corrupt", False), "[]": ("corrupt", False),
              '{"code":0,"data":{"a":1,"a":2}}': ("ok", True), '{"code":0,"data":{"a":1,"a":2}} x': ("corrupt", False),
              '{"code":5,"code":0}': ("ok", False)}
    rows = spark.createDataFrame([("detail", "k", 1, b) for b in bodies], "kind string, request_key string, page int, body string")
    got = {r.body: (r.status, r.has_data) for r in payloads.parse_envelopes(rows).collect()}
    assert got == bodies


def test_rows_without_a_crawl_time_are_kept(spark):
    rows = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("b", 3, 5)], "k string, v int, t int")
    assert {tuple(r) for r in cleaning.latest_per_key(rows, "k", "t").collect()} == {("a", 1, None), ("b", 3, 5)}


def test_repaired_copy_keeps_every_counter(spark, sf001):
    names = [f.name for f in spark.read.parquet(f"{sf001}/video_raw.parquet").schema["stat"].dataType.fields]
    assert [f.name for f in schemas.VIDEO_RAW["stat"].dataType.fields] == names
    assert ingest_jobs.repair_categories_job(spark, sf001).count() == Tables(spark, sf001).video_raw.count()


def test_a_replayed_append_finds_nothing_new(spark):
    target = spark.range(1000).withColumnRenamed("id", "k")
    rows = spark.createDataFrame([(5,), (2000,), (2000,)], "k long")
    fresh = incremental.insert_if_absent(target, rows, "k")
    assert [r.k for r in fresh.collect()] == [2000]
    assert incremental.insert_if_absent(target.union(fresh), rows, "k").isEmpty()


def test_mover_validation_has_both_directions_without_videos(spark):
    videos = spark.createDataFrame([], "bvid string, title string, category string, view_count long, owner_name string")
    scores = spark.createDataFrame([], "bvid string, quality_q double, rank_change long, rank_static long, rank_dynamic long, "
                                       "score_static double, score_dynamic double")
    got = reports.mover_validation(videos, scores).collect()
    assert {tuple(r) for r in got} == {("up", 0, None), ("down", 0, None)}
