"""Golden cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from engagelens.functions import display
from engagelens.functions.ids import parse_bvid, pseudonym
from engagelens.functions.text import clean_text, passes_length
from engagelens.functions.times import epoch_to_local
from engagelens.operators import landing, quantiles, ranking, serving, taxonomy
from engagelens.operators.quality import video_quality
from engagelens.operators.scoring import static_dynamic_scores
from engagelens.operators.sentiment import with_sentiment
from engagelens.sources.payloads import parse_envelopes

# ------------------------------------------------------------ text rules

TEXT_CASES = [
    ("回复 @小明 :说得很对", "说得很对", True),
    ("讲得真好[doge][笑哭]", "讲得真好", True),
    ("[doge]", None, False),
    ("看 https://a.example/x?y=1 这里", "看 这里", True),
    ("链接www.a.example后文也没了", "链接", False),
    ("HTTP://A.EXAMPLE", "HTTP://A.EXAMPLE", True),
    ("@张三 你来看看", "你来看看", True),
    ("@张三你来看看", None, False),
    ("hi @José_1 ok", "hi ok", True),
    ("mail a@b.example", "mail a.example", True),
    ("好　　看 啊\n呀", "好 看 啊 呀", True),
    ("[0123456789abcdef]保留", "[0123456789abcdef]保留", True),
    ("[a[b]c]尾巴", "[ac]尾巴", True),
    ("[doge]回复 @甲 :你好啊", "回复 :你好啊", True),
    ("好看", "好看", False),
    ("😀😀😀", "😀😀😀", True),
    (None, None, False),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXT_CASES)], "i int, m string")
    rows = df.select("i", clean_text("m").alias("c")).withColumn(
        "p", passes_length("c")).orderBy("i").collect()
    for r, (_, want, ok) in zip(rows, TEXT_CASES):
        assert r.c == want, (r, want)
        assert r.p == ok, (r, ok)


def test_length_bounds(spark):
    df = spark.createDataFrame([("a" * n,) for n in (2, 3, 500, 501)], "m string")
    assert [r.p for r in df.select(passes_length("m").alias("p")).collect()] == [
        False, True, True, False]


def test_parse_bvid(spark):
    cases = [("BV1Dw75HqQAG", "BV1Dw75HqQAG"),
             ("https://www.video.example.net/video/BV1ngryZXJKW/?p=3", "BV1ngryZXJKW"),
             ("  BV1Dw75HqQAG  ", "BV1Dw75HqQAG"),
             ("BV1Dw75HqQAGxyz", "BV1Dw75HqQAG"),
             ("bv1dw75hqqag", None), ("junk", None), ("", None), (None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = [r.b for r in df.select("i", parse_bvid("t").alias("b")).orderBy("i").collect()]
    assert got == [w for _, w in cases]


def test_epoch_to_shanghai(spark):
    r = spark.range(1).select(epoch_to_local(F.lit(1700000000)).alias("t")).first()
    assert r.t == dt.datetime(2023, 11, 15, 6, 13, 20)


def test_pseudonym_is_sha256_prefix(spark):
    import hashlib

    r = spark.range(1).select(pseudonym("U_", F.lit(12345).cast("bigint"), "s", 8).alias("p"),
                              pseudonym("U_", F.lit(None).cast("bigint")).alias("n")).first()
    assert r.p == "U_" + hashlib.sha256(b"s12345").hexdigest()[:8]
    assert r.n is None


# --------------------------------------------------------- worked example

VIDEOS = [("A", 1000000, 20000, 1000, 3000, 500), ("B", 700000, 18000, 1000, 2500, 400),
          ("C", 100, 0, 0, 0, 0), ("D", 50000, 2000, 300, 500, 50), ("E", 50000, 2000, 300, 500, 50)]
COMMENTS = {"A": [(100, 0.05), (10, 0.10), (0, 0.95), (3, 0.60)],
            "B": [(50, 0.99), (5, 0.90), (0, 0.80)], "C": [(0, 0.90)]}
EXPECTED = {  # S, C, D, Q, static, dynamic, rank static, rank dynamic
    "A": (-0.689898, 0.141707, 0.75, 0.323448, 1.0, 0.959049, 1, 2),
    "B": (0.923651, 0.809912, 1.0, 0.884383, 0.978714, 0.966485, 2, 1),
    "C": (0.0, 1.0, 1.0, 0.75, 0.0, 0.097035, 4, 4),
    "D": (None, None, None, None, 0.739129, 0.721695, 3, 3),
    "E": (None, None, None, None, 0.739129, 0.721695, 3, 3),
}


def _example(spark):
    videos = spark.createDataFrame(
        VIDEOS, "bvid string, view_count bigint, like_count bigint, coin_count bigint, "
                "favorite_count bigint, share_count bigint")
    rows, rpid = [], 0
    for bvid, cs in COMMENTS.items():
        for likes, p in cs:
            rpid += 1
            rows.append((bvid, rpid, likes, p))
    comments = with_sentiment(spark.createDataFrame(
        rows, "bvid string, rpid bigint, like_count bigint, p_pos double"), "p_pos", 0.65)
    return videos, comments


def test_worked_example(spark):
    videos, analyzed = _example(spark)
    scored = serving.score_videos(videos, analyzed)
    got = {r.bvid: r for r in scored.collect()}
    for bvid, want in EXPECTED.items():
        r = got[bvid]
        vals = (r.s_score, r.c_score, r.d_score, r.quality_q, r.score_static, r.score_dynamic)
        for v, w in zip(vals, want[:6]):
            assert (v is None and w is None) or math.isclose(v, w, abs_tol=1e-6), (bvid, vals, want)
        assert (r.rank_static, r.rank_dynamic) == want[6:], (bvid, r)
        assert r.rank_change == want[6] - want[7]


def test_population_deviation_variant(spark):
    from engagelens.config import ON_DEMAND_QUALITY

    _, analyzed = _example(spark)
    q = {r.bvid: r.quality_q for r in video_quality(analyzed, ON_DEMAND_QUALITY).collect()}
    assert math.isclose(q["A"], 0.352195, abs_tol=1e-6)
    assert math.isclose(q["B"], 0.893104, abs_tol=1e-6)


def test_label_thresholds(spark):
    df = spark.createDataFrame([(0.65,), (0.35,), (0.64,), (0.5,), (None,)], "p double")
    labels = [r.sentiment_label for r in with_sentiment(df, "p", 0.65).collect()]
    assert labels == ["positive", "negative", "neutral", "neutral", None]


def test_scores_lie_in_unit_interval(spark):
    rnd = random.Random(7)
    videos = spark.createDataFrame(
        [(f"v{i}", rnd.randint(1, 10**7), rnd.randint(0, 10**5), rnd.randint(0, 10**4),
          rnd.choice([None, rnd.randint(0, 10**4)]), rnd.randint(0, 10**3)) for i in range(300)],
        "bvid string, view_count bigint, like_count bigint, coin_count bigint, "
        "favorite_count bigint, share_count bigint")
    q = spark.createDataFrame([(f"v{i}", rnd.random()) for i in range(0, 300, 2)],
                              "bvid string, quality_q double")
    out = static_dynamic_scores(videos, q).agg(
        F.min("score_static"), F.max("score_static"), F.min("score_dynamic"),
        F.max("score_dynamic")).first()
    assert 0 <= out[0] and out[1] <= 1 + 1e-12 and 0 <= out[2] and out[3] <= 1 + 1e-12


# ------------------------------------------------------------------ ranks

def test_bucketed_rank_equals_dense_rank(spark):
    rnd = random.Random(3)
    vals = [round(rnd.random(), rnd.choice([2, 3, 9])) for _ in range(2000)] + [0.0, 1.0, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.r for r in ranking.dense_rank_desc(df, "v", "r").collect()}
    distinct = sorted(set(round(v, 9) for v in vals), reverse=True)
    pos = {v: i + 1 for i, v in enumerate(distinct)}
    assert all(got[i] == pos[round(v, 9)] for i, v in enumerate(vals))


def test_rank_estimate_counts_strictly_greater(spark):
    stored = spark.createDataFrame([(0.9, 0.9), (0.9, 0.1), (0.5, 0.5)],
                                   "score_static double, score_dynamic double")
    new = spark.createDataFrame([("n1", 0.5, 0.95), ("n2", 0.5, 0.5), ("n3", 1.0, 0.0)],
                                "bvid string, score_static double, score_dynamic double")
    got = {r.bvid: (r.est_rank_static, r.est_rank_dynamic)
           for r in ranking.rank_estimate(new, stored).collect()}
    assert got == {"n1": (3, 1), "n2": (3, 2), "n3": (1, 4)}


# -------------------------------------------------------------- quantiles

def test_interpolated_quantiles_match_numpy(spark):
    import numpy as np

    rnd = random.Random(11)
    vals = [round(rnd.uniform(-1, 1), 6) for _ in range(1001)] + [1.0, -1.0, 0.5, 0.5]
    df = spark.createDataFrame([("m", v) for v in vals], "measure string, value double")
    got = {r.p: r.value for r in quantiles.interpolated_quantiles(df, "value", [0.25, 0.5, 0.75]).collect()}
    for p in (0.25, 0.5, 0.75):
        assert math.isclose(got[p], float(np.quantile(vals, p)), abs_tol=1e-12)


# --------------------------------------------------------------- taxonomy

def test_taxonomy_branches(spark):
    exact = spark.createDataFrame([(265, "特别", "影视区"), (1, "杂谈", "生活")],
                                  "tid int, sub_category string, category string")
    ranges = spark.createDataFrame([(260, 270, "影视区")], "lo int, hi int, category string")
    videos = spark.createDataFrame(
        [("a", 265, "x"), ("b", 262, "x"), ("c", 270, "名字"), ("d", 270, ""), ("e", None, None)],
        "bvid string, tid int, tname string")
    got = {r.bvid: (r.category, r.sub_category)
           for r in taxonomy.taxonomy_lookup(videos, exact, ranges).collect()}
    assert got == {"a": ("影视区", "特别"), "b": ("影视区", "未知子分区(tid=262)"),
                   "c": ("名字", "名字"), "d": ("未分类", ""), "e": ("未分类", "")}


def test_repair_statuses(spark):
    exact = spark.createDataFrame([(1, "杂谈", "生活")], "tid int, sub_category string, category string")
    ranges = spark.createDataFrame([(260, 270, "影视区")], "lo int, hi int, category string")
    raw = spark.createDataFrame(
        [("a", None, "set", "t"), ("b", 1, " ", "t"), ("c", 1, None, "t"), ("d", 263, "", "t"),
         ("e", 999, None, "t")], "bvid string, tid int, category string, tname string")
    got = {r.bvid: (r.status, r.category, r.tname)
           for r in taxonomy.repair_categories(raw, exact, ranges).collect()}
    assert got == {"a": ("no_tid", "set", "t"), "b": ("already_set", " ", "t"),
                   "c": ("fixed", "生活", "杂谈"), "d": ("fixed", "影视区", "未知子分区(tid=263)"),
                   "e": ("unknown_tid", None, "t")}


# ------------------------------------------------------------ display

def test_display_labels(spark):
    df = spark.createDataFrame([(None, 0), (9999, 59), (12345, 125), (123456789, 3600)],
                               "n bigint, d int")
    rows = df.select(display.count_label("n").alias("c"), display.duration_label("d").alias("l")).collect()
    assert [(r.c, r.l) for r in rows] == [("-", "-"), ("9,999", "0:59"), ("1.2万", "2:05"),
                                          ("1.2亿", "60:00")]
    verdict = spark.createDataFrame([(30,), (-30,), (31,), (-31,), (None,)], "c bigint").select(
        display.rank_verdict("c").alias("v"), display.rank_move("c").alias("m")).collect()
    assert [r.m for r in verdict] == ["↑ 30", "↓ 30", "↑ 31", "↓ 31", "— 0"]
    assert verdict[0].v == verdict[1].v == verdict[4].v != verdict[2].v


def test_age_labels(spark):
    as_of = dt.datetime(2025, 6, 30, 12, 0, 0)
    times = [as_of - dt.timedelta(seconds=30), as_of - dt.timedelta(minutes=5),
             as_of - dt.timedelta(hours=3), as_of - dt.timedelta(days=2),
             as_of - dt.timedelta(days=20), dt.datetime(2025, 1, 2, 0, 0),
             dt.datetime(2023, 3, 4, 0, 0), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r.a for r in df.select(display.age_label(F.lit(as_of).cast("timestamp_ntz"), "t")
                                  .alias("a")).collect()]
    assert got == ["刚刚", "5 分钟前", "3 小时前", "2 天前", "2 周前", "1 月 2 日",
                   "2023 年 3 月 4 日", "-"]


# ------------------------------------------------------------- payloads

def _payload(spark, rows):
    return spark.createDataFrame(
        [(k, key, page, dt.datetime(2025, 1, 1, 0, 0, i), body) for i, (k, key, page, body)
         in enumerate(rows)],
        "kind string, request_key string, page int, fetched_at timestamp, body string")


def _replies(*rpids, member=True):
    out = []
    for r in rpids:
        reply = {"rpid": r, "mid": 7, "ctime": 1700000000, "like": 1, "content": {"message": f"m{r}"}}
        if member:
            reply["member"] = {"uname": "u", "level_info": {"current_level": 2}}
        out.append(reply)
    return json.dumps({"code": 0, "message": "0", "data": {"replies": out}})


def test_payload_status(spark):
    # Made-up API bodies for the test, including a truncated one.
    rows = [("detail", "BV1", 1, '{"code":0,"data":{"bvid":"BV1"}}'),
            ("detail", "BV2", 1, '{"code":-412,"data":null}'),
            ("detail", "BV3", 1, '{"code":12002,"data":null}'),
            ("detail", "BV4", 1, '{"code":0,"data":{"list":[1,'),
            ("detail", "BV5", 1, '{"code":"x"}'),
            ("detail", "BV6", 1, '{"code":-101}'), ("detail", "BV7", 1, '{"code":5}')]
    got = {r.request_key: (r.status, r.code, r.has_data)
           for r in parse_envelopes(_payload(spark, rows)).collect()}
    assert got == {"BV1": ("ok", 0, True), "BV2": ("throttled", -412, False),
                   "BV3": ("comments_closed", 12002, False), "BV4": ("corrupt", None, False),
                   "BV5": ("corrupt", None, False), "BV6": ("logged_out", -101, False),
                   "BV7": ("error", 5, False)}


def test_reply_pages_stop_rules(spark):
    # Made-up reply pages: aid 1 has pages 1, 2 and 4 (3 missing); aid 2 lacks page 1;
    # aid 3 has an empty page 2; one reply of aid 1 lacks its member field.
    rows = [("replies", "1", 1, _replies(11, 12)), ("replies", "1", 2, _replies(13)),
            ("replies", "1", 2, _replies(14, member=False)), ("replies", "1", 4, _replies(15)),
            ("replies", "2", 2, _replies(21)), ("replies", "3", 1, _replies(31)),
            ("replies", "3", 2, json.dumps({"code": 0, "data": {"replies": None}})),
            ("replies", "3", 3, _replies(33))]
    flat = landing.flatten_reply_pages(parse_envelopes(_payload(spark, rows)), max_pages=50)
    assert sorted(r.rpid for r in flat.collect()) == [11, 12, 31]
    capped = landing.flatten_reply_pages(parse_envelopes(_payload(spark, rows)), max_pages=1)
    assert sorted(r.rpid for r in capped.collect()) == [11, 12, 31]


@pytest.mark.parametrize("n", [1, 5])
def test_top_k_is_bounded(spark, n):
    from engagelens.operators.reports import top_comments_all_videos

    rows = [("hot", i, i % 7, "m", "neutral") for i in range(50)] + [("cold", 99, 1, "m", "neutral")]
    df = spark.createDataFrame(rows, "bvid string, rpid bigint, like_count bigint, message string, "
                                     "sentiment_label string")
    got = top_comments_all_videos(df, n).collect()
    assert sum(1 for r in got if r.bvid == "hot") == n
    hot = sorted((r.position, r.like_count, r.rpid) for r in got if r.bvid == "hot")
    assert hot[0][1] == 6 and hot[0][2] == 6


def test_approx_quantiles_meet_the_rank_bound(spark):
    from engagelens.operators.reports import approx_score_quantiles

    rnd = random.Random(5)
    vals = [(rnd.random(), rnd.choice([None, rnd.random()])) for _ in range(3000)]
    scored = spark.createDataFrame(vals, "score_dynamic double, quality_q double")
    got = approx_score_quantiles(scored).collect()
    for r in got:
        xs = sorted(v[0 if r.measure == "score_dynamic" else 1] for v in vals
                    if v[0 if r.measure == "score_dynamic" else 1] is not None)
        n = len(xs)
        rank = xs.index(r.value) + 1
        assert abs(rank - math.ceil(r.p * n)) <= 0.01 * n, (r, rank, n)


def test_approx_quantile_job_meets_the_rank_bound(spark, sf001):
    from engagelens.plans import report_jobs, scoring_jobs

    scored = scoring_jobs.score_videos_job(spark, sf001).collect()
    for r in report_jobs.approx_score_quantiles_job(spark, sf001).collect():
        xs = sorted(getattr(s, r.measure) for s in scored if getattr(s, r.measure) is not None)
        n = len(xs)
        first = xs.index(r.value) + 1
        last = n - xs[::-1].index(r.value)
        target = math.ceil(r.p * n)
        # Any rank the value occupies may satisfy the bound (ties share a value).
        assert min(abs(k - target) for k in range(first, last + 1)) <= 0.01 * n, (r, first, last, n)
