"""Physical-plan checks: native execution, pushdown and pruning reach the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagelens.operators import cleaning, incremental
from engagelens.plans.analyze_jobs import landed_inputs
from engagelens.plans.corpus import Corpus
from engagelens.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_runs_without_python(spark, sf001):
    c = Corpus(spark, sf001, materialize=False)
    plan = _plan(c.scored)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_evaluates_the_regex_chain_once_per_element(spark, sf001):
    plan = _plan(cleaning.prepared_comments(Tables(spark, sf001).comment_raw).filter("valid"))
    # The mention pattern is the fourth step; it appears once, inside the transform.
    assert plan.count("@[\\p{L}\\p{N}_-]{1,30}") == 1, plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    c = Corpus(spark, sf001, publish=True)
    comments = c.comments
    one = comments.filter(F.col("bvid") == "BV1uRai4YvLZ").select("rpid", "like_count")
    plan = _plan(one)
    assert "PushedFilters: [IsNotNull(bvid), EqualTo(bvid,BV1uRai4YvLZ)]" in plan, plan
    assert "ReadSchema: struct<rpid:bigint,bvid:string,like_count:bigint>" in plan, plan


def test_video_scan_reads_only_needed_columns(spark, sf001):
    raw = Tables(spark, sf001).video_raw
    plan = _plan(cleaning.clean_videos(raw))
    assert "_source" not in plan.split("ReadSchema:")[1].split("\n")[0], plan


def test_global_rank_has_no_single_partition_window_over_rows(spark, sf001):
    from engagelens.operators.ranking import dense_rank_desc

    df = spark.range(5000).select("id", (F.rand(1)).alias("v"))
    plan = _plan(dense_rank_desc(df, "v", "r"))
    # The only unpartitioned window runs over the per-bucket counts.
    assert plan.count("SinglePartition") <= 1, plan


def test_analysis_orders_only_the_probabilities_of_its_own_replies(spark, sf001):
    corpus = Corpus(spark, sf001)
    _, raw_videos, replies = landed_inputs(corpus)
    found = incremental.on_demand_comments(replies, raw_videos, corpus.comment_probs)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.split("max_by(probs", 1)[1], plan
