"""Raw JSON round trips, tolerant reads and the model adapter."""

from __future__ import annotations

import tempfile

import numpy as np

from engagelens.operators import sentiment


def test_model_adapter_scores_through_arrow_batches(spark):
    def make_model():
        def predict(texts: np.ndarray) -> np.ndarray:
            # A stand-in model: longer texts are more positive.
            lengths = np.array([len(t) for t in texts], dtype=float)
            return lengths / (lengths + 10.0)
        return predict

    comments = spark.createDataFrame(
        [(1, "BVa", "好"), (2, "BVa", "非常好看的视频"), (3, "BVb", ""), (4, "BVb", None)],
        "rpid bigint, bvid string, message string")
    rows = {r.rpid: r for r in sentiment.score_comments(
        comments, sentiment.model_scorer(make_model, batch_size=2), "m1").collect()}
    assert set(rows) == {1, 2}
    assert abs(rows[1].probs[1] - 1 / 11) < 1e-6 and abs(rows[2].probs[1] - 7 / 17) < 1e-6
    assert abs(sum(rows[2].probs) - 1) < 1e-6


def test_inference_resumes_without_rescoring(spark, sf001):
    from engagelens.plans import report_jobs

    out = tempfile.mkdtemp(prefix="probs-") + "/comment_probs"
    first = report_jobs.sentiment_inference_job(spark, sf001, out=out).count()
    again = report_jobs.sentiment_inference_job(spark, sf001, out=out)
    assert again.count() == first
    assert again.select("rpid").distinct().count() == first
