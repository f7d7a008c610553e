"""Video and user effects against a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from engagelens.operators.fair_sentiment import fair_sentiment
from engagelens.workspace import Workspace

SCHEMA = "uid long, bvid string, sentiment_score double"


def test_effects_match_a_direct_solution(spark):
    r = np.random.default_rng(3)
    # One video holds a third of all comments, one user a tenth; some repeat a user under one video.
    rows = [(int(r.integers(40)) if r.random() > 0.1 else 99, "hot" if r.random() < 0.33 else f"v{r.integers(25)}",
             float(r.uniform(-1, 1))) for _ in range(600)]
    ws = Workspace(spark)
    got = {g.bvid: g for g in fair_sentiment(spark.createDataFrame([*rows, (None, "v1", 0.9), (None, "alone", 0.9)], SCHEMA), ws).collect()}
    users, videos = sorted({u for u, _, _ in rows}), sorted({v for _, v, _ in rows})
    design = np.zeros((len(rows), len(users) + len(videos)))
    for i, (u, v, _) in enumerate(rows):
        design[i, users.index(u)] = design[i, len(users) + videos.index(v)] = 1
    p = np.array([(s + 1) / 2 for _, _, s in rows])
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (p - p.mean()))
    assert set(got) == set(videos)
    for i, v in enumerate(videos):
        own = [x for x, (_, b, _) in zip(p, rows) if b == v]
        assert got[v].comment_count == len(own) and got[v].mean_p == pytest.approx(np.mean(own))
        assert got[v].fair_p == pytest.approx(p.mean() + effects[len(users) + i], abs=1e-6)
    stored = {g.uid: g.effect for g in ws.read("user_effects").collect()}
    assert [stored[u] for u in users] == pytest.approx(list(effects[:len(users)]), abs=1e-6)


def test_equal_comments_and_no_comments(spark):
    same = spark.createDataFrame([(i % 3, f"v{i % 4}", 0.5) for i in range(20)], SCHEMA)
    assert {g.fair_p for g in fair_sentiment(same, Workspace(spark)).collect()} == {0.75}
    assert fair_sentiment(same.where("uid < 0"), Workspace(spark)).isEmpty()
