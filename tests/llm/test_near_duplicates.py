"""Large families of near copies, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from engagelens.llm import near_duplicates, texts
from engagelens.workspace import Workspace


def test_shared_counts():
    r = np.random.default_rng(2)
    sets = [np.unique(r.integers(0, 3000, n, dtype=np.uint64)) for n in (1, 40, 900, 2500, 2500)]
    got = near_duplicates.shared_counts(sets, sets[1:])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets]
    apart = near_duplicates.shared_counts([np.array([1], dtype=np.uint64)], [np.array([2], dtype=np.uint64)])
    assert apart.tolist() == [[0]]


@pytest.mark.parametrize("block", [2048, 40])
def test_family_of_near_copies_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    r = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(220):  # up to nine changed words: some copies are near the base, some only near each other
        text = list(base)
        for _ in range(r.randint(0, 9)):
            text[r.randrange(150)] = f"x{r.randint(0, 2)}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame([(f"d{i:03}", t, 0) for i, t in enumerate(texts)], "doc_id string, text string, family int")
    got = {g.doc_id: g.component_id for g in near_duplicates.group(docs, Workspace(spark), words=4).collect()}

    sets = [{tuple(t.split()[i:i + 4]) for i in range(147)} for t in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    assert len(set(root)) > 20
    assert got == {f"d{i:03}": f"d{x:03}" for i, x in enumerate(root)}


def test_filter_lets_all_wanted_ids_pass_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    ids = rows.where("doc_id % 50 = 7").select("doc_id")
    judged = texts.perhaps_among(rows, ids.union(ids), "doc_id")
    assert judged.columns == ["doc_id", "text", "perhaps"] and judged.count() == 20_000
    passed = {r.doc_id for r in judged.where("perhaps").collect()}
    assert set(range(7, 20_000, 50)) <= passed and len(passed) < 420
    assert not texts.perhaps_among(rows, ids.limit(0), "doc_id").where("perhaps").head(1)


def test_texts_without_near_copies_are_not_shuffled(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"))
    ids, setting = docs.where("doc_id < 3").select("doc_id"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # as for more ids than are broadcast
    try:
        sets = near_duplicates.shingle_sets(docs, ids, 4)
        assert sorted(r.doc_id for r in sets.collect()) == [0, 1, 2]
        plan = sets._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "bitmap_construct_agg" in plan


def test_unsettled_postings_are_found_without_pairing_rows_by_key(spark):
    postings = spark.createDataFrame(
        [(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 1, 2), (2, 1, 5), (3, 5, 5), (3, 5, 6)], "key long, first long, doc_id long")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    found = near_duplicates.unsettled(postings, groups)
    assert sorted((r.key, r.first, r.doc_id, r.component, r.size) for r in found.collect()) == [
        (2, 1, 1, 1, 3), (2, 1, 2, 1, 3), (2, 1, 5, 5, 3), (3, 5, 5, 5, 2), (3, 5, 6, 6, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # that of documents with their components
