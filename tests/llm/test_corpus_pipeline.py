"""Pipeline stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], SCHEMA)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    docs = documents(spark, [(None, prose(1)), (7, prose(1)), (7, prose(1)), (3, prose(2)), (3, prose(3)),
                             (None, prose(4)), (None, prose(4)), (9, prose(5)), (8, prose(5))])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(7, prose(1)), (3, prose(2)), (3, prose(3)), (0, prose(4)), (8, prose(5))])


def test_filters_judge_rows_without_an_id(spark, tmp_path):
    # Insults made up for the test.
    insult = " you stupid idiot, what a loser"
    docs = documents(spark, [(i, prose(i) + insult * (i % 4 == 0)) for i in range(200)]
                     + [(None, prose(300) + insult), (None, prose(301)), (1, prose(302) + insult)])
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", prose(301)), ("b", prose(5))], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    mild = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert mild.columns == docs.columns
    assert {r.text for r in mild.collect()} == {prose(i) for i in [*range(200), 301] if i % 4 or i > 200}
    clean = corpus_pipeline.drop_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r.text for r in docs.collect()} - {r.text for r in clean.collect()} == {prose(301), prose(5)}
