"""Phrase scores against counts made one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from engagelens.llm import phrases
from engagelens.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, count long, phrase string"  # two names that the operator uses itself


def expected(docs, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(q[0], *q[i:j]): max(a, 0) for q, a in frequent.items() for i in range(1, len(q))
              for j in range(i + 1, len(q) + 1) if j - i < len(q) - 1 and counts[(q[0], *q[i:j])] == a}
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k)
                for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranked, places = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        places[lang] += 1
        if places[lang] <= top:
            ranked.append((lang, places[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def docs():
    r = random.Random(4)
    words = ["a", "B", "ç", "Ü", "don't", " ", "光", "of", "the", "x\x1cy"]
    texts = [" ".join(r.choice(words) + r.choice(["", "", "", ".", ",\n", "\t"]) for _ in range(r.randint(0, 80)))
             for _ in range(150)]
    texts += [None, "", " ", "...", "one", "fixed phrase of five words " * 40, "Fixed phrase of five. words"] * 3
    return [(i if i % 9 else None, t, r.choice(["en", "de", None]), 1, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk, partitions, top", [(2_000_000, 1, 2000), (300, 7, 20)])
def test_phrases_match_brute_force(spark, docs, chunk, partitions, top, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_CHARACTERS", chunk)
    table = spark.createDataFrame(docs, SCHEMA).repartition(partitions)
    got = [tuple(r) for r in phrases.mine(table, Workspace(spark), least=8, top=top).orderBy("lang", "rank").collect()]
    assert got == expected(docs, 8, top) and len(got) > 40


def test_runs_that_cross_partitions(spark, docs, monkeypatch):
    """With many small ranges a phrase's windows lie in several partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = [tuple(r) for r in phrases.mine(spark.createDataFrame(docs, SCHEMA), Workspace(spark), least=8)
               .orderBy("lang", "rank").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected(docs, 8, 2000)


def test_words_that_share_a_code_get_new_codes(spark, docs, monkeypatch):
    from pyspark.sql import functions as F

    real, tried = phrases.word_code, []

    def weak(seed):
        tried.append(seed)
        return real(seed) if seed else F.length("word").cast("long")

    monkeypatch.setattr(phrases, "word_code", weak)
    got = [tuple(r) for r in phrases.mine(spark.createDataFrame(docs, SCHEMA), Workspace(spark), least=8)
           .orderBy("lang", "rank").collect()]
    assert got == expected(docs, 8, 2000) and {0, 1} <= set(tried)


def test_empty_and_wordless_tables(spark):
    for rows in ([], [(1, None, None, 1, "x"), (2, " .\n", "en", 1, "x")]):
        assert phrases.mine(spark.createDataFrame(rows, SCHEMA), Workspace(spark)).collect() == []
