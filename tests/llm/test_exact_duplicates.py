"""Exact duplicates against a plain grouping of texts without white space."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from engagelens.llm import exact_duplicates
from engagelens.workspace import Workspace

SCHEMA = "doc_id long, text string, recipe string, keep string"  # two names that the operator uses itself


def story(seed, sentences):
    r = random.Random(seed)
    return " ".join(" ".join(r.choice("ab cd é 光 of the".split()) for _ in range(r.randint(1, 30))) + r.choice(".?!")
                    for _ in range(sentences))


@pytest.fixture(scope="module")
def texts():
    long = story(1, 200)
    return [None, "", " \t\n", "a b", "ab", "a b", "A b", long, long.replace(" ", "\n"), long.replace(" ", "  "),
            long[:-1], story(2, 5) + long, "x" * 30000, "x" * 30000, "x" * 30001, "no end " * 900, story(3, 40)] * 2


def lengths_only(chunk, seed):
    """Identifiers that many different chunks share, until the third seed."""
    return [F.length(chunk)] if seed < 2 else exact_duplicates.identifiers(chunk, seed)


@pytest.mark.parametrize("identify", [exact_duplicates.identifiers, lengths_only])
@pytest.mark.parametrize("hot_share", [1, 1000])
def test_groups_match_brute_force(spark, texts, identify, hot_share, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "HOT_SHARE", hot_share)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in exact_duplicates.find(docs, Workspace(spark), identify).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    assert len(got) == len(texts)
    for members in groups.values():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "ab"), (7, "ab"), (None, "c"), (None, "c")], "doc_id long, text string")
    got = sorted((str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates.find(docs, Workspace(spark)).collect())
    assert got == [("None", 2, False), ("None", 2, True), ("None", 3, False), ("None", 3, False), ("None", 3, True)]


def test_empty_table(spark):
    assert exact_duplicates.find(spark.createDataFrame([], SCHEMA), Workspace(spark)).collect() == []
