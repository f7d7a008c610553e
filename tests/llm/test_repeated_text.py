"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

from engagelens.llm import repeated_text
from engagelens.workspace import Workspace


def test_removed_bytes_match_brute_force(spark):
    r = random.Random(4)
    prose = lambda n: " ".join(r.choice(["the", "rivér", "stone", "of", "light"]) + str(r.randint(0, 99)) for _ in range(n))
    passage, other = prose(60), prose(15)
    texts = [None, "", prose(80) + passage, passage, passage[3:] + prose(40), "x" + passage[10:62], "ab" * 200, "ba" * 90,
             other + prose(30) + other, prose(9) + other, passage[:49], passage[:50], prose(2000) + passage + other]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    got = {g.doc_id: g for g in repeated_text.remove_repeats(docs, Workspace(spark)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[a:a + 50] for a in range(len(data) - 49)]
        gone = [False] * len(data)
        for a, s in enumerate(own):
            if s in seen:
                gone[a:a + 50] = [True] * 50
        seen |= set(own)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), sum(gone), runs, kept), i
    assert repeated_text.remove_repeats(docs.where("doc_id < 0"), Workspace(spark)).isEmpty()


def test_runs_are_compared_only_where_documents_share_text(spark):
    r = random.Random(5)
    prose = lambda n: " ".join(f"{r.getrandbits(40):x}" for _ in range(n))
    passage = prose(100)
    docs = spark.createDataFrame([(1, prose(400)), (2, prose(50) + passage), (3, passage + prose(50)), (None, passage)],
                                 "doc_id long, text string")
    packs = repeated_text.pack_runs(docs)
    assert packs.selectExpr("sum(n)").first()[0] < sum(len(d.text) for d in docs.collect()) / 12
    found = repeated_text.compare_runs(packs, "bigint").collect()
    assert {f.doc_id for f in found if f.anchor is None} == {3}
    assert 0 < len([f for f in found if f.anchor is not None]) < 8


def test_strings_around_a_common_anchor_fall_into_several_groups():
    r = random.Random(6)
    texts = [r.randbytes(40) + b"sixteen bytes ok" + r.randbytes(40) for _ in range(50)]
    halves = [list(repeated_text.halves(t, 6, 90, 40)) for t in texts]
    assert len({key for h in halves for key, _, _ in h}) == 100
    for text, found in zip(texts, halves):
        strings = [start + i for _, start, part in found for i in range(len(part) - 49)]
        assert strings == list(range(6, 41)) and all(text[s:s + len(p)] == p for _, s, p in found)


def test_anchors_are_spread_over_all_groups():
    anchors = repeated_text.runs(random.Random(7).randbytes(400_000))[0]
    assert len({int(a) >> 59 for a in anchors}) == 32
    assert max(sum(int(a) >> 59 == g for a in anchors) for g in range(32)) < len(anchors) / 24
