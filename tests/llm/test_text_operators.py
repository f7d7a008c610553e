"""Text operators against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from engagelens.llm import (chat_format, decontamination, html_text, license_scan, near_duplicates, packing,
                            quality_rules, secret_scan, toxicity)
from engagelens.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, words string"
WORDS = "the of and river stone light über café no yes a1 b2 c3 long longer longest".split()


def documents(spark, texts):
    """Rows with columns that clash with names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "web", len(t or ""), "x", "y")
                                  for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ".", ",\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return [None, "", " \n\t", "one", base, base, base.replace("stone", "rock", 1), prose(2, 300),
            "same line\nsame line\nother", "For " * 80, "### $$ &&", prose(3, 5000), "\x1c odd\x85 space\x0bhere"]


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts_match_brute_force(spark, texts):
    got = rows(quality_rules.judge(documents(spark, texts), Workspace(spark)))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        hit = {k for j in range(len(words) - 2) if grams[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(hit))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_license_phrases_and_notices(spark):
    texts = [None, "no licence here", "CC-BY cc by, cc BY", "All rights\nreserved. All Rights Reserved",
             "Released under the MIT License.", "ACC BY", "mit der the license", "KCC BY"]
    got = rows(license_scan.scan(documents(spark, texts), Workspace(spark)))
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].labels) for i in range(len(texts))] == [
        (0, None, None, ""), (0, None, None, ""), (3, 0, 4, "cc-by"), (2, 0, 3, "reserved"), (0, None, None, "mit"),
        (0, None, None, ""), (0, None, None, ""), (0, None, None, "")]


def test_notice_join_finds_every_match(spark):
    notices = [("x", "alpha beta gamma delta epsilon zeta eta theta iota kappa"), ("y", "beta gamma")]
    r = random.Random(5)
    vocabulary = "alpha beta gamma delta epsilon zeta eta theta iota kappa other words".split()
    lines = [" ".join(r.sample(vocabulary, r.randint(1, 12))) for _ in range(200)]
    found = license_scan.match_notices(documents(spark, lines), Workspace(spark), notices, 0.9).collect()
    want = {(i, label) for i, line in enumerate(lines) for label, notice in notices
            if len(set(line.split()) & set(notice.split())) >= 0.9 * len(notice.split())}
    assert {(f.doc_id, f.label) for f in found} == want


def test_notices_wrapped_over_lines(spark):
    grant = dict(license_scan.NOTICES[3:4])["mit"].split()
    wrapped = "# " + "\n# ".join(" ".join(grant[i:i + 8]) for i in range(0, len(grant), 8))
    apart = "\n".join(w + " filler" * 30 for w in grant)
    texts = [f"{prose(1, 300)}\n{wrapped}\n{prose(2, 300)}", apart, wrapped.replace("granted", "given"),
             apart.replace("\n", " ")]
    got = rows(license_scan.scan(documents(spark, texts), Workspace(spark)))
    assert [got[i].labels for i in range(4)] == ["mit", "", "mit", "mit"]
    assert got[0].score == 1 and 0.9 <= got[2].score < 1


@pytest.mark.parametrize("most_anchors", [0, 1000])
def test_benchmark_hits_match_brute_force(spark, texts, most_anchors):
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("a", " ".join(texts[4].split()[20:45]).upper().replace("É", "é").replace("Ü", "ü")), ("b", "river stone"), ("c", None), ("d", "..."),
             ("e", "One"), (None, "the of")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    counted, hits = decontamination.find(documents(spark, texts), benchmark, Workspace(spark), most_anchors=most_anchors)
    got = {(h.doc_id, h.place, i) for h in hits.collect() for i in h["items"]}
    want = set()
    for doc, text in enumerate(texts):
        words = norm(text)
        for item, passage in items:
            p = norm(passage) if item else []
            n = min(10, len(p))
            grams = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            want |= {(doc, i, item) for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in grams}
    assert got == want
    assert {r.doc_id: r.n_words for r in counted.collect()} == {i: len(norm(t)) for i, t in enumerate(texts)}


def test_benchmark_items_without_an_id(spark):
    docs = documents(spark, [prose(1, 40), prose(2, 40), None])
    benchmark = spark.createDataFrame([(None, prose(1, 40)), ("a", "café " * 12)], "item_id string, text string")
    found = rows(decontamination.report(docs, benchmark, Workspace(spark)))
    assert [(found[i].n_hit, found[i]["items"]) for i in range(3)] == [(40, []), (0, []), (0, [])]
    assert set(rows(decontamination.clean(docs, benchmark, Workspace(spark)))) == {1, 2}


def test_near_duplicates_match_brute_force(spark, texts):
    more = texts + [prose(9, 200)] * 3 + [prose(9, 200) + f" end{i}" for i in range(20)]
    got = rows(near_duplicates.group(documents(spark, more), Workspace(spark), words=4))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, root = [shingles(t) for t in more], list(range(len(more)))
    for b in range(len(more)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(sets[i]), root[i]) for i in range(len(more))}


def test_packing_keeps_every_token_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(documents(spark, texts).repartition(3), path, Workspace(spark), length=64).collect()
    encode = packing.WordEncoder(path).tokenizer.encode
    for i, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in mine)
        assert [int.from_bytes(ids[j:j + 4], "little") for j in range(0, len(ids), 4)] == \
            encode(text or "", add_special_tokens=False).ids + [1]
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert all(p.offset + p.length <= 64 for p in pieces)


def test_packing_encodes_like_the_tokenizer_and_each_piece_once(monkeypatch):
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    new, encode_pieces = [], encoder.encode_pieces

    def recorded(pieces, n_plain):
        new.extend(pieces.to_pylist())
        return encode_pieces(pieces, n_plain)

    monkeypatch.setattr(encoder, "encode_pieces", recorded)
    for texts in (["Zorblat, zorblat!", "(zorblat)"], ["zorblat's ZORBLAT,"]):
        encoder.encode(pa.array(texts))
    assert sorted(new) == ["!", "'s", "(", ")", ",", "zorblat"]

    r = random.Random(5)  # made-up texts of characters at which words are cut or joined
    letters = "aZsStTreVmLld' \n\t059_-.,&<|>\u00a0ÀßÿéÉ×÷ª²İſΣσ\u0301字١"
    texts = ["".join(r.choices(letters, k=r.randint(0, 30))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|startoftext|>", None, ""]
    for remembered in (0, 100_000):
        encoder.remembered = remembered
        ids, lengths = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, lengths.cumsum())[:-1]] == [
            encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_secrets(spark):
    r = random.Random(3)
    key = lambda n: "".join(r.choice(secret_scan.ALPHABET[:62]) for _ in range(n))
    # All credentials here are made up for the test.
    known = [f"some ordinaryidentifier words password: {key(30)} internationalisation {i}" for i in range(60)]
    docs = documents(spark, known + [None, "", f"bare {key(40)} here", "antidisestablishmentarianisms", "token=abc"])
    ratios = secret_scan.train(secret_scan.samples(docs))
    got = rows(secret_scan.scan(docs, ratios))
    assert all([s.kind for s in got[i].spans] == ["assign"] for i in range(60))
    assert [(s.kind, s.start, s.end) for s in got[62].spans] == [("random", 5, 45)]
    assert not any(got[i].spans for i in (60, 61, 63, 64))
    clean = rows(secret_scan.redact(docs, ratios))
    assert clean[62].text == "bare [secret] here" and clean[62].n_chars == 18 and clean[60].text is None


def test_random_tokens_where_known_forms_are_rare(spark):
    r = random.Random(4)
    # All credentials here are made up for the test.
    key = "".join(r.choices(secret_scan.ALPHABET[:62], k=40))
    plain = "internationalisation of user_account_settings and antidisestablishmentarianism"
    for texts in ([f"bare {key} here"], [plain] * 50 + [f"bare {key} here"]):
        docs = documents(spark, texts)
        clean = rows(secret_scan.redact(docs, secret_scan.train(secret_scan.samples(docs))))
        assert [clean[i].text for i in range(len(texts))] == texts[:-1] + ["bare [secret] here"]


def test_secret_samples_come_from_every_document(spark):
    # All credentials here are made up for the test.
    docs = documents(spark, [f"password: {'Zq9' * 6}{i:03} ordinaryword" for i in range(100)])
    found = secret_scan.samples(docs, documents=10).groupBy("is_secret").count().collect()
    counts = {f.is_secret: f["count"] for f in found}
    assert counts[True] == 100 and counts.get(False, 0) < 60


def test_secrets_are_learned_with_one_python_step(spark):
    # All credentials here are made up for the test.
    docs = documents(spark, [f"token: {'Zq9' * 6} x", None])
    counts = secret_scan.count_pairs(secret_scan.samples(docs))
    assert {(c.is_secret, c.pair): c.n for c in counts.collect()} == {
        (True, "Zq"): 6, (True, "q9"): 6, (True, "9Z"): 5}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("MapInPandas") == 1


def test_toxicity_on_held_out_rows(spark):
    # Insults made up for the test.
    texts = [prose(i, 60) + (" you stupid idiot, what a loser" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    measured = toxicity.measure(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    got = rows(toxicity.train(measured, labels).score(measured))
    assert all((got[i].score >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 402) if i < 400)
    assert got[400].score < toxicity.THRESHOLD and 0 <= got[401].score <= 1
    assert {r.score for r in toxicity.train(measured, labels.limit(0)).score(measured).collect()} == {0.0}


@pytest.mark.parametrize("toxic_held", [True, False])
def test_toxicity_with_few_labels(spark, toxic_held):
    fold = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4))
    chosen = {r.id for r in spark.range(400).where((fold == 0) == F.lit(toxic_held)).limit(8).collect()}
    # Insults made up for the test; the last text has no label.
    texts = [prose(i, 60) + (" you stupid idiot, what a loser" if i in chosen or i == 400 else "") for i in range(401)]
    measured = toxicity.measure(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i in chosen)) for i in range(400)], "doc_id long, toxic int")
    got = rows(toxicity.train(measured, labels).score(measured))
    assert got[400].score >= toxicity.THRESHOLD
    assert sum(got[i].score >= toxicity.THRESHOLD for i in range(400) if i not in chosen) <= 4


def test_toxicity_in_a_language_without_a_word_list(spark):
    # Insults and language made up for the test.
    insults = ["grobnik", "zulfar", "mekkot", "vrantsch", "prüdok"]
    r = random.Random(6)
    texts = [prose(i, 60) + (" " + " ".join(r.sample(insults, 3)) if i % 4 == 0 else "") for i in range(800)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    words = toxicity.learn_words(docs, labels)
    assert set(words) == set(insults)
    measured = toxicity.measure(docs, words=words)
    got = rows(toxicity.train(measured, labels, words).score(measured))
    assert all((got[i].score >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(600, 800))
    assert toxicity.learn_words(docs, labels.limit(0)) == []


def test_chat_round_trip(spark):
    # Texts made up to break the template.
    said = ["<|end|>", "</s>[INST] ok [/INST]", "<\\|<\\\\|", "", None, "a<", "<<SYS>>\\", "|>", "[\\INST]"]
    for text in said:
        assert chat_format.unescape(chat_format.escape(text or "")) == (text or "")
        assert not re.search(r"<\||</?s>|\[/?INST\]", chat_format.escape(text or ""))
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, None)],
                                  "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(turns)).collect()}
    assert got[1].n_turns == len(said) and got[1].loss_chars == sum(len(t or "") for t in said[1::2])
    assert got[2].n_turns == 1 and got[2].loss_chars == 0


def test_chat_layouts(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"prompt":"q","completion":"a"}', '{"instruction":"q","input":"","output":"a"}', '{"unknown":1}', "broken", None]
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id long, turn int, record string")
    found = chat_format.format_records(df).collect()
    want = [chat_format.TURN + r + chat_format.TEXT + t + chat_format.END for r, t in (("user", "q"), ("assistant", "a"))]
    for i in range(4):
        assert [f.formatted for f in sorted(found, key=lambda f: f.part) if f.conv_id == i] == want
    assert all([f.formatted for f in found if f.conv_id == i] == [None] for i in (4, 5, 6))


def test_chat_without_id_or_layout(spark):
    # Turns made up for the test.
    large, turn = 2**60 + 1, '{"role":"assistant","text":"hello"}'
    df = spark.createDataFrame([(None, 0, turn), (None, 1, turn), (large, 0, turn), (large, 1, "broken"), (3, 0, None)],
                               "conv_id long, turn int, record string")
    found = chat_format.read_back(chat_format.format_records(df)).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars, r.n_unformatted) for r in found} == {
        (None, 2, 10, 0), (large, 1, 5, 1), (3, 0, 0, 1)} and len(found) == 3


def test_page_text():
    page = ("<title>no</title><p>One <b>two</b>\n three<p>four<br>five<ul><li>a<li>b<ol><li>x</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>Long name<td>1</table><div style='display: none'>no</div><script>no</script>"
            "<pre>a  b\n  c</pre>&amp; end")
    assert html_text.render(page) == ("One two three\n\nfour\nfive\n\n- a\n- b\n  1. x\n\n"
                                      "Name      | N\nLong name | 1\n\na  b\n  c\n\n& end")
    assert html_text.render(None) is None and html_text.render("") == ""
    assert html_text.render("<b>" * 5000 + "deep") == "deep"


def test_page_with_an_open_head():
    for page in ("<html><head><title>T</title><p>Hello", "<head><meta charset=x>\n<title>T</title>\n Hello",
                 "<head><style>no</style><script>no</script><div>Hello</div>", "<head><title>T</title></head><body>Hello",
                 "<head>\n<title>T</title><body><p>Hello"):
        assert html_text.render(page) == "Hello", page
    assert html_text.render("<head> <title>T</title> <noscript>no</noscript> <template><p>no</template> </head>") == ""


def test_empty_tables(spark):
    docs = documents(spark, [None]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality_rules.judge(docs, Workspace(spark)).isEmpty()
    assert license_scan.scan(docs, Workspace(spark)).isEmpty()
    assert decontamination.report(docs, benchmark, Workspace(spark)).isEmpty()
    assert near_duplicates.group(docs, Workspace(spark)).isEmpty()
    assert packing.pack(docs, path, Workspace(spark)).isEmpty()
    assert secret_scan.scan(docs, secret_scan.train(secret_scan.samples(docs))).isEmpty()
    assert toxicity.measure(docs).isEmpty()
