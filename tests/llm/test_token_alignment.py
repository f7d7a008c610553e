"""Token alignment against whole texts encoded and compared token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from engagelens.llm import token_alignment
from engagelens.workspace import Workspace

SCHEMA = "doc_id long, text string, n_a string, block string"  # two names that the operator uses itself


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    parts = ["the", "Stone", "don't", "naïve", "光年", "x  y", "\n\n  in", " ", "\t", "　", "a b", "!!", "1234567",
             "<s>", "<|endoftext|>", "😀", "word\n", "long" * 20, "\x1c", "é"]
    mixed = [" ".join(r.choice(parts) for _ in range(r.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "  \n ", "a", " a", "a ", "holds ▁ itself", "same text", "same text", *mixed, "word " * 900]


def expected(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    out, linked = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if ends_a[i] - len(bytes_a[i]) < ends_b[j] and ends_b[j] - len(bytes_b[j]) < ends_a[i]]
        groups, at = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(",".join(str(x) for x, e in zip(a, ends_a) if at < e <= end) + "|" +
                          ",".join(str(x) for x, e in zip(b, ends_b) if at < e <= end))
            at = end
        out.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append(links)
    counts = Counter(x for links in linked for x in links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*o, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for o, links in zip(out, linked)]


@pytest.mark.parametrize("limit", [4_000_000, 100])
def test_alignment_matches_brute_force(spark, texts, folder, limit):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = token_alignment.align(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model",
                                  Workspace(spark), limit)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found.collect()}
    for i, want in enumerate(expected(texts, folder)):
        assert got[i] == want, repr(texts[i])
    assert len(got) == len(texts)


def test_ranks_from_any_start():
    r = np.random.default_rng(3)
    for _ in range(200):
        ends = np.sort(r.choice(500, r.integers(1, 200), replace=False))
        targets = np.sort(r.choice(ends[-1] + 1, r.integers(1, min(100, ends[-1] + 1) + 1), replace=False))
        want = np.searchsorted(ends, targets)
        first = (want * r.random(len(want))).astype(np.int64)
        assert (token_alignment.ranks(targets, ends, first) == want).all()


def test_empty_table_and_missing_ids(spark, folder):
    paths = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), *paths, Workspace(spark)).collect() == []
    docs = spark.createDataFrame([(None, "a b", "", ""), (None, None, "", ""), (1, "c", "", ""), (1, "c", "", "")], SCHEMA)
    assert sorted(r.n_a for r in token_alignment.align(docs, *paths, Workspace(spark)).collect()) == [0, 1, 1, 2]
