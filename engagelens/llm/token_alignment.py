"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into tokens that end at byte offsets.  The shorter
list of ends drives an exponential and then binary search into the longer one.
Ends found there are common and cut the text into groups; the difference of two
neighbouring ranks is the range of tokens that one token overlaps.

Neither tokenizer merges across a space that follows a visible character, so
texts are cut there, and each distinct unit of a block of documents is encoded
and aligned once.  The number of links between two token ids over all documents
comes from the blocks' own counts, and each block gets back only the totals of
the pairs that occur in it.  No table of pairs has to fit into one task.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.workspace import Workspace

#: Splits words as the byte-level vocabulary expects it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNIT_EDGE = re.compile(r"(?<=\S)(?= )")
BLOCK_CHARACTERS = 4_000_000
TYPES = {"groups_sha256": pa.string(), "linked": pa.binary(), "times": pa.binary()}


def ranks(targets: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the ascending ``ends`` lie below each target.

    The ``first`` entries are known to lie below.  From there, steps of doubling
    length pass the target, and halving the last step finds its place.
    """
    low, step, last = first.copy(), np.ones_like(first), len(ends) - 1
    open_ = np.arange(len(targets))
    while len(open_):
        probe = low[open_] + step[open_] - 1
        open_ = open_[(probe <= last) & (ends[np.minimum(probe, last)] < targets[open_])]
        low[open_] += step[open_]
        step[open_] *= 2
    width = step - 1
    while (open_ := np.flatnonzero(width)).size:
        half = width[open_] // 2
        probe = low[open_] + half
        below = (probe <= last) & (ends[np.minimum(probe, last)] < targets[open_])
        low[open_] += np.where(below, half + 1, 0)
        width[open_] = np.where(below, width[open_] - half - 1, half)
    return low


def running(counts: np.ndarray) -> np.ndarray:
    """Sums of the counts before each place, and of all counts."""
    return np.concatenate([[0], np.cumsum(counts)])


def slots(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every range in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - running(lengths)[:-1], lengths)


class Tokens:
    """One vocabulary: its encoder, and bytes and printed form of each token."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self.printed = np.array([[f"{i}{mark}" for i in range(len(pieces))] for mark in ",|;"], dtype=object)


@functools.cache
def byte_tokens(path: str) -> Tokens:
    """A byte-level vocabulary from its rank file; special tokens are plain text to it."""
    import tiktoken

    with open(path, "rb") as lines:
        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return Tokens(lambda units: list(map(encoding.encode_ordinary, units)), sorted(table, key=table.get))


@functools.cache
def piece_tokens(path: str) -> Tokens:
    """A vocabulary of pieces that puts a space before the text it encodes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    space = [model.piece_to_id("▁")]  # an empty text would get no token for the space put before it
    return Tokens(lambda units: [ids or space for ids in model.encode([u[1:] for u in units], num_threads=1)], pieces)


class Alignment:
    """Tokens, groups and links of each unit; a unit starts with a space.

    ``whole`` is false where the tokens of either vocabulary don't give the unit back.
    """

    def __init__(self, units: list[str], a: Tokens, b: Tokens):
        found = [t.encode(units) for t in (a, b)]
        self.whole = np.array([b"".join([a.pieces[i] for i in x]) == u and b"".join([b.pieces[i] for i in y]) == u
                               for u, x, y in zip((u.encode() for u in units), *found)], dtype=bool)
        ids, counts = [], []
        for lists in found:
            lists = [x if w else [] for x, w in zip(lists, self.whole)]
            counts.append(np.array([len(x) for x in lists], dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(counts[-1].sum())))
        self.n_a, self.n_b = counts
        ends = [np.cumsum(t.sizes[i]) for t, i in zip((a, b), ids)]
        few, many = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
        unit = np.repeat(np.arange(len(units)), counts[few])
        rank = ranks(ends[few], ends[many], running(counts[many])[unit])
        common = ends[many][rank] == ends[few] if len(rank) else np.zeros(0, dtype=bool)

        first = np.concatenate([[0], (rank + common)[:-1]]) if len(rank) else rank  # each token overlaps first to rank
        overlaps = rank - first + 1
        linked = [None, None]
        linked[few], linked[many] = np.repeat(ids[few], overlaps), ids[many][slots(first, overlaps)]
        self.pairs = linked[0] * len(b.pieces) + linked[1]
        self.n_links = np.bincount(np.repeat(unit, overlaps), minlength=len(units))
        self.n_groups = np.bincount(unit[common], minlength=len(units))

        closes = [None, None]
        closes[few], closes[many] = common, np.zeros(len(ids[many]), dtype=bool)
        closes[many][rank[common]] = True
        before = [running(c)[:-1] for c in closes]  # groups before each token
        upto = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in closes]  # tokens up to each group
        printed = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        printed[np.arange(len(ids[0])) + upto[1][before[0]]] = a.printed[closes[0].astype(int), ids[0]]
        printed[np.arange(len(ids[1])) + upto[0][before[1] + 1]] = b.printed[2 * closes[1].astype(int), ids[1]]
        edges, printed = running(self.n_a + self.n_b).tolist(), printed.tolist()
        #: Groups as ``a1,a2|b1;`` one after another.
        self.groups = ["".join(printed[x:y]) for x, y in zip(edges, edges[1:])]


def align_block(texts: list[str | None], a: Tokens, b: Tokens) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns for the documents of a block, its distinct pairs and how often each is linked."""
    split = [UNIT_EDGE.split(" " + text) if text else [] for text in texts]
    place = {unit: i for i, unit in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    units = Alignment(list(place), a, b)
    pairs, number = np.unique(units.pairs, return_inverse=True)
    start, counts = running(units.n_links), np.zeros(len(pairs), dtype=np.int64)
    columns = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "linked", "times")}
    for text in split:
        at = np.fromiter(map(place.__getitem__, text), dtype=np.int64, count=len(text))
        if not units.whole[at].all():
            at = at[:0]
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            columns[name].append(int(getattr(units, name)[at].sum()))
        groups = "".join([units.groups[i] for i in at.tolist()])[:-1]
        columns["groups_sha256"].append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        linked, times = np.unique(number[slots(start[at], units.n_links[at])], return_counts=True)
        counts[linked] += times
        columns["linked"].append(linked.astype("<u4").tobytes())
        columns["times"].append(times.astype("<u4").tobytes())
    return columns, pairs, counts


def blocks(texts: list[str | None], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align(docs: DataFrame, byte_path: str, piece_path: str, workspace: Workspace,
          block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """How the tokens of both vocabularies match in each document.

    Columns: doc_id, n_a, n_b, n_groups (pieces between common ends), n_links
    (pairs of overlapping tokens), n_best (links whose pair of ids is linked as
    often as any pair with that second id, over all documents), count_sum (those
    counts over all links) and groups_sha256 (digest of the groups' ids).

    Null and empty texts, and texts that a vocabulary can't give back, have no
    tokens: zeros and an empty digest.  Every row gives one row, also where ids
    are null or repeated.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokens(byte_path), piece_tokens(piece_path)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in blocks(texts, block_characters):
                columns, pairs, counts = align_block(texts[start:stop], a, b)
                rest = [None] * (stop - start - 1)
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block] * (stop - start), pa.int64()),
                     "doc_id": batch.column("doc_id").slice(start, stop - start),
                     **{name: pa.array(values, TYPES.get(name, pa.int64())) for name, values in columns.items()},
                     "pairs": pa.array([pairs, *rest], pa.list_(pa.int64())),
                     "counts": pa.array([counts, *rest], pa.list_(pa.int64()))})
                block += 1

    aligned = workspace.write(docs.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "linked binary, times binary, pairs array<long>, counts array<long>"), "aligned")

    own = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x"))
    totals = own.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("total"))
    second = F.col("pair") % len(piece_tokens(piece_path).pieces)
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))  # one row per id of the vocabulary
    judged = totals.join(F.broadcast(most), second == F.col("second")).select(
        "pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = own.select("block", "place", F.col("x.pairs").alias("pair")).join(judged, "pair").drop("pair")

    def add_up(documents: pa.Table, answer: pa.Table) -> pa.Table:
        place = answer.column("place").to_numpy()
        total, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
        total[place], best[place] = answer.column("total").to_numpy(), answer.column("best").to_numpy()
        sums, bests = [], []
        for linked, times in zip(documents.column("linked"), documents.column("times")):
            linked, times = (np.frombuffer(x.as_py(), dtype="<u4").astype(np.int64) for x in (linked, times))
            sums.append(int((total[linked] * times).sum()))
            bests.append(int((best[linked] * times).sum()))
        return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
            "n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    documents = workspace.read("aligned").drop("pairs", "counts")
    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "n_best long, count_sum long")
