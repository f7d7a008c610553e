"""Remove passages that also stand in a document with a smaller id.

Every string of ``LENGTH`` bytes has an anchor, the least hash of the shorter
strings in it.  Neighbouring strings mostly share their anchor and form a run, so
a text has one run for about twenty bytes, and a passage gives the same runs
wherever it stands.  Only hashes of the runs are compared across documents: a run
that an earlier document holds as well is removed as a whole.  Where documents
share an anchor but not the run, as at the ends of a repeated passage, the bytes of
these runs are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.workspace import Workspace

LENGTH = 50
ANCHOR_BYTES = 16
#: Runs are compared in so many groups, dealt by the first bits of their anchors.
GROUP_BITS = 11
CODES = np.random.default_rng(5).integers(1, 2**63, size=(2, 256), dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def rolling(text: bytes, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes, put together from powers of two."""
    part, width, factor = CODES[seed][np.frombuffer(text, dtype=np.uint8)], 1, FACTOR
    total, done = None, 0
    count = len(text) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    while True:
        if length & width:
            piece = part[done:done + count]
            total = piece.copy() if total is None else total * np.uint64(factor) + piece
            done += width
        if 2 * width > length:
            return total ^ (total >> np.uint64(31))
        part = part[:-width] * np.uint64(factor) + part[width:]
        width, factor = 2 * width, factor * factor % 2**64 | 1


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start, bytes before the anchor and number of strings of each run; none in texts under ``LENGTH``."""
    if len(text) < LENGTH:
        none = np.zeros(0, dtype=np.uint64)
        return none, none, none.astype(np.uint32), none.astype(np.uint8), none.astype(np.uint8)
    short = rolling(text, ANCHOR_BYTES) * MIX
    # The place in the low half lets the first of equal hashes win, in every document alike.
    least = (short >> np.uint64(32) << np.uint64(32)) | np.arange(len(short), dtype=np.uint64)
    width, full = 1, LENGTH - ANCHOR_BYTES + 1
    while width < full:
        step = min(width, full - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    strings = rolling(text, LENGTH)
    # The first and the last string cover all bytes of a run.
    content = (strings[starts] * MIX + strings[ends - 1]) * MIX + (ends - starts).astype(np.uint64)
    at = (least[starts] & np.uint64(2**32 - 1)).astype(np.int64)
    # Anchors are small hashes, so they are mixed again to fall into all groups alike.
    return (short[at] * MIX, content * MIX, starts.astype(np.uint32), (at - starts).astype(np.uint8),
            (ends - starts).astype(np.uint8))


def packed(values: np.ndarray, skip: int = 0) -> np.ndarray:
    """The values' bytes as one row each, without the ``skip`` lowest."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)[:, skip:]


def unpacked(data: list[bytes], counts: list[int], kind: str, skip: int = 0) -> np.ndarray:
    """Values stored by ``packed`` byte by byte: all first bytes, all second bytes and so on."""
    size = np.dtype(kind).itemsize
    table = np.zeros((sum(counts), size), dtype=np.uint8)
    at = 0
    for part, count in zip(data, counts):
        table[at:at + count, skip:] = np.frombuffer(part, dtype=np.uint8).reshape(size - skip, count).T
        at += count
    return table.reshape(-1).view(kind)


#: Columns of packed runs, with their type and the low bytes left out. Runs with equal anchors are told apart by 40 bits.
PACKED = {"anchor": ("<u8", 2), "run": ("<u8", 3), "place": ("<u4", 0), "before": ("|u1", 0), "strings": ("|u1", 0)}


def pack_runs(docs: DataFrame) -> DataFrame:
    """The runs of all documents with an id, packed by the first bits of their anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [runs((t.as_py() or "").encode()) for t in texts]
            if not found:
                continue
            columns = dict(zip(PACKED, map(np.concatenate, zip(*found))))
            order = np.argsort(columns["anchor"])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            ids = np.repeat(ids.astype(str) if ids.dtype == object else ids, [len(f[0]) for f in found])[order]
            columns = {c: packed(columns[c][order], skip) for c, (_, skip) in PACKED.items()} | {"ids": packed(ids)}
            groups = (columns["anchor"][:, -1].astype(int) << 8 | columns["anchor"][:, -2]) >> (16 - GROUP_BITS)
            starts = np.flatnonzero(np.diff(groups, prepend=-1))
            bounds = list(zip(starts, np.append(starts[1:], len(groups))))
            yield pa.RecordBatch.from_pydict(
                {"bucket": pa.array(groups[starts], pa.int32()), "n": pa.array([b - a for a, b in bounds], pa.int32()),
                 "id_kind": pa.array([ids.dtype.str] * len(bounds), pa.string())}
                | {c: pa.array([v[a:b].T.tobytes() for a, b in bounds], pa.binary()) for c, v in columns.items()})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "bucket int, n int, id_kind string, anchor binary, run binary, place binary, before binary, strings binary, "
             "ids binary")


def firsts(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by the keys: where the rows with the same keys begin."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def compare_runs(packs: DataFrame, id_type: str) -> DataFrame:
    """doc_id, start and end of runs that stand elsewhere.

    ``anchor``, the place of the anchor, is null if an earlier document holds the
    whole run.  Else some document has the anchor in another run, and their strings
    are to be compared.
    """
    def compare(table: pa.Table) -> pa.Table:
        counts = table.column("n").to_pylist()
        anchor, run, place, before, strings = (unpacked(table.column(c).to_pylist(), counts, *how) for c, how in PACKED.items())
        ids = np.concatenate([unpacked([d], [n], kind) for d, n, kind in zip(
            table.column("ids").to_pylist(), counts, table.column("id_kind").to_pylist())])
        order = np.lexsort((ids, run, anchor))
        anchor, run, place, before, strings, ids = (x[order] for x in (anchor, run, place, before, strings, ids))
        gone = ids[firsts(anchor, run)] != ids
        first = firsts(anchor)
        # Runs of one document alone need no comparison.
        several = np.zeros(len(ids), dtype=bool)
        several[first[~gone & (ids != ids[first])]] = True
        told = gone | several[first]
        return pa.table({"doc_id": pa.array(ids[told].tolist() if ids.dtype.kind == "U" else ids[told]),
                         "start": pa.array(place[told].astype(np.int32)),
                         "end": pa.array((place[told] + strings[told] + LENGTH - 1).astype(np.int32)),
                         "anchor": pa.array((place[told] + before[told]).astype(np.int32), mask=gone[told])})

    return packs.groupBy("bucket").applyInArrow(compare, f"doc_id {id_type}, start int, end int, anchor int")


def halves(text: bytes, start: int, end: int, anchor: int) -> Iterator[tuple[int, int, bytes]]:
    """Key, start and bytes of the strings of a run that reach far before their anchor, and of the others.

    The key is made of the anchor and the bytes that all these strings have beside it.
    So the strings at a very common anchor are dealt over many groups.
    """
    side = (LENGTH - ANCHOR_BYTES) // 2
    split = anchor - side + 1
    if start < split:
        yield (xxhash.xxh3_64_intdigest(text[anchor - side:anchor + ANCHOR_BYTES]), start,
               text[start:min(end, split + LENGTH - 1)])
    if end - LENGTH >= split:
        start = max(start, split)
        yield xxhash.xxh3_64_intdigest(text[anchor:anchor + ANCHOR_BYTES + side]), start, text[start:end]


def take_bytes(docs: DataFrame, id_type: str) -> DataFrame:
    """The bytes of each document's ``asked`` runs, with the group in which they are compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(batch.column("asked").is_valid())
            found = [(i, *half) for i, (t, asked) in enumerate(zip(rows.column("text").to_pylist(), rows.column("asked").to_pylist()))
                     for text in [(t or "").encode()] for a in asked for half in halves(text, a["start"], a["end"], a["anchor"])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array([x[0] for x in found], pa.int32())),
                 pa.array([x[1] >> (64 - GROUP_BITS) for x in found], pa.int32()),
                 pa.array([x[2] for x in found], pa.int32()), pa.array([x[3] for x in found], pa.binary())],
                ["doc_id", "bucket", "start", "content"])

    return docs.mapInArrow(run, f"doc_id {id_type}, bucket int, start int, content binary")


def compare_strings(parts: DataFrame, id_type: str) -> DataFrame:
    """doc_id, start and end of the strings in these runs that an earlier document holds."""
    def compare(table: pa.Table) -> pa.Table:
        contents = table.column("content").to_pylist()
        ids = table.column("doc_id").to_numpy()
        ids = ids.astype(str) if ids.dtype == object else ids
        text, sizes = b"".join(contents), np.array([len(c) for c in contents])
        counts = np.maximum(sizes - LENGTH + 1, 0)
        row = np.repeat(np.arange(len(contents)), counts)
        within = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)
        at = (sizes.cumsum() - sizes)[row] + within
        one, two = (rolling(text, LENGTH, seed)[at] for seed in (0, 1))
        order = np.lexsort((ids[row], two, one))
        of = ids[row[order]]
        gone = np.sort(order[of[firsts(one[order], two[order])] != of])
        # Neighbouring strings of a run make one span.
        new = np.ones(len(gone), dtype=bool)
        new[1:] = (np.diff(gone) != 1) | (np.diff(row[gone]) != 0)
        starts, ends = gone[new], gone[np.append(new[1:], True)[:len(gone)]]
        begin = table.column("start").to_numpy()[row[starts]]
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(row[starts])),
                         "start": pa.array((begin + within[starts]).astype(np.int32)),
                         "end": pa.array((begin + within[ends] + LENGTH).astype(np.int32))})

    return parts.groupBy("bucket").applyInArrow(compare, f"doc_id {id_type}, start int, end int")


def remove_repeats(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
    with a smaller id.  Texts are judged as they came in.  Null texts are empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    found = workspace.write(compare_runs(pack_runs(docs), id_type), "repeated_runs")
    asked = found.where("anchor is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "end")).alias("asked"))
    # Both joins take the texts by doc_id, so Spark shuffles these once.
    parts = take_bytes(docs.join(asked, "doc_id", "left"), id_type)
    spans = (found.where("anchor is null").drop("anchor").unionByName(compare_strings(parts, id_type))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, found in zip(frame.doc_id, frame.text, frame.spans):
                data, kept, done, runs = (text or "").encode(), [], 0, 0
                for span in found if found is not None else []:
                    if span["start"] > done or not runs:
                        kept.append(data[done:span["start"]])
                        runs += 1
                    done = max(done, span["end"])
                left = b"".join(kept) + data[done:]
                rows.append((doc, len(data), len(data) - len(left), runs, left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
