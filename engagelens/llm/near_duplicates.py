"""Groups of near-duplicate documents, by an inverted join on MinHash signatures.

A document is its set of word shingles, and its signature holds the least value
of that set under ``COORDINATES`` hash functions.  Two documents agree in a
coordinate with the likelihood of their similarity.  Documents are posted under
keys of ``KEY_COORDINATES`` coordinate values each, of which a byte is kept.  Pairs that meet in a posting
and agree in at least ``AGREEING`` coordinates are compared on their full sets.

Within a posting, documents are first compared with the smallest one, which
joins large groups of copies at a cost in proportion to their size.  Only
members of different groups are then compared with each other: pairs inside a
group are skipped, and no link between groups is lost.  Postings of up to
``FEW`` documents are paired.  Documents of larger postings are dealt into
blocks, and each task counts what all documents of two blocks share, so no pair
of theirs is ever a row.

At a similarity of 0.8 a pair misses all ``KEYS`` postings, or the threshold of
agreements, less than once in 10,000 times; more similar pairs far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.llm.components import connected
from engagelens.llm.texts import perhaps_among
from engagelens.workspace import Workspace

WORDS = 5
SIMILARITY = 80  # per cent
COORDINATES, AGREEING = 128, 79
KEYS, KEY_COORDINATES = 48, 6

RANDOM = np.random.default_rng(11)
FACTORS = RANDOM.integers(1, 2**31, size=COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Which coordinates make up each key.
CHOSEN = np.array([RANDOM.choice(COORDINATES, KEY_COORDINATES, replace=False) for _ in range(KEYS)])
#: A code for every byte, 0 for white space.
BYTE_CODES = RANDOM.integers(1, 2**63, size=256, dtype=np.uint64)
BYTE_CODES[[0x20, *range(0x09, 0x0E)]] = 0
#: Bytes kept of each shingle hash for comparing sets; two sets of n agree by chance in n * n / 2**40 shingles.
HASH_BYTES = 5
#: Postings with more documents are compared in blocks of about so many documents and shingles.
FEW = 32
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 1_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code of every word.  A-Z count as lower case; words end at ASCII white space."""
    letters = np.frombuffer((text or "").encode().lower() + b" ", dtype=np.uint8)
    inside = BYTE_CODES[letters] != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
    powers = np.full(lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64).cumprod()
    return mixed(np.add.reduceat(BYTE_CODES[letters[inside]] * powers[place], lengths.cumsum() - lengths))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    codes = word_codes(text)
    if not len(codes):
        return codes
    width = min(words, len(codes))
    total = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + codes[i:len(codes) - width + 1 + i])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 512):  # keeps the products in the processor's cache
        np.minimum(least, (values[at:at + 512, None] * FACTORS).min(axis=0), out=least)
    return least


def posting_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key of each signature for each choice of coordinates."""
    keys = np.tile(np.arange(KEYS, dtype=np.uint64), (len(signatures), 1))
    for chosen in CHOSEN.T:
        keys = mixed(keys + signatures[:, chosen])
    return keys.view(np.int64)


def sign(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets) and signature of every document.

    The signature keeps one byte of each coordinate.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, wholes, signatures = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py(), words)
                counts.append(len(hashes))
                wholes.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                signatures.append(signature(hashes).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(wholes, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_hash binary, signature binary")


def post(classes: DataFrame) -> DataFrame:
    """doc_id and key of every posting.  Keys are made of the signatures, as storing them would take three times as much."""
    id_type = classes.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint8)
                keys = posting_keys(values.reshape(-1, COORDINATES))
                ids = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(keys)), KEYS)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys.ravel())], ["doc_id", "key"])

    return classes.select("doc_id", "signature").mapInArrow(run, f"doc_id {id_type}, key long")


def numbers(packed: bytes) -> np.ndarray:
    """The shingle hashes that ``shingle_sets`` packed."""
    wide = np.zeros((len(packed) // HASH_BYTES, 8), dtype=np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """doc_id and packed shingle hashes of the documents in ``ids``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                    for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    wanted = perhaps_among(docs.select("doc_id", "text"), ids, "doc_id").where("perhaps")  # so few texts are shuffled
    return wanted.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(
        run, f"doc_id {id_type}, shingles binary")


def compare(pairs: DataFrame, docs: DataFrame, workspace: Workspace, name: str, words: int,
            similarity: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = numbers(a.as_py()), numbers(b.as_py())
                shared = len(np.intersect1d(a, b))
                keep.append(100 * shared >= similarity * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sets = workspace.write(shingle_sets(docs, ids, words), f"{name}_sets")
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}"))
    found = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
    return workspace.write(found.select("a", "b", "set_a", "set_b").mapInArrow(
        similar, f"a {id_type}, b {id_type}"), f"{name}_links")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set on the left has in common with each on the right."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    sides = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.concatenate(x)) for x in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    columns = []
    for row, values in sides:
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        held = common[at] == values if len(common) else np.zeros(len(values), dtype=bool)
        order = np.argsort(at[held], kind="stable")
        columns.append((row[held][order], at[held][order]))
    for start in range(0, len(common), 1024):
        tables = []
        for (row, at), side in zip(columns, (left, right)):
            low, high = np.searchsorted(at, [start, start + 1024])
            table = np.zeros((len(side), min(1024, len(common) - start)), dtype=np.float32)
            table[row[low:high], at[low:high] - start] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def compare_blocks(members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the components of each family; one for each two components and pair of blocks.

    ``members`` holds family, doc_id, component, n_shingles and shingles.  A
    family of any size is dealt into blocks, and every two blocks meet in a task.
    """
    id_type = members.schema["doc_id"].dataType.simpleString()
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        low = (frame.block == frame.low).to_numpy()
        left = frame[low]
        right = left if frame.low.iloc[0] == frame.high.iloc[0] else frame[~low]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": frame.doc_id[:0], "b": frame.doc_id[:0]})
        sets = [[numbers(s) for s in side.shingles] for side in (left, right)]
        shared = shared_counts(*sets)
        sizes = [np.array([len(s) for s in side], dtype=np.float32) for side in sets]
        near = 100 * shared >= similarity * (sizes[0][:, None] + sizes[1][None] - shared)
        i, j = np.nonzero(near & (left.component.to_numpy()[:, None] != right.component.to_numpy()[None]))
        found = pd.DataFrame({"a": left.doc_id.to_numpy()[i], "b": right.doc_id.to_numpy()[j],
                              "of_a": left.component.to_numpy()[i], "of_b": right.component.to_numpy()[j]})
        return found.drop_duplicates(["of_a", "of_b"])[["a", "b"]]

    return (dealt.select("family", "doc_id", "component", "shingles", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
            .groupBy("family", "low", "high").applyInPandas(link, f"a {id_type}, b {id_type}"))


def agreeing(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Distinct pairs whose sizes allow the similarity and whose signatures agree often enough."""
    side = lambda x: classes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                    F.col("signature").alias(f"sig_{x}"))
    id_type = classes.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), dtype=np.uint8) for x in ("sig_a", "sig_b"))
            same = (a == b).reshape(-1, COORDINATES).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(same >= AGREEING))

    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
            .select("a", "b", "sig_a", "sig_b").mapInArrow(run, f"a {id_type}, b {id_type}"))


def unsettled(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings (key, first, doc_id) whose documents are in several components, with component and size.

    ``groups`` holds node and component of linked documents; any other document is a component of its own.
    """
    posting = Window.partitionBy("key")
    grouped = postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "first", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    return grouped.select("*", F.count("*").over(posting).alias("size"), F.min("component").over(posting).alias("low"),
                          F.max("component").over(posting).alias("high")).where("low < high").drop("low", "high")


def group(docs: DataFrame, workspace: Workspace, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest document id of its group.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``similarity`` per cent or more; groups are connected by links.  Null texts
    and texts without words have no shingles and stand alone.
    """
    signed = workspace.write(sign(docs, words), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = workspace.write(filled.groupBy("set_hash").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("x"))
        .select("set_hash", "x.*"), "classes")

    posting = Window.partitionBy("key")
    shared = post(classes).select("key", "doc_id", F.min("doc_id").over(posting).alias("first"),
                                  F.max("doc_id").over(posting).alias("last")).where("first < last")
    postings = workspace.write(shared.drop("last"), "postings")
    met = workspace.write(perhaps_among(classes.select("doc_id", "n_shingles", "signature"), postings, "doc_id")
                          .where("perhaps").drop("perhaps"), "met")
    near = postings.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    candidates = workspace.write(agreeing(near, met, similarity), "near_pairs")
    links = compare(candidates, docs, workspace, "near", words, similarity)
    groups = connected(links, workspace, "near")

    open_postings = workspace.write(unsettled(postings, groups), "open_postings")
    few, many = open_postings.where(F.col("size") <= FEW), open_postings.where(F.col("size") > FEW)
    left, right = (few.select("key", F.col("doc_id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    across = left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")))
    new = across.select("a", "b").distinct().join(candidates, ["a", "b"], "left_anti")
    more = workspace.write(agreeing(new, met, similarity), "cross_pairs")
    found = []
    if not more.isEmpty():
        found.append(compare(more, docs, workspace, "cross", words, similarity))
    if not many.isEmpty():
        families = connected(many.select(F.col("first").alias("a"), F.col("doc_id").alias("b")), workspace, "families")
        families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
        sets = workspace.write(shingle_sets(docs, families, words), "family_sets")
        members = (families.join(many.select("doc_id", "component").distinct(), "doc_id")
                   .join(met.select("doc_id", "n_shingles"), "doc_id").join(sets, "doc_id"))
        found.append(workspace.write(compare_blocks(members, similarity), "family_links"))
    if any(not f.isEmpty() for f in found):
        for more in found:
            links = links.union(more)
        groups = connected(links, workspace, "all")

    members = signed.select("doc_id", "n_shingles", "set_hash").join(
        classes.select("set_hash", F.col("doc_id").alias("node")), "set_hash", "left")
    alone = F.col("n_shingles") == 0
    return members.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "node")).alias("component_id"))
