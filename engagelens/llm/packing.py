"""Pack tokenised documents into training sequences by concatenating and cutting.

Pass one tokenises every document once and stores its ids with its place in the
partition.  The partitions' token totals are then summed up in partition order,
which gives every document its offset in one corpus-wide stream without moving
any tokens.  Pass two cuts that stream into windows of fixed length.  A document
that crosses a window's end leaves a piece on each side, so only the last
sequence is short.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.workspace import Workspace

SEQUENCE = 2048
END_ID = 1
#: Pieces of words whose ids a worker remembers, some 40 bytes each.
REMEMBERED_PIECES = 400_000
#: Bytes of text that are encoded and passed on together.
CHUNK_BYTES = 2_000_000
#: Words that are cut here as the tokenizer cuts them: ASCII and the letters of Latin-1, without a special token.
PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"
#: The tokenizer's pieces of such words in lower case, and the mark after each word.
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+|\n")
PIECE_END = "</w>"


def plain_first(words: pa.Array) -> tuple[np.ndarray, int]:
    """Places of the words, those of plain words first, and how many are plain."""
    plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))
    plain = plain.to_numpy(zero_copy_only=False)
    return np.argsort(~plain, kind="stable"), int(plain.sum())


def runs(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ones of consecutive runs of values, one after the other, and the length of each."""
    starts, n = lengths.cumsum() - lengths, lengths[chosen]
    return values[np.repeat(starts[chosen] - n.cumsum() + n, n) + np.arange(n.sum())], n


class WordEncoder:
    """Token ids of texts.

    The tokenizer drops white space and never merges across it, nor across the
    pieces that it cuts words into.  So each distinct word of some texts is cut
    once, and each distinct piece is encoded once.  The first pieces seen, which
    include all frequent ones, are remembered.  Words beyond Latin-1 are left to
    the tokenizer as one piece.
    """

    def __init__(self, tokenizer_path: str, remembered: int = REMEMBERED_PIECES):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.merges = Tokenizer(self.tokenizer.model)  # for pieces, which need no further cutting
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(PIECE_END)]] = True
        self.remembered = remembered
        self.known = pa.array(["\n"])  # the mark after a word has no ids
        self.ids, self.lengths = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def encode_pieces(self, pieces: pa.Array, n_plain: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.  The first ``n_plain`` are pieces of plain words."""
        line = " ".join(pieces[:n_plain].to_pylist())
        ids = np.array(self.merges.encode_batch_fast([line], add_special_tokens=False)[0].ids, dtype="<u4")
        others = [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(
            pieces[n_plain:].to_pylist(), add_special_tokens=False)]
        lengths = np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)
        return np.concatenate([ids, *others]), np.concatenate([lengths, [len(x) for x in others]]).astype(np.int64)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, plain ones first, in a row, and how many each has."""
        order, n_plain = plain_first(words)
        words = words.take(pa.array(order)).to_pylist()
        cut = PIECE.findall("\n".join([*words[:n_plain], ""]).lower())
        for word in words[n_plain:]:
            cut += word, "\n"
        cut = pa.array(cut, pa.string()).dictionary_encode()
        place = pc.index_in(cut.dictionary, value_set=self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        order, n_plain = plain_first(cut.dictionary.take(pa.array(new)))
        new = new[order]
        place[new] = len(self.known) + np.arange(len(new))
        pieces = cut.dictionary.take(pa.array(new))
        ids, lengths = self.encode_pieces(pieces, n_plain)
        ids, lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        if len(lengths) <= self.remembered:
            self.known, self.ids, self.lengths = pa.concat_arrays([self.known, pieces]), ids, lengths
        place = place[cut.indices.to_numpy()]
        found, n = runs(ids, lengths, place)
        return found, np.diff(n.cumsum()[place == 0], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, lengths = self.encode_words(words.dictionary)
        place = np.empty(len(lengths), dtype=np.int64)
        place[plain_first(words.dictionary)[0]] = np.arange(len(lengths))
        found, n = runs(ids, lengths, place[words.indices.to_numpy()])
        before = np.concatenate([[0], n.cumsum()])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return found, np.diff(before)


@functools.cache
def shared_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per Python worker, whose tasks then share its pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
    return WordEncoder(tokenizer_path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, part, place, n_tokens and ids of every document, with an end id last.

    ``place`` counts the tokens before the document in its partition ``part``.
    A null or empty text has the end id alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = shared_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            size = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().cumsum(dtype=np.int64)
            cuts = np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1
            for at, to in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
                rows = batch.slice(at, to - at)
                ids, counts = encoder.encode(rows.column("text"))
                ids, counts = np.insert(ids, counts.cumsum(), end_id), counts + 1
                ends = np.concatenate([[0], counts.cumsum()])
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(counts), part, dtype=np.int32)),
                     pa.array(place + ends[:-1]), pa.array(counts), packed],
                    ["doc_id", "part", "place", "n_tokens", "ids"])
                place += int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, part int, place long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, workspace: Workspace, length: int = SEQUENCE,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences: each token lies in exactly one piece.

    Columns: doc_id, start (the document's tokens before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (32-bit
    little-endian).  An empty table gives no pieces.  The tokens are stored
    before they are counted, so places hold even if a task runs again.
    """
    stored = workspace.path("tokens")
    tokenize(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(stored)
    tokens = workspace.read("tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per partition
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    first = F.col("before") + F.col("place")
    end = first + F.col("n_tokens")

    def piece(number):
        start, stop = F.greatest(first, number * length), F.least(end, (number + 1) * length)
        skipped = (start - first).cast("int")
        return F.struct((start - first).alias("start"), (stop - start).alias("length"),
                        F.col("n_tokens").alias("doc_tokens"), number.alias("sequence_id"),
                        (start - number * length).alias("offset"),
                        F.substring("ids", skipped * 4 + 1, (stop - start).cast("int") * 4).alias("ids"))

    sequences = F.sequence(F.floor(first / length), F.floor((end - 1) / length))
    return (tokens.join(F.broadcast(before), "part")
            .select("doc_id", F.inline(F.transform(sequences, piece))))
