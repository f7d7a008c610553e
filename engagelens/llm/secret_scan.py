"""Find credentials: known forms, and strings that look random.

Two character-pair models are trained from labelled samples, one on random
strings such as keys, one on ordinary identifiers and words.  A long token is
taken for a secret when the first model explains it clearly better.  Both models
also learn from a few fixed samples, so that they work on any corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A maximal run of hex digits; shorter ones are no secrets.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")
DIGIT = re.compile("[0-9]")
KINDS = ("assign", "access", "hex", "random")

#: Shortest token the models judge, and the least mean log-likelihood ratio per character pair.
RANDOM_LENGTH = 20
RANDOM_RATIO = 1.0
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % RANDOM_LENGTH)
#: Ordinary words are learned from about so many documents, secrets in known forms from all.
ORDINARY_DOCUMENTS = 20_000
#: Texts that are held as Python strings at a time.
CHUNK = 256

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.zeros(128, dtype=np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

#: Samples that both models start from: generated strings, and common words and identifiers.
_GENERATOR = random.Random(11)
RANDOM_SAMPLES = ["".join(_GENERATOR.choices(ALPHABET[:62], k=40)) for _ in range(200)]
ORDINARY_SAMPLES = """
according additional administration application architecture authentication available background beautiful benchmark
business certificate character collection commercial communication community comparison configuration connection
construction containers continue controller conversation customers database decision department description
development different difficult directory distribution documentation education electronic employees engineering
environment especially everything exception experience expression following foundation framework function
generation government hardware historical identifier implementation important including independent individual
industry information infrastructure initialize insurance integration interesting international interpretation
investment knowledge language leadership literature management manufacturing material mathematics measurement
message microphone national necessary neighbourhood networking operation opportunity organization original
parameters particular performance permission personality photography physical political population position
possibility president previous production professional programming properties publication question reasonable
recommendation reference registration relationship repository representation requirements research resources
responsibility restaurant revolution satellite scientific security september significant situation software
something statement statistics structure successful technology telephone temperature themselves throughout
traditional transaction transportation understanding university validation whatever yesterday
getElementById toString createConnection readTimeoutMillis userAccountService max_retry_count is_not_available
docs/getting-started/installation src/main/resources/templates static/images/background-large
"""


def known_forms(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of the three known forms: (start, kind, end, value)."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def pairs(token: str) -> np.ndarray:
    """Numbers of the character pairs in a token over ``ALPHABET``."""
    codes = CODES[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]
    return codes[:-1] * len(ALPHABET) + codes[1:]


def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, so that few texts at a time are held as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            yield batch.slice(at, CHUNK)


def count_pairs(samples: DataFrame) -> DataFrame:
    """How often two characters follow each other in labelled samples (token, is_secret): is_secret, pair, n."""
    places = F.sequence(F.lit(1), F.length("token") - 1)
    found = F.transform(places, lambda at: F.substring("token", at, F.lit(2)))
    return (samples.where(F.length("token") > 1).select("is_secret", F.explode(found).alias("pair"))
            .groupBy("is_secret", "pair").agg(F.count("*").alias("n")))


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random over ordinary.

    The counts that reach the driver have one row per pair and label; those of
    the fixed samples are added.  Rare pairs lean on how common their second
    character is.
    """
    size = len(ALPHABET)
    counts = np.zeros((2, size * size))
    for label, tokens in enumerate((ORDINARY_SAMPLES.split(), RANDOM_SAMPLES)):
        np.add.at(counts[label], np.concatenate([pairs(t) for t in tokens]), 1)
    for row in count_pairs(samples).collect():
        counts[int(row.is_secret), pairs(row.pair)] += row.n
    counts = counts.reshape(2, size, size)
    single = counts.sum(axis=1) + 0.5
    single /= single.sum(axis=1, keepdims=True)
    chances = np.log((counts + 5 * single[:, None, :]) / (counts.sum(axis=2, keepdims=True) + 5))
    return (chances[1] - chances[0]).ravel()


def samples(docs: DataFrame, documents: int = ORDINARY_DOCUMENTS) -> DataFrame:
    """Labelled tokens: token, is_secret.

    Values in known forms are secrets, and are taken from every document, as they
    may be rare.  Other words of eight or more characters in the same alphabet are
    ordinary; about ``documents`` documents give enough of them.  Words with digits
    are left out, as they may be the very secrets that have no known form.
    """
    total = docs.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * documents / max(total, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_chunks(batches):
            found = []
            for text, ordinary in zip(rows.column("text").to_pylist(), rows.column("ordinary").to_pylist()):
                spans = known_forms(text or "")
                found += [(v, True) for _, _, _, v in spans if TOKEN.fullmatch(v) and len(v) >= 16]
                if ordinary:
                    taken = {v for _, _, _, v in spans}
                    found += [(t, False) for t in set(TOKEN.findall(text or ""))
                              if len(t) >= 8 and t not in taken and not DIGIT.search(t)]
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.bool_())], ["token", "is_secret"])

    return docs.select("text", chosen.alias("ordinary")).mapInArrow(run, "token string, is_secret boolean")


def random_tokens(text: str, ratios: np.ndarray) -> list[tuple[int, int, int, str]]:
    """Spans of long tokens that the random model explains better."""
    found = []
    for m in LONG_TOKEN.finditer(text):
        if ratios[pairs(m[0])].mean() > RANDOM_RATIO:
            found.append((m.start(), 3, m.end(), m[0]))
    return found


def scan(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """All secret spans per document: doc_id, spans (array of kind, start, end).

    Places are code points, ends exclusive, in order of start.  A random token
    is left out where a known form overlaps it.  Null texts have no spans.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame.doc_id, "spans": [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in find(text or "", ratios)]
                for text in frame.text.where(frame.text.notna(), "")]})

    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long>>")


def find(text: str, ratios: np.ndarray) -> list[tuple[int, int, int, str]]:
    """Known forms and random tokens of one text, by start and kind."""
    known = known_forms(text)
    extra = [r for r in random_tokens(text, ratios) if not any(k[0] < r[2] and r[0] < k[2] for k in known)]
    return sorted(known + extra)


def redact(docs: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other columns stay.

    Null texts stay null.  ``n_chars``, if present, follows the new text.
    """
    def one(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end, _ in find(text, ratios):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        chunks = in_chunks([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.chunked_array([pa.array(map(one, c.column(0).to_pylist()), pa.string()) for c in chunks],
                                pa.string()).combine_chunks()

    cleaned = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
