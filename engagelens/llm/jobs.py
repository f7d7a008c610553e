"""Text jobs over one data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm import (chat_format, decontamination, exact_duplicates, html_text, license_scan, near_duplicates,
                            packing, phrases, quality_rules, repeated_text, secret_scan, token_alignment, toxicity)
from engagelens.llm.texts import read_table
from engagelens.workspace import Workspace


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.judge(docs, Workspace(spark, name="quality-rules"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontamination.report(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "benchmark"), Workspace(spark, name="benchmark-hits"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in each document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"), Workspace(spark, name="license-scan"))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document, with a digest of those in known forms."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.samples(docs)))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("spans", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(),
                          Workspace(spark, name="packing"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    words = toxicity.learn_words(docs, labels)
    measured = Workspace(spark, name="toxicity").write(toxicity.measure(docs, words=words), "measured")
    scored = toxicity.train(measured, labels, words).score(measured)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def html_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.extract(read_table(spark, data_dir, "pages"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back."""
    return chat_format.read_back(chat_format.format_turns(turns))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words; one document of each is kept."""
    docs = read_table(spark, data_dir, "documents")
    found = near_duplicates.group(docs, Workspace(spark, name="near-duplicates"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    found = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"), Workspace(spark, name="repeated-text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.mine(read_table(spark, data_dir, "documents"), Workspace(spark, name="phrases"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in each document."""
    return token_alignment.align(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                 tokenizer_file("piece_bpe_32k.model"), Workspace(spark, name="token-alignment"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with the same text stays."""
    return exact_duplicates.find(read_table(spark, data_dir, "documents"), Workspace(spark, name="exact-duplicates"))
