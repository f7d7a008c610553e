"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns documents with the same columns; the last returns
packed token sequences.  Every row is judged by its own text, also where its
doc_id is null or stands more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from engagelens.llm.jobs import tokenizer_file
from engagelens.llm.texts import perhaps_among, read_table
from engagelens.workspace import Workspace


def with_row_keys(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """The documents, stored, with a unique key of each row as doc_id and the other columns in ``given``."""
    return workspace.write(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text",
                                       F.struct(*[c for c in docs.columns if c != "text"]).alias("given")), "rows")


def as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows made by ``with_row_keys`` with the columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("given")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("given"))
    labels = read_table(spark, data_dir, "labels")
    words = toxicity.learn_words(rows, labels)
    measured = Workspace(spark, name="drop-toxic").write(toxicity.measure(rows, ["given"], words), "measured")
    model = toxicity.train(measured.select("doc_id", "features"), labels, words)
    return model.score(measured).where(F.col("score") < toxicity.THRESHOLD).select("given.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    workspace = Workspace(spark, name="drop-near-duplicates")
    rows = with_row_keys(docs, workspace)
    given_id = F.col("given.doc_id")
    ids = rows.select("doc_id", F.struct(given_id.isNull().alias("missing"), given_id.alias("id"), "doc_id").alias("place"))
    groups = near_duplicates.group(rows, workspace).select("doc_id", "component_id")
    places = workspace.write(groups.join(ids, "doc_id"), "places")
    kept = places.groupBy("component_id").agg(F.min("place").alias("place")).select("place.doc_id")
    dropped = workspace.write(places.select("doc_id").join(kept, "doc_id", "left_anti"), "dropped")
    # Most texts are kept without a shuffle; only those that the filter can't tell from dropped ones are joined.
    judged = perhaps_among(rows, dropped, "doc_id")
    unsure = judged.where("perhaps").join(dropped, "doc_id", "left_anti")
    return as_given(judged.where(~F.col("perhaps")).unionByName(unsure), docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    # Equal texts are judged alike, so a digest of the text serves as the id of a row.
    rows = docs.select(F.unhex(F.md5("text")).alias("doc_id"), "text", F.struct("*").alias("given"))
    return decontamination.clean(rows, read_table(spark, data_dir, "benchmark"),
                                 Workspace(spark, name="drop-benchmarks")).select("given.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file(), Workspace(spark, name="pack-sequences"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored and read again."""
    workspace, docs = Workspace(spark, name="corpus-pipeline"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(stage(spark, docs, data_dir), name)
    return docs
