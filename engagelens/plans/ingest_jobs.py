"""Landed-payload ingestion, taxonomy and audit jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import audit, incremental, landing, listings, taxonomy
from engagelens.plans.corpus import Corpus
from engagelens.sources import payloads
from engagelens.sources.tables import Tables
from engagelens.workspace import Workspace


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_envelopes(Tables(spark, data_dir).api_payload)


# ------------------------------------------------------------- payloads

def tolerant_payload_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed response; corrupt bodies are written to quarantine."""
    ws = Workspace(spark, name="payload-parse")
    parsed = ws.write(payloads.parse_envelopes(Tables(spark, data_dir).api_payload), "parsed")
    ws.write(payloads.quarantine(parsed), "quarantine")
    return parsed.select("kind", "request_key", "page", "fetched_at", "status", "code", "has_data")


def payload_status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_status_report(_parsed(spark, data_dir))


def collect_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sighting of every listed id; writes the id-to-source map."""
    ws = Workspace(spark, name="candidates")
    return ws.write(listings.collect_candidates(_parsed(spark, data_dir)), "source_map")


def source_yield_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.source_yield(_parsed(spark, data_dir))


def pending_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    candidates = listings.collect_candidates(payloads.parse_envelopes(t.api_payload))
    return listings.pending_crawl(candidates, t.crawl_ledger)


def land_raw_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return landing.land_raw_videos(parsed, listings.collect_candidates(parsed))


def flatten_reply_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.flatten_reply_pages(_parsed(spark, data_dir), max_pages=50)


def land_raw_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler-shaped comment documents; writes them and the raw video records as JSON."""
    ws = Workspace(spark, name="landing")
    parsed = ws.write(_parsed(spark, data_dir), "parsed")
    videos = landing.land_raw_videos(parsed, listings.collect_candidates(parsed))
    docs = landing.land_raw_comments(landing.flatten_reply_pages(parsed), videos)
    videos.write.mode("errorifexists").json(ws.path("raw_videos_json"))
    docs.write.mode("errorifexists").json(ws.path("raw_comments_json"))
    return ws.write(docs, "raw_comments")


# ------------------------------------------------------------- taxonomy

def taxonomy_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return taxonomy.taxonomy_lookup(c.clean_videos, c.tables.tid_category, c.tables.tid_range)


def category_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean videos with their category from the taxonomy, as on-demand analysis stores them."""
    c = Corpus(spark, data_dir)
    return incremental.stored_form(c.videos, c.tables.tid_category, c.tables.tid_range)


def repair_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair status of every raw record; writes the repaired copy of video_raw."""
    t = Tables(spark, data_dir)
    ws = Workspace(spark, name="repair")
    raw = t.video_raw
    repaired = ws.write(taxonomy.repair_categories(raw, t.tid_category, t.tid_range).select(
        *raw.columns, "status"), "repaired_with_status")
    repaired.drop("status").write.mode("errorifexists").parquet(ws.path("video_raw_repaired"))
    return repaired.select("bvid", "crawled_at", "tid", "status", "category", "tname")


def repair_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return taxonomy.repair_report(
        taxonomy.repair_categories(t.video_raw, t.tid_category, t.tid_range))


# ---------------------------------------------------------------- audit

def constraint_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    comments = c.clean_comments.join(
        c.analyzed.select("rpid", "sentiment_label"), "rpid")
    return audit.constraint_audit(c.clean_videos, c.unranked, comments)


def orphan_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return audit.orphan_cascade(c.clean_videos, c.clean_comments, c.unranked)


def pseudonymised_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published comments with hashed ids; writes the export without names or raw ids."""
    c = Corpus(spark, data_dir, Workspace(spark, name="export"))
    return c.ws.write(audit.pseudonymised_export(c.comments), "comments_pseudonymised")
