"""Checks of the serving schema's constraints, orphan detection and safe export.

Parquet enforces no keys, required columns, widths or parent links, so they
are audited before publishing: one aggregation pass per table, with parent
links checked by left-anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.ids import pseudonym


def _too_wide(c: str, width: int) -> F.Column:
    return F.count_if(F.char_length(F.col(c)) > width)


def _long(table: str, agg: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in checks)
    return agg.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(checks)}, {pairs}) as (check_name, violations)"))


def constraint_audit(videos: DataFrame, scores: DataFrame, comments: DataFrame) -> DataFrame:
    """Violations per table and check; every check is reported, zero if clean.

    ``videos`` are clean videos, ``scores`` the scored table and ``comments``
    clean comments joined to their analyzed rows.
    """
    v = videos.agg(
        (F.count(F.lit(1)) - F.count_distinct("bvid")).alias("duplicate_key"),
        F.count_if(F.col("aid").isNull()).alias("null_aid"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        _too_wide("bvid", 20).alias("width_bvid"),
        _too_wide("category", 20).alias("width_category"),
        _too_wide("title", 255).alias("width_title"),
        _too_wide("tname", 50).alias("width_tname"),
        _too_wide("owner_name", 100).alias("width_owner_name"))
    parents = videos.select("bvid").distinct()
    s = scores.agg((F.count(F.lit(1)) - F.count_distinct("bvid")).alias("duplicate_key")).crossJoin(
        scores.join(parents, "bvid", "left_anti").agg(F.count(F.lit(1)).alias("orphan")))
    c = comments.agg(
        (F.count(F.lit(1)) - F.count_distinct("rpid")).alias("duplicate_key"),
        F.count_if(F.col("message").isNull()).alias("null_message"),
        _too_wide("uname", 100).alias("width_uname"),
        _too_wide("sentiment_label", 10).alias("width_label")).crossJoin(
        comments.join(parents, "bvid", "left_anti").agg(F.count(F.lit(1)).alias("orphan")))
    return (_long("videos", v, ["duplicate_key", "null_aid", "null_category", "null_title",
                                "width_bvid", "width_category", "width_title", "width_tname",
                                "width_owner_name"])
            .unionByName(_long("video_scores", s, ["duplicate_key", "orphan"]))
            .unionByName(_long("comments", c, ["duplicate_key", "null_message", "orphan",
                                               "width_uname", "width_label"])))


def orphan_cascade(videos: DataFrame, comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Comment and score rows whose video is not a clean video."""
    parents = videos.select("bvid")
    orphan_comments = comments.join(parents, "bvid", "left_anti").select(
        F.lit("comment").alias("kind"), F.col("rpid").cast("string").alias("id"), "bvid")
    orphan_scores = scores.join(parents, "bvid", "left_anti").select(
        F.lit("score").alias("kind"), F.col("bvid").alias("id"), "bvid")
    return orphan_comments.unionByName(orphan_scores)


def pseudonymised_export(comments: DataFrame, salt: str = "", length: int = 8) -> DataFrame:
    """Published comments with hashed ids; user names and raw ids are dropped."""
    return comments.select(
        pseudonym("R_", "rpid", salt, length).alias("rpid_p"), "bvid",
        pseudonym("U_", "uid", salt, length).alias("uid_p"),
        "user_level", "ctime", "like_count", "reply_count", "message",
        "sentiment_label", "sentiment_score", "confidence")
