"""Users who post one text under many videos, and what videos look like without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_VIDEOS = 10


def flooding_texts(clean_comments: DataFrame, min_videos: int = MIN_VIDEOS) -> DataFrame:
    """uid, message and videos: texts that one user posted under at least ``min_videos`` videos."""
    return (clean_comments.where("uid IS NOT NULL AND message IS NOT NULL").groupBy("uid", "message")
            .agg(F.count_distinct("bvid").alias("videos")).where(F.col("videos") >= min_videos))


def flooding_impact(before: DataFrame, after: DataFrame, dropped: DataFrame) -> DataFrame:
    """Quality and rank of every video with and without the dropped comments.

    ``before`` and ``after`` are ranked scores; ``dropped`` holds the comments left out.
    """
    value = lambda df, when: df.select("bvid", F.col("quality_q").alias(f"quality_q_{when}"),
                                       F.col("rank_dynamic").alias(f"rank_dynamic_{when}"))
    counts = dropped.groupBy("bvid").agg(F.count("*").alias("dropped"))
    return (value(before, "before").join(value(after, "after"), "bvid").join(counts, "bvid", "left")
            .select("bvid", F.coalesce("dropped", F.lit(0)).cast("bigint").alias("comments_dropped"), "quality_q_before",
                    "quality_q_after", "rank_dynamic_before", "rank_dynamic_after"))
