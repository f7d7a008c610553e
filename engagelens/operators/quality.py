"""The per-video quality coefficient Q and its parts S, C and D.

One hash aggregation per video: like-weighted sentiment S, consistency C
(1 - deviation of the scores), decisiveness D (share of confident comments),
combined into Q = 0.5*sigmoid(2S) + 0.25*C + 0.25*D.  Partial aggregation
runs before the shuffle, so a video holding a tenth of all comments costs no
more per task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.config import BATCH_QUALITY, QualityConfig
from engagelens.functions.numeric import clamp01, log_weight, sigmoid

QUALITY_COLUMNS = ["bvid", "s_score", "c_score", "d_score", "quality_q", "comment_count_used"]


def video_quality(analyzed: DataFrame, cfg: QualityConfig = BATCH_QUALITY,
                  key: str = "bvid") -> DataFrame:
    """S, C, D, Q and the comment count for every video with analyzed comments."""
    w = log_weight(F.col("like_count"))
    s = F.col("sentiment_score")
    dev = F.stddev_samp(s) if cfg.deviation == "sample" else F.stddev_pop(s)
    agg = (analyzed.groupBy(key)
           .agg(F.sum(w * s).alias("_ws"), F.sum(w).alias("_w"), dev.alias("_dev"),
                F.avg(F.when(F.col("confidence") > cfg.decisive_confidence, 1.0).otherwise(0.0))
                .alias("d_score"),
                F.count("rpid").alias("comment_count_used")))
    s_score = F.when(F.col("_w") > cfg.min_weight_total, F.col("_ws") / F.col("_w")).otherwise(0.0)
    out = (agg.withColumn("s_score", s_score)
           .withColumn("c_score", clamp01(1 - F.coalesce(F.col("_dev"), F.lit(0.0))))
           .withColumn("quality_q", clamp01(
               cfg.sentiment_weight * sigmoid(2 * F.col("s_score"))
               + cfg.consistency_weight * F.col("c_score")
               + cfg.depth_weight * F.col("d_score"))))
    return out.select(key, "s_score", "c_score", "d_score", "quality_q", "comment_count_used")


def fill_missing_quality(videos: DataFrame, quality: DataFrame, key: str = "bvid") -> DataFrame:
    """Every video, with neutral fixed values where it has no analyzed comments."""
    return (videos.select(key).join(quality, key, "left")
            .select(key,
                    F.coalesce("s_score", F.lit(0.0)).alias("s_score"),
                    F.coalesce("c_score", F.lit(1.0)).alias("c_score"),
                    F.coalesce("d_score", F.lit(0.0)).alias("d_score"),
                    F.coalesce("quality_q", F.lit(0.5)).alias("quality_q"),
                    F.coalesce("comment_count_used", F.lit(0).cast("bigint")).alias("comment_count_used")))
