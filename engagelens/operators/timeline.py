"""How viewers' opinion of each video develops from day to day.

Comments are first added up by video and day.  Days are then combined, so even a
video with a tenth of all comments has only as many rows as days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelens.config import BATCH_QUALITY, QualityConfig
from engagelens.functions.numeric import clamp01, guarded_ratio, log_weight, sigmoid


def coefficient(weighted: Column, weight: Column, squares: Column, decisive: Column, n: Column, cfg: QualityConfig) -> Column:
    """The quality coefficient from sums over comments; ``squares`` are those of deviations from the mean."""
    deviation = F.when(n > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1))).otherwise(0.0)
    return clamp01(cfg.sentiment_weight * sigmoid(2 * guarded_ratio(weighted, weight, cfg.min_weight_total, 0.0))
                   + cfg.consistency_weight * clamp01(1 - deviation) + cfg.depth_weight * decisive / n)


def quality_timeline(clean_comments: DataFrame, analyzed: DataFrame, cfg: QualityConfig = BATCH_QUALITY) -> DataFrame:
    """Per video and day: new comments, and quality over the day's comments and over all up to then.

    Days are those of ``ctime``; comments without it are left out.
    """
    dated = clean_comments.where("ctime IS NOT NULL").select("rpid", F.to_date("ctime").alias("day"))
    w, s = log_weight(F.col("like_count")), F.col("sentiment_score")
    days = dated.join(analyzed, "rpid").groupBy("bvid", "day").agg(
        F.count("*").alias("n"), F.sum(w * s).alias("weighted"), F.sum(w).alias("weight"), F.avg(s).alias("mean"),
        (F.var_pop(s) * F.count("*")).alias("squares"),
        F.count_if(F.col("confidence") > cfg.decisive_confidence).alias("decisive"))
    video = Window.partitionBy("bvid")
    so_far = video.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # Means are taken from the video's own, which keeps their squares small and exact.
    days = days.withColumn("off", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(video) / F.sum("n").over(video))
    total = lambda c: F.sum(c).over(so_far)
    n, off = F.col("n"), F.col("off")
    squares = total(F.col("squares")) + total(n * off * off) - total(n * off) * total(n * off) / total(n)
    return days.select(
        "bvid", "day", n.alias("new_comments"),
        coefficient(F.col("weighted"), F.col("weight"), F.col("squares"), F.col("decisive"), n, cfg).alias("quality_q_day"),
        total(n).alias("comment_count_so_far"),
        coefficient(total(F.col("weighted")), total(F.col("weight")), squares, total(F.col("decisive")), total(n), cfg)
        .alias("quality_q_so_far"))
