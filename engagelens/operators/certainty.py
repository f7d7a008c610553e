"""How firmly each video's quality and rank stand.

The error of a video's quality is estimated by leaving out one comment at a time
(the jackknife).  Quality without a comment follows from the video's sums less
that comment's share, so one pass over the comments is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.config import BATCH_QUALITY, DEFAULT_SCORING, QualityConfig, ScoringConfig
from engagelens.functions.numeric import clamp01, log_weight
from engagelens.operators.ranking import count_strictly_greater
from engagelens.operators.scoring import bounds_row, dynamic_score, with_norms
from engagelens.operators.timeline import coefficient

SPREAD = 32  # tasks that share the comments of one video
NORMAL_95 = 1.96
ROUNDING = 1e-14  # squares below this share of the whole are rounding errors


def quality_errors(analyzed: DataFrame, cfg: QualityConfig = BATCH_QUALITY) -> DataFrame:
    """bvid and q_error of every video with two or more analyzed comments."""
    comments = analyzed.select(
        "bvid", log_weight(F.col("like_count")).alias("w"), F.col("sentiment_score").alias("s"),
        (F.col("confidence") > cfg.decisive_confidence).cast("int").alias("d"),
        F.pmod(F.xxhash64("rpid"), F.lit(SPREAD)).alias("part"))
    sums = comments.groupBy("bvid").agg(
        F.count("*").alias("n"), F.sum(F.col("w") * F.col("s")).alias("weighted"), F.sum("w").alias("weight"),
        F.avg("s").alias("mean"), (F.var_pop("s") * F.count("*")).alias("squares"), F.sum("d").alias("decisive"))
    parts = F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)"))
    each = comments.join(sums.where("n > 1").withColumn("part", parts), ["bvid", "part"])
    n, s, w, off = F.col("n"), F.col("s"), F.col("w"), F.col("s") - F.col("mean")
    squares = F.col("squares") - off * off * n / (n - 1)
    without = coefficient(F.col("weighted") - w * s, F.col("weight") - w,
                          F.when(squares > ROUNDING * F.col("squares"), squares).otherwise(0.0),
                          F.coalesce(F.col("decisive"), F.lit(0)) - F.coalesce("d", F.lit(0)), n - 1, cfg)
    error = F.sqrt((F.count("*") - 1) * F.var_pop("q"))
    return (each.select("bvid", without.alias("q")).groupBy("bvid").agg(error.alias("e"))
            .select("bvid", F.when(F.col("e") < 1e-9, 0.0).otherwise(F.col("e")).alias("q_error")))


def rank_certainty(videos: DataFrame, scored: DataFrame, errors: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """A 95% range of each video's quality, and the ranks it would have at both ends.

    Every other video keeps its score.  ``errors`` comes from ``quality_errors``;
    videos that it lacks have null in the five columns of the range.
    """
    rounded = lambda c: F.round(c, cfg.rank_decimals)
    normed = with_norms(videos.select("bvid", *[c for c in videos.columns if c.endswith("_count")]), bounds_row(videos), cfg)
    ends = {"low": clamp01(F.col("quality_q") - NORMAL_95 * F.col("q_error")),
            "high": clamp01(F.col("quality_q") + NORMAL_95 * F.col("q_error"))}
    own = scored.select("bvid", "comment_count_used", "quality_q", "rank_dynamic", rounded(F.col("score_dynamic")).alias("own"))
    holders = own.groupBy("own").agg(F.count("*").alias("holders"))
    rows = own.join(holders, "own", "left").join(errors, "bvid", "left").join(normed, "bvid")
    rows = rows.select("*", *[q.alias(f"q_{end}") for end, q in ends.items()])
    rows = rows.select("bvid", "comment_count_used", "quality_q", "q_error", "q_low", "q_high", "rank_dynamic", "own", "holders",
                       *[rounded(dynamic_score(F.col(f"q_{end}"), cfg)).alias(f"at_{end}") for end in ends])
    placed = count_strictly_greater(rows, holders.select(*[F.col("own").alias(f"at_{end}") for end in ends]),
                                    {f"at_{end}": f"above_{end}" for end in ends})

    def rank(end: str) -> F.Column:
        # The video leaves its old score, which no longer counts if no other video has it.
        left = ((F.col("own") > F.col(f"at_{end}")) & (F.col("holders") == 1)).cast("int")
        return (F.when(F.col("q_error") == 0, F.col("rank_dynamic")).otherwise(F.col(f"above_{end}") + 1 - left)
                .cast("bigint").alias(f"rank_at_{end}"))

    return placed.select("bvid", "comment_count_used", "quality_q", "q_error", "q_low", "q_high", "rank_dynamic",
                         rank("low"), rank("high"))
