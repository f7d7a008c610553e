"""How much the ranking depends on the weights inside the quality coefficient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.config import BATCH_QUALITY, DEFAULT_SCORING
from engagelens.functions.numeric import clamp01, sigmoid
from engagelens.operators.ranking import value_ranks
from engagelens.operators.scoring import METRICS, bounds_row, dynamic_score, with_norms

STEPS = 8
WEIGHTS = ["alpha", "beta", "gamma"]
#: All triples of multiples of 1 / STEPS that sum to 1.
GRID = [(a / STEPS, b / STEPS, (STEPS - a - b) / STEPS) for a in range(STEPS + 1) for b in range(STEPS + 1 - a)]
TOP = 100


def scores_by_weights(videos: DataFrame, quality: DataFrame) -> DataFrame:
    """Quality ``q`` and score_dynamic of every video under each triple of weights."""
    normed = with_norms(videos.select("bvid", *[f"{m}_count" for m in METRICS]), bounds_row(videos))
    triples = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(WEIGHTS, t)]) for t in GRID])
    rows = normed.join(quality.select("bvid", "s_score", "c_score", "d_score"), "bvid", "left").select(
        "*", F.explode(triples).alias("_w")).select("*", "_w.*")
    q = clamp01(F.col("alpha") * sigmoid(2 * F.col("s_score")) + F.col("beta") * F.col("c_score")
                + F.col("gamma") * F.col("d_score"))
    rows = rows.withColumn("q", F.when(F.col("s_score").isNotNull(), q))
    score = dynamic_score(F.coalesce("q", F.lit(DEFAULT_SCORING.neutral_quality)))
    return rows.select(*WEIGHTS, "bvid", "q", score.alias("score_dynamic"))


def rank_by_weights(scores: DataFrame) -> DataFrame:
    """Add the dense rank of each video under its triple.  ``scores`` should be stored."""
    keyed = scores.withColumns({"_k": F.struct(*WEIGHTS),
                                "_v": F.round("score_dynamic", DEFAULT_SCORING.rank_decimals)})
    ranks = value_ranks(keyed.select("_k", "_v"))
    return keyed.join(ranks, ["_k", "_v"], "left").select(*WEIGHTS, "bvid", "q", F.col("_r").alias("rank"))


def compare_ranks(ranked: DataFrame) -> DataFrame:
    """Per triple: mean quality, and how its ranks differ from those of the default weights."""
    default = (BATCH_QUALITY.sentiment_weight, BATCH_QUALITY.consistency_weight, BATCH_QUALITY.depth_weight)
    usual = ranked
    for name, value in zip(WEIGHTS, default):
        usual = usual.where(F.col(name) == value)
    both = ranked.join(usual.select("bvid", F.col("rank").alias("usual")), "bvid")
    spread = F.stddev_pop("rank") * F.stddev_pop("usual")
    return both.groupBy(*WEIGHTS).agg(
        F.avg("q").alias("mean_q"), F.avg(F.abs(F.col("rank") - F.col("usual"))).alias("mean_shift"),
        (F.covar_pop("rank", "usual") / F.nullif(spread, F.lit(0.0))).alias("rank_corr"),
        F.count_if((F.col("rank") <= TOP) & (F.col("usual") <= TOP)).alias("kept_top100"))
