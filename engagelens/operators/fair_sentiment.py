"""How well videos are received, apart from how kindly their commenters judge in general.

Every comment's positivity is taken as the overall mean plus an effect of its user
and one of its video.  The effects are those with the least squared error when large
effects cost ``PENALTY`` times their square.  User effects follow directly from video
effects; these solve a linear system, by conjugate gradients.  Each step is two joins
over the stored counts of comments by user and video, and writes its vectors as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.workspace import Workspace

PENALTY = 5.0
TOLERANCE = 1e-7
MAX_STEPS = 1000


def user_means(pairs: DataFrame, total: Column, penalty: float) -> DataFrame:
    """uid and the shrunk mean of ``total`` over the user's comments."""
    return pairs.groupBy("uid").agg((F.sum(total) / (F.sum("n") + penalty)).alias("effect"))


def carried_back(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """bvid and the sum of its commenters' values, once for each comment."""
    return pairs.join(users, "uid").groupBy("bvid").agg(F.sum(F.col("n") * F.col("effect")).alias("back"))


def fair_sentiment(analyzed: DataFrame, workspace: Workspace, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """bvid, comment_count, mean_p and fair_p (the mean plus the video's effect), off by at most ``tolerance``.

    Comments without a user are left out.  Writes each user's effect as the table
    ``user_effects``.  Raises an error if ``MAX_STEPS`` steps don't reach the tolerance.
    """
    p = (F.col("sentiment_score") + 1) / 2
    comments = analyzed.where("uid IS NOT NULL AND sentiment_score IS NOT NULL").select("uid", "bvid", p.alias("p"))
    mean = F.lit(comments.agg(F.avg("p")).first()[0] or 0.0)
    pairs = workspace.write(comments.groupBy("uid", "bvid").agg(
        F.count("*").alias("n"), F.sum(F.col("p") - mean).alias("total")), "comments_by_pair")
    videos = pairs.groupBy("bvid").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    first = videos.join(carried_back(pairs, user_means(pairs, F.col("total"), penalty)), "bvid").select(
        "bvid", (F.col("n") + penalty).alias("scale"), F.lit(0.0).alias("effect"), (F.col("total") - F.col("back")).alias("rest"))
    state = workspace.write(first.withColumn("way", F.col("rest") / F.col("scale")), "step_0")
    size = F.sum(F.col("rest") * F.col("rest") / F.col("scale")).alias("size")
    # Each row of the system exceeds its other entries by the penalty or more, which bounds the error by the rest.
    now = state.agg(size, F.max(F.abs("rest")).alias("most")).first()
    step = 0
    while (now.most or 0.0) > tolerance * penalty:
        step += 1
        if step > MAX_STEPS:
            raise RuntimeError(f"no solution within {MAX_STEPS} steps; {now.most} is left")
        users = user_means(pairs.join(state.select("bvid", "way"), "bvid"), F.col("n") * F.col("way"), penalty)
        moved = workspace.write(state.join(carried_back(pairs, users), "bvid").withColumn(
            "turn", F.col("scale") * F.col("way") - F.col("back")).drop("back"), f"step_{step}")
        length = now.size / moved.agg(F.sum(F.col("way") * F.col("turn"))).first()[0]
        moved = moved.select("bvid", "scale", (F.col("effect") + length * F.col("way")).alias("effect"),
                             (F.col("rest") - length * F.col("turn")).alias("rest"), "way")
        before, now = now, moved.agg(size, F.max(F.abs("rest")).alias("most")).first()
        state = moved.withColumn("way", F.col("rest") / F.col("scale") + now.size / before.size * F.col("way"))
    effects = workspace.write(state.select("bvid", "effect"), "video_effects")
    workspace.write(user_means(pairs.join(effects, "bvid"), F.col("total") - F.col("n") * F.col("effect"), penalty), "user_effects")
    return videos.join(effects, "bvid").select(
        "bvid", F.col("n").alias("comment_count"), (mean + F.col("total") / F.col("n")).alias("mean_p"),
        (mean + F.col("effect")).alias("fair_p"))
