"""Reports over analyzed comments and the scored / serving tables.

Per-group top-k reports use ``row_number() <= n`` over a partitioned window;
Spark plans a WindowGroupLimit before the shuffle, so each map task forwards
at most n rows per group and a hot category or video does not concentrate
its rows in one task.  Category-level aggregates pre-aggregate comments per
video before joining videos.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelens.functions import display
from engagelens.functions.numeric import round_half_up
from engagelens.operators.quantiles import interpolated_quantiles
from engagelens.operators.serving import rank_movers


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                   pos_col: str = "position") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= n)


# ----------------------------------------------------------- sentiment

def label_shares(analyzed: DataFrame, liked_above: int = 100) -> DataFrame:
    """Label shares overall ('all'), for liked comments ('liked') and per video."""
    per_video = analyzed.groupBy("bvid", "sentiment_label").agg(F.count(F.lit(1)).alias("n"))
    overall = (per_video.groupBy("sentiment_label").agg(F.sum("n").alias("n"))
               .select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("bvid"),
                       "sentiment_label", "n"))
    liked = (analyzed.filter(F.col("like_count") > liked_above)
             .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("liked").alias("scope"), F.lit(None).cast("string").alias("bvid"),
                     "sentiment_label", "n"))
    video = per_video.select(F.lit("video").alias("scope"), "bvid", "sentiment_label", "n")
    rows = overall.unionByName(liked).unionByName(video)
    scope_total = F.sum("n").over(Window.partitionBy("scope", "bvid"))
    return rows.withColumn("share", round_half_up(F.col("n") / scope_total, 3)).select(
        "scope", "bvid", "sentiment_label", F.col("n").cast("bigint"), "share")


def extreme_comments(analyzed: DataFrame, n: int = 5) -> DataFrame:
    cols = ["rpid", "bvid", "sentiment_score", "message"]
    pos = (analyzed.orderBy(F.desc("sentiment_score"), F.asc("rpid")).limit(n).select(*cols)
           .withColumn("side", F.lit("positive")))
    neg = (analyzed.orderBy(F.asc("sentiment_score"), F.asc("rpid")).limit(n).select(*cols)
           .withColumn("side", F.lit("negative")))
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "positive", -F.col("sentiment_score")).otherwise(F.col("sentiment_score")),
        F.asc("rpid"))
    return pos.unionByName(neg).withColumn("position", F.row_number().over(w)).select(
        "side", "position", *cols)


def neutral_sample(analyzed: DataFrame, seed: str = "42", n: int = 5) -> DataFrame:
    """n neutral comments with the smallest md5(seed || rpid): repeatable."""
    neutral = analyzed.filter(F.col("sentiment_label") == "neutral")
    total = neutral.agg(F.count(F.lit(1)).alias("neutral_total"))
    key = F.md5(F.concat(F.lit(seed), F.col("rpid").cast("string")))
    sample = neutral.orderBy(key, F.asc("rpid")).limit(n)
    return sample.crossJoin(F.broadcast(total)).select(
        "rpid", "bvid", "message", "confidence", "neutral_total")


def sentiment_by_category(analyzed: DataFrame, videos: DataFrame) -> DataFrame:
    per_video = (analyzed.groupBy("bvid", "sentiment_label")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("sentiment_score").alias("_s")))
    rows = per_video.join(videos.select("bvid", "category"), "bvid")
    agg = (rows.groupBy("category", "sentiment_label")
           .agg(F.sum("_n").alias("n"), (F.sum("_s") / F.sum("_n")).alias("mean_score")))
    total = F.sum("n").over(Window.partitionBy("category"))
    return agg.withColumn("share", F.col("n") / total).select(
        "category", "sentiment_label", F.col("n").cast("bigint"), "mean_score", "share")


# --------------------------------------------------------- video level

def category_quality_ranking(scored: DataFrame, videos: DataFrame) -> DataFrame:
    return (scored.select("bvid", "quality_q").join(videos.select("bvid", "category"), "bvid")
            .groupBy("category")
            .agg(F.avg("quality_q").alias("avg_q"), F.count(F.lit(1)).alias("n_videos"))
            .orderBy(F.desc_nulls_last("avg_q"), F.asc("category")))


def quality_summary_stats(scored: DataFrame, analyzed: DataFrame) -> DataFrame:
    """n, mean, sample deviation, min, max of Q, and of comment score and confidence
    with exact interpolated quartiles."""
    q = scored.select(F.lit("quality_q").alias("measure"), F.col("quality_q").alias("value"))
    comments = analyzed.select(F.explode(F.array(
        F.struct(F.lit("sentiment_score").alias("measure"), F.col("sentiment_score").alias("value")),
        F.struct(F.lit("confidence").alias("measure"), F.col("confidence").alias("value")))).alias("m")
    ).select("m.*")
    both = q.unionByName(comments).where(F.col("value").isNotNull())
    stats = both.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = interpolated_quantiles(comments.where(F.col("value").isNotNull()), "value",
                                       [0.25, 0.5, 0.75])
    wide = quartiles.groupBy("measure").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("measure", "p25", "p50", "p75")
    measures = q.sparkSession.createDataFrame(
        [("quality_q",), ("sentiment_score",), ("confidence",)], "measure string")
    return (measures.join(stats, "measure", "left").join(wide, "measure", "left")
            .select("measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
                    "stddev", "min", "max", "p25", "p50", "p75"))


def approx_score_quantiles(scored: DataFrame,
                           probabilities: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (sketch-based, mergeable) of dynamic score and Q."""
    ps = [float(p) for p in probabilities]
    agg = scored.agg(
        F.percentile_approx("score_dynamic", ps, accuracy).alias("score_dynamic"),
        F.percentile_approx("quality_q", ps, accuracy).alias("quality_q"))
    probs = F.array(*[F.lit(p) for p in ps])
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("score_dynamic").alias("measure"), F.col("score_dynamic").alias("v")),
        F.struct(F.lit("quality_q").alias("measure"), F.col("quality_q").alias("v")))).alias("m"))
    return rows.select("m.measure", F.posexplode(probs).alias("i", "p"), "m.v").select(
        "measure", "p", F.try_element_at("v", F.col("i") + 1).alias("value"))


def mover_validation(videos: DataFrame, scores: DataFrame, n: int = 10) -> DataFrame:
    up = rank_movers(videos, scores, "up", n).withColumn("direction", F.lit("up"))
    down = rank_movers(videos, scores, "down", n).withColumn("direction", F.lit("down"))
    found = (up.unionByName(down).groupBy("direction")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("quality_q").alias("avg_q")))
    both = videos.sparkSession.createDataFrame([("up",), ("down",)], "direction string")
    return both.join(found, "direction", "left").select("direction", F.coalesce("n", F.lit(0)).alias("n"), "avg_q")


def quality_vs_rank_change(videos: DataFrame, scores: DataFrame, top: int = 1000) -> DataFrame:
    """Per category, (Q, rank change, title, bvid) of the top videos by dynamic score."""
    rows = (videos.select("bvid", "title", "category")
            .join(scores.select("bvid", "quality_q", "rank_change", "score_dynamic"), "bvid")
            .orderBy(F.desc("score_dynamic"), F.asc("bvid")).limit(top))
    point = F.struct("quality_q", "rank_change", "title", "bvid")
    return (rows.groupBy("category")
            .agg(F.sort_array(F.collect_list(point)).alias("points"))
            .select("category", F.size("points").cast("bigint").alias("n"), "points"))


def category_leaderboards(videos: DataFrame, scores: DataFrame, n: int = 10) -> DataFrame:
    rows = videos.select("bvid", "title", "category").join(
        scores.select("bvid", "score_dynamic", "rank_dynamic", "quality_q"), "bvid")
    top = _top_per_group(rows, ["category"], [F.desc("score_dynamic"), F.asc("bvid")], n)
    return top.select("category", "position", "bvid", "title", "score_dynamic", "rank_dynamic",
                      "quality_q")


def top_comments_all_videos(comments: DataFrame, n: int = 5) -> DataFrame:
    top = _top_per_group(comments, ["bvid"], [F.desc("like_count"), F.asc("rpid")], n)
    return top.select("bvid", "position", "rpid", "like_count", "message", "sentiment_label")


def category_movers(videos: DataFrame, scores: DataFrame, n: int = 5) -> DataFrame:
    rows = videos.select("bvid", "category").join(
        scores.select("bvid", "rank_change", "quality_q"), "bvid")
    up = _top_per_group(rows, ["category"], [F.desc("rank_change"), F.asc("bvid")], n) \
        .withColumn("direction", F.lit("up"))
    down = _top_per_group(rows, ["category"], [F.asc("rank_change"), F.asc("bvid")], n) \
        .withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("category", "direction", "position", "bvid",
                                       "rank_change", "quality_q")


# ------------------------------------------------------ display exports

def report_export(videos: DataFrame, scores: DataFrame) -> DataFrame:
    rows = videos.select("bvid").join(
        scores.select("bvid", "quality_q", "rank_change", "s_score", "c_score", "d_score"),
        "bvid", "left")
    return rows.select(
        "bvid",
        display.quality_tier("quality_q").alias("q_tier"),
        display.quality_percent("quality_q").alias("q_percent"),
        display.rank_verdict("rank_change").alias("verdict"),
        display.rank_move("rank_change").alias("rank_move"),
        display.profile_share("s_score").alias("profile_s"),
        F.coalesce("c_score", F.lit(0.0)).alias("profile_c"),
        F.coalesce("d_score", F.lit(0.0)).alias("profile_d"))


def display_labels(videos: DataFrame, as_of: DataFrame, n: int = 30) -> DataFrame:
    """Count, duration, age and shortened-title strings; ``as_of`` is a one-row frame."""
    rows = videos.crossJoin(F.broadcast(as_of.select(F.col("as_of").alias("_as_of"))))
    return rows.select(
        "bvid",
        display.count_label("view_count").alias("view_label"),
        display.duration_label("duration").alias("duration_label"),
        display.age_label(F.col("_as_of"), "pubdate").alias("age_label"),
        display.shorten("title", n).alias("title_short"))


def quality_tier_counts(export: DataFrame, videos: DataFrame) -> DataFrame:
    rows = export.select("bvid", "q_tier").join(videos.select("bvid", "category"), "bvid")
    agg = rows.groupBy("category", "q_tier").agg(F.count(F.lit(1)).alias("n"))
    return agg.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("category")))


def rank_verdict_counts(export: DataFrame, videos: DataFrame) -> DataFrame:
    rows = export.select("bvid", "verdict").join(videos.select("bvid", "category"), "bvid")
    return rows.groupBy("category", "verdict").agg(F.count(F.lit(1)).alias("n"))


def release(videos: DataFrame, norms: DataFrame, scored: DataFrame) -> DataFrame:
    """Every clean video with its scores and scaled metrics.

    Uploaders get a short hash of their id in place of id and name.
    """
    anonymous = F.concat(F.lit("UP_"), F.substring(F.sha2(F.col("owner_uid").cast("string"), 256), 1, 8))
    return (videos.withColumn("owner_anon", anonymous).join(norms, "bvid", "left").join(scored, "bvid", "left").select(
        "bvid", "aid", "category", "title", "desc", "tname", "tid", "duration", "pubdate", "view_count", "like_count",
        "coin_count", "favorite_count", "share_count", "reply_count", "danmaku_count", F.col("s_score").alias("S"),
        F.col("c_score").alias("C"), F.col("d_score").alias("D"), F.col("quality_q").alias("Q"), "comment_count_used",
        F.col("n_view").alias("norm_view"), F.col("n_like").alias("norm_like"), F.col("n_coin").alias("norm_coin"),
        F.col("n_favorite").alias("norm_fav"), F.col("n_share").alias("norm_share"), "score_static", "score_dynamic",
        "rank_static", "rank_dynamic", "rank_change", "owner_anon"))
