"""Quality, scoring and ranking jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.config import BATCH_QUALITY, DEFAULT_SCORING, ON_DEMAND_QUALITY
from engagelens.functions.numeric import sigmoid
from engagelens.operators import certainty, flooding, quality, ranking, reports, scoring, sensitivity, serving, timeline
from engagelens.operators.entropy_weights import entropy_weights
from engagelens.operators.fair_sentiment import fair_sentiment
from engagelens.plans.corpus import Corpus
from engagelens.workspace import Workspace


def video_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """S, C, D and Q per video from its analyzed (model v2) comments."""
    return quality.video_quality(Corpus(spark, data_dir).analyzed)


def on_demand_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q in the on-demand variant: population deviation, fixed values without comments."""
    c = Corpus(spark, data_dir)
    q = quality.video_quality(c.analyzed, ON_DEMAND_QUALITY)
    return quality.fill_missing_quality(c.clean_videos, q)


def corpus_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.corpus_bounds(Corpus(spark, data_dir).clean_videos)


def log_minmax_norms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.log_minmax_norms(Corpus(spark, data_dir).clean_videos)


def static_dynamic_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    q = quality.video_quality(c.analyzed)
    return scoring.static_dynamic_scores(c.clean_videos, q).select(
        "bvid", "quality_q", "score_static", "score_dynamic")


def dual_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global dense ranks by both scores and the rank change between them."""
    c = Corpus(spark, data_dir)
    return ranking.dual_rank(c.unranked.select("bvid", "score_static", "score_dynamic")).select(
        "bvid", "rank_static", "rank_dynamic", "rank_change")


def score_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every clean video; writes the scored video table."""
    return Corpus(spark, data_dir, Workspace(spark, name="score-videos")).scored


def rank_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records and stored probabilities to ranked scores in one job.

    Writes the clean video, clean comment, analyzed comment and scored tables.
    """
    return Corpus(spark, data_dir, Workspace(spark, name="rank-from-raw")).scored


def release_scored_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored video data set for others to use, without uploader ids and names."""
    c = Corpus(spark, data_dir, Workspace(spark, name="release"))
    return c.ws.write(reports.release(c.clean_videos, scoring.log_minmax_norms(c.clean_videos), c.scored), "release")


def quality_weight_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the ranking moves under other weights inside the quality coefficient."""
    c = Corpus(spark, data_dir)
    scores = c.ws.write(sensitivity.scores_by_weights(c.clean_videos, quality.video_quality(c.analyzed)), "by_weights")
    return sensitivity.compare_ranks(c.ws.write(sensitivity.rank_by_weights(scores), "ranks_by_weights"))


def flooding_impact_job(spark: SparkSession, data_dir: str, min_videos: int = flooding.MIN_VIDEOS) -> DataFrame:
    """How quality and ranks change without texts that one user posted under many videos.

    Writes those texts as the table ``flooding_texts``.
    """
    c = Corpus(spark, data_dir, Workspace(spark, name="flooding"))
    texts = c.ws.write(flooding.flooding_texts(c.clean_comments, min_videos), "flooding_texts")
    kept = c.analyzed.join(texts, ["uid", "message"], "left_anti")
    after = c.ws.write(serving.unranked_scores(c.clean_videos, kept), "unranked_without")
    return flooding.flooding_impact(c.scored, serving.rank_videos(after), c.analyzed.join(texts, ["uid", "message"], "left_semi"))


def quality_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each video by day, over that day's comments and over all up to then."""
    c = Corpus(spark, data_dir)
    return timeline.quality_timeline(c.clean_comments, c.analyzed)


def objective_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos with weights derived from the data; writes them beside the usual ones as ``weights``."""
    c = Corpus(spark, data_dir, Workspace(spark, name="objective-weights"))
    parts = {"sentiment_weight": sigmoid(2 * F.col("s_score")), "consistency_weight": F.col("c_score"), "depth_weight": F.col("d_score")}
    usual = {name: getattr(BATCH_QUALITY, name) for name in parts}
    of_quality = entropy_weights(c.unranked.where("s_score IS NOT NULL"), parts, usual)
    of_metrics = entropy_weights(scoring.log_minmax_norms(c.clean_videos), {m: F.col(f"n_{m}") for m in scoring.METRICS},
                                 DEFAULT_SCORING.base_weights)
    both = usual | DEFAULT_SCORING.base_weights
    c.ws.write(spark.createDataFrame([(name, float(w), float(both[name])) for name, w in (of_quality | of_metrics).items()],
                                     "name string, derived double, usual double"), "weights")
    scores = c.ws.write(scoring.static_dynamic_scores(
        c.clean_videos, quality.video_quality(c.analyzed, replace(BATCH_QUALITY, **of_quality)),
        replace(DEFAULT_SCORING, base_weights=of_metrics)), "derived_scores")
    return (serving.rank_videos(scores).join(c.scored.select("bvid", F.col("rank_dynamic").alias("rank_dynamic_default")), "bvid")
            .select("bvid", "quality_q", "score_static", "score_dynamic", "rank_static", "rank_dynamic", "rank_dynamic_default"))


def rank_certainty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each video's quality and rank could move, given how many comments it has and how they differ."""
    c = Corpus(spark, data_dir)
    errors = c.ws.write(certainty.quality_errors(c.analyzed), "quality_errors")
    return certainty.rank_certainty(c.clean_videos, c.scored, errors)


def fair_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each video is received, apart from how kindly its commenters judge in general."""
    c = Corpus(spark, data_dir, Workspace(spark, name="fair-sentiment"))
    return fair_sentiment(c.analyzed, c.ws)
