"""On-demand analysis of newly requested videos as one plan over any number of them.

Requested ids are split into cached (already published), failed (no usable
landed detail) and new.  New videos are cleaned, their landed comments are
cleaned and labelled, and they are scored against the frozen bounds of the
stored corpus, with ranks estimated among the stored scores.  Nothing here
loops over videos: every step is a join or an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens import config
from engagelens.config import ON_DEMAND_QUALITY
from engagelens.functions.ids import parse_bvid
from engagelens.functions.text import clean_text, passes_length
from engagelens.functions.times import DEFAULT_ZONE, epoch_to_local
from engagelens.operators import cleaning, serving
from engagelens.operators.quality import fill_missing_quality, video_quality
from engagelens.operators.ranking import rank_estimate
from engagelens.operators.scoring import score_against_corpus
from engagelens.operators.sentiment import DEFAULT_SENTIMENT, usable_probs, with_sentiment
from engagelens.operators.taxonomy import with_taxonomy

ON_DEMAND_MAX_PAGES = 15

RESULT_COLUMNS = ["bvid", "status", "comment_count_used", "quality_q", "score_static",
                  "score_dynamic", "est_rank_static", "est_rank_dynamic"]
RESULT_SCHEMA = ("bvid string, status string, comment_count_used long, quality_q double, score_static double, "
                 "score_dynamic double, est_rank_static long, est_rank_dynamic long")


def parse_request_ids(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "requested_at", parse_bvid("text").alias("bvid"))


def known_new_split(parsed: DataFrame, videos: DataFrame) -> DataFrame:
    """invalid (no id), cached (a published video) or new, per request."""
    known = videos.select("bvid").withColumn("_known", F.lit(True))
    return (parsed.join(known, "bvid", "left")
            .select("request_id", "bvid",
                    F.when(F.col("bvid").isNull(), "invalid")
                    .when(F.col("_known"), "cached").otherwise("new").alias("status")))


def landed_clean_videos(raw_videos: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Landed video records through the cleaning rules (latest fetch per bvid)."""
    return cleaning.clean_videos(raw_videos, zone, order_col="fetched_at")


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def on_demand_comments(replies: DataFrame, videos: DataFrame, comment_probs: DataFrame,
                       model_id: str = "v2", zone: str = DEFAULT_ZONE,
                       stage: Callable[[DataFrame, str], DataFrame] = _keep) -> DataFrame:
    """Landed replies of ``videos`` cleaned, deduplicated per text and labelled.

    ``replies`` are flattened reply pages (capped at the on-demand page
    limit).  The first copy of a cleaned text per video, in page and
    position order, is kept whoever wrote it; replies without a stored
    probability of ``model_id`` are left out.  ``stage`` may materialise the
    kept replies, which are few beside the stored probabilities.
    """
    rows = (replies.join(videos.select("bvid", "aid"), "aid")
            .withColumn("message", clean_text("message"))
            .where(passes_length("message")))
    rest = ["aid", "rpid", "uid", "uname", "level", "ctime", "like", "rcount"]
    first = (rows.groupBy("bvid", "message")
             .agg(F.min(F.struct("page", "position", *rest)).alias("_f"))
             .select("bvid", "message", "_f.*"))
    first = stage(first, "kept_replies")
    # Only the replies' own probabilities are brought into order, not those of the whole corpus.
    probs = usable_probs(comment_probs.join(first.select("rpid"), "rpid", "left_semi"), model_id).drop("model_id")
    labelled = with_sentiment(first.join(probs, "rpid"), "p_pos",
                              DEFAULT_SENTIMENT.threshold(model_id))
    return labelled.select(
        "rpid", "bvid", "aid", "uid", "uname", F.col("level").alias("user_level"),
        epoch_to_local("ctime", zone).alias("ctime"), F.col("like").alias("like_count"),
        F.col("rcount").alias("reply_count"), "message", "sentiment_label", "sentiment_score",
        "confidence")


def frozen_corpus_score(new_videos: DataFrame, comments: DataFrame, corpus: DataFrame) -> DataFrame:
    """On-demand quality and both scores of new videos against the stored corpus."""
    q = video_quality(comments, ON_DEMAND_QUALITY)
    q = fill_missing_quality(new_videos, q)
    metrics = new_videos.select("bvid", "view_count", "like_count", "coin_count",
                                "favorite_count", "share_count")
    scored = score_against_corpus(metrics.join(q, "bvid"), corpus)
    return scored.select("bvid", "comment_count_used", "quality_q", "score_static",
                         "score_dynamic", "s_score", "c_score", "d_score")


@dataclass
class Analysis:
    """The outcome of one analysis run, before anything is stored."""

    results: DataFrame        # one row per distinct requested bvid
    new_videos: DataFrame     # serving rows of analysed videos
    new_scores: DataFrame     # serving score rows, estimated ranks as ranks
    new_comments: DataFrame   # serving comment rows of analysed videos


def publish_landed(raw_videos: DataFrame) -> DataFrame:
    """Landed video records as serving rows (cleaning rules, then publishing rules)."""
    return serving.publish_videos(landed_clean_videos(raw_videos))


def stored_form(videos: DataFrame, exact: DataFrame, ranges: DataFrame) -> DataFrame:
    """Serving rows as on-demand analysis stores them: category from the taxonomy, shorter owner names."""
    return (with_taxonomy(videos, exact, ranges)
            .withColumn("owner_name", F.substring("owner_name", 1, config.OWNER_NAME_WIDTH))
            .select(*serving.VIDEO_COLUMNS))


def analyze(requests: DataFrame, raw_videos: DataFrame, replies: DataFrame,
            comment_probs: DataFrame, videos: DataFrame, scores: DataFrame,
            as_of: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = _keep) -> Analysis:
    """Analyse every distinct requested id against the serving tables as they stand.

    ``as_of`` is a one-row frame whose ``as_of`` column stamps the new scores.
    ``stage`` may materialise the intermediate tables (it receives each with
    a name and returns the frame to continue from).  New videos are scored
    against the stored ones, so without any stored video there is no score.
    """
    if videos.isEmpty():
        raise ValueError("no videos are stored yet, so there is nothing to score new videos against")
    wanted = parse_request_ids(requests).select("bvid").where(F.col("bvid").isNotNull()).distinct()
    known = stage(videos.select("bvid").join(wanted, "bvid", "left_semi").distinct(), "known")
    candidates = wanted.join(known, "bvid", "left_anti")
    landed = stage(landed_clean_videos(raw_videos.join(candidates, "bvid", "left_semi")),
                   "landed_videos")
    comments = stage(on_demand_comments(replies, landed, comment_probs, stage=stage), "landed_comments")
    scored = stage(frozen_corpus_score(landed, comments, videos), "scored")  # ranks join on exact values
    ranked = stage(rank_estimate(scored, scores), "ranked")
    status = (F.when(F.col("_known").isNotNull(), "cached")
              .when(F.col("_landed").isNull(), "failed").otherwise("analyzed"))
    results = (wanted.join(known.withColumn("_known", F.lit(1)), "bvid", "left")
               .join(landed.select("bvid", F.lit(1).alias("_landed")), "bvid", "left")
               .join(ranked, "bvid", "left").withColumn("status", status)
               .select(*RESULT_COLUMNS))
    new_videos = serving.publish_videos(landed).join(ranked.select("bvid"), "bvid", "left_semi")
    new_scores = ranked.crossJoin(F.broadcast(as_of)).select(
        "bvid", "s_score", "c_score", "d_score", "quality_q", "comment_count_used",
        "score_static", "score_dynamic", F.col("est_rank_static").alias("rank_static"),
        F.col("est_rank_dynamic").alias("rank_dynamic"),
        (F.col("est_rank_static") - F.col("est_rank_dynamic")).alias("rank_change"),
        F.col("as_of").cast("timestamp").alias("updated_at"))
    new_comments = comments.join(ranked.select("bvid"), "bvid", "left_semi").select(
        *serving.COMMENT_COLUMNS).withColumn("message", F.substring("message", 1, 1000))
    return Analysis(results, new_videos, new_scores, new_comments)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key the target does not hold yet (one per key)."""
    return without_stored(rows.dropDuplicates([key]), target, key)


def without_stored(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose key the target does not hold.

    The target is first cut to the keys of ``rows``; as the right side of that
    semi-join they can be broadcast, so few new rows don't shuffle a large target.
    """
    held = target.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(held, key, "left_anti")
