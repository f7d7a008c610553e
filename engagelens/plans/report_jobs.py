"""Sentiment reports, video reports and display exports: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import learned_sentiment, reports, sentiment
from engagelens.plans.corpus import Corpus
from engagelens.workspace import Workspace


def label_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of each clean comment from model v2; writes the analyzed table."""
    return Corpus(spark, data_dir, Workspace(spark, name="label-sentiment")).analyzed


def pending_sentiment_work_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return sentiment.pending_sentiment_work(c.clean_comments, c.comment_probs, "v2")


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return sentiment.model_comparison(sentiment.label_all_models(c.clean_comments, c.comment_probs))


def label_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_shares(Corpus(spark, data_dir).analyzed)


def extreme_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_comments(Corpus(spark, data_dir).analyzed)


def neutral_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.neutral_sample(Corpus(spark, data_dir).analyzed)


def sentiment_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.sentiment_by_category(c.analyzed, c.clean_videos)


def category_quality_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.category_quality_ranking(c.unranked, c.clean_videos)


def quality_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.quality_summary_stats(c.unranked, c.analyzed)


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_score_quantiles(Corpus(spark, data_dir).unranked)


def mover_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.mover_validation(c.videos, c.video_scores)


def quality_vs_rank_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.quality_vs_rank_change(c.videos, c.video_scores)


def category_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.category_leaderboards(c.videos, c.video_scores)


def top_comments_all_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_comments_all_videos(Corpus(spark, data_dir).comments)


def category_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.category_movers(c.videos, c.video_scores)


def report_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display values per published video; writes the export table."""
    c = Corpus(spark, data_dir, Workspace(spark, name="report-export"))
    return c.ws.write(reports.report_export(c.videos, c.video_scores), "report_export")


def display_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings per published video, ages seen from the latest crawl time."""
    c = Corpus(spark, data_dir)
    return reports.display_labels(c.videos, c.latest_crawl_local())


def quality_tier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.quality_tier_counts(reports.report_export(c.videos, c.video_scores), c.videos)


def rank_verdict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.rank_verdict_counts(reports.report_export(c.videos, c.video_scores), c.videos)


def sentiment_inference_job(spark: SparkSession, data_dir: str, model_id: str = "lex1",
                            scorer=None, out: str | None = None) -> DataFrame:
    """Score clean comments with a model and append its probability rows.

    Comments the model has already scored are skipped (left-anti on rpid),
    so a resumed or repeated run appends only the missing work.  The default
    model is the built-in lexicon scorer; any scorer (for example one made
    by ``sentiment.model_scorer``) can be passed instead.  ``out`` is the
    probability table to append to (a new one in the run folder by default).
    """
    c = Corpus(spark, data_dir, Workspace(spark, name="inference"))
    scorer = scorer or sentiment.lexicon_scorer()
    out = out or c.ws.path("comment_probs")
    todo = c.clean_comments
    jvm = spark.sparkContext._jvm
    out_path = jvm.org.apache.hadoop.fs.Path(out, "_SUCCESS")
    if out_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(out_path):
        done = spark.read.parquet(out).filter(F.col("model_id") == model_id).select("rpid")
        todo = todo.join(done, "rpid", "left_anti")
    staged = c.ws.write(sentiment.score_comments(todo, scorer, model_id), "staged_probs")
    staged.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def swap_model_rescore_job(spark: SparkSession, data_dir: str, model_id: str = "lex1",
                           scorer=None) -> DataFrame:
    """Rescore every clean comment with a new model and compare it with the stored v2.

    One row per model: analyzed comments, label shares, mean and deviation
    of the score, plus each share's change against the current model.
    """
    c = Corpus(spark, data_dir, Workspace(spark, name="swap-model"))
    scorer = scorer or sentiment.lexicon_scorer()
    new_probs = c.ws.write(sentiment.score_comments(c.clean_comments, scorer, model_id),
                           f"comment_probs_{model_id}")
    current = sentiment.label_sentiment(c.clean_comments, c.comment_probs, "v2").withColumn(
        "model_id", F.lit("v2"))
    new = sentiment.label_sentiment(c.clean_comments, new_probs, model_id).withColumn(
        "model_id", F.lit(model_id))
    cmp = sentiment.model_comparison(current.unionByName(new))
    base = cmp.filter(F.col("model_id") == "v2").select(
        *[F.col(s).alias(f"_b_{s}") for s in ("negative_share", "positive_share", "neutral_share")])
    return cmp.crossJoin(F.broadcast(base)).select(
        "*", *[(F.col(s) - F.col(f"_b_{s}")).alias(f"{s}_change")
               for s in ("negative_share", "positive_share", "neutral_share")]).drop(
        *[f"_b_{s}" for s in ("negative_share", "positive_share", "neutral_share")])


def train_domain_sentiment_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn sentiment from the comments that model v2 labels, and score every clean comment.

    The model is stored in ``model_dir`` (the run folder by default).  A later run
    that names the same folder uses the stored model instead of training again.
    Agreement on held-out comments is written as the table ``agreement``.
    """
    c = Corpus(spark, data_dir, Workspace(spark, name="domain-sentiment"))
    comments = c.ws.write(learned_sentiment.split_of(c.clean_comments.select("rpid", "message"), c.analyzed), "split_comments")
    folder = model_dir or c.ws.path("model")
    model = learned_sentiment.load(spark, folder)
    if model is None:
        known = comments.where("split = 'train'")
        learned_sentiment.train(known.select("message", (F.col("sentiment_label") == "positive").alias("positive"))) \
            .save(spark, folder)
        model = learned_sentiment.load(spark, folder)
    scored = c.ws.write(model.score(comments), "scored_comments")
    c.ws.write(learned_sentiment.agreement(scored), "agreement")
    labelled = sentiment.with_sentiment(scored.select("rpid", "split", "p_positive"), "p_positive")
    return labelled.select("rpid", "split", "p_positive", "sentiment_label")
