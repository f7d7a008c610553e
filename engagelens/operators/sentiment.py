"""From class probabilities to per-comment sentiment, and model bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.config import SentimentConfig

DEFAULT_SENTIMENT = SentimentConfig()

ANALYZED_COLUMNS = ["bvid", "rpid", "uid", "like_count", "message",
                    "sentiment_label", "sentiment_score", "confidence"]


def usable_probs(comment_probs: DataFrame, model_id: str | None = None) -> DataFrame:
    """Rows with probabilities, one per (rpid, model_id): the latest scoring.

    A resumed scoring run may have written a comment twice; the most recent
    row wins.  ``p_pos`` is the positive-class probability.
    """
    rows = comment_probs.filter(F.col("probs").isNotNull())
    if model_id is not None:
        rows = rows.filter(F.col("model_id") == model_id)
    latest = (rows.groupBy("rpid", "model_id")
              .agg(F.max_by(F.col("probs"), F.col("scored_at")).alias("probs")))
    return latest.select("rpid", "model_id",
                         F.try_element_at("probs", F.lit(2)).alias("p_pos"))


def neutral_threshold(model_col: Column, cfg: SentimentConfig = DEFAULT_SENTIMENT) -> Column:
    expr = F.lit(cfg.default_threshold)
    for model_id, t in reversed(cfg.neutral_thresholds):
        expr = F.when(model_col == model_id, F.lit(t)).otherwise(expr)
    return expr


def with_sentiment(df: DataFrame, p_col: str = "p_pos", threshold: Column | float = 0.65) -> DataFrame:
    """score = 2p - 1, confidence = max(p, 1 - p), label with a neutral band."""
    p = F.col(p_col)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    conf = F.greatest(p, 1 - p)
    label = (F.when(p.isNull(), F.lit(None).cast("string"))
             .when(conf < t, "neutral").when(p > 0.5, "positive").otherwise("negative"))
    return (df.withColumn("sentiment_score", 2 * p - 1)
            .withColumn("confidence", conf)
            .withColumn("sentiment_label", label))


def label_sentiment(clean_comments: DataFrame, comment_probs: DataFrame, model_id: str = "v2",
                    cfg: SentimentConfig = DEFAULT_SENTIMENT) -> DataFrame:
    """Clean comments scored by ``model_id``; comments it has not scored are absent."""
    probs = usable_probs(comment_probs, model_id).drop("model_id")
    joined = clean_comments.select("bvid", "rpid", "uid", "like_count", "message").join(probs, "rpid")
    return with_sentiment(joined, "p_pos", cfg.threshold(model_id)).select(*ANALYZED_COLUMNS)


def label_all_models(clean_comments: DataFrame, comment_probs: DataFrame,
                     cfg: SentimentConfig = DEFAULT_SENTIMENT) -> DataFrame:
    """label_sentiment for every model present, with a model_id column."""
    probs = usable_probs(comment_probs)
    joined = clean_comments.select("bvid", "rpid", "uid", "like_count", "message").join(probs, "rpid")
    return with_sentiment(joined, "p_pos", neutral_threshold(F.col("model_id"), cfg)) \
        .select("model_id", *ANALYZED_COLUMNS)


def pending_sentiment_work(clean_comments: DataFrame, comment_probs: DataFrame,
                           model_id: str = "v2") -> DataFrame:
    """Clean comments that still lack a usable score from ``model_id``."""
    done = (comment_probs.filter((F.col("model_id") == model_id) & F.col("probs").isNotNull())
            .select("rpid"))
    return clean_comments.join(done, "rpid", "left_anti").select("rpid", "bvid", "message")


def model_comparison(labelled: DataFrame) -> DataFrame:
    """Label mix and score spread per model over the comments it scored."""
    n = F.count(F.lit(1))
    return (labelled.groupBy("model_id")
            .agg(n.alias("n"),
                 (F.count_if(F.col("sentiment_label") == "negative") / n).alias("negative_share"),
                 (F.count_if(F.col("sentiment_label") == "positive") / n).alias("positive_share"),
                 (F.count_if(F.col("sentiment_label") == "neutral") / n).alias("neutral_share"),
                 F.avg("sentiment_score").alias("mean_score"),
                 F.stddev_samp("sentiment_score").alias("score_stddev")))


# ------------------------------------------------------------- scorers
#
# A scorer maps a message column to the positive-class probability.  Null or
# empty text never reaches a model: rows without a cleaned message are not
# scored at all.

# Cue words of the built-in lexicon model, positive and negative.
POSITIVE_CUES = ("好看", "好评", "喜欢", "支持", "舒服", "学到", "用心", "精彩", "感谢", "厉害",
                 "优秀", "质量好", "太棒", "好棒", "哈哈", "三连", "催更", "牛", "赞",
                 "love", "awesome", "great", "nice", "amazing")
NEGATIVE_CUES = ("难看", "失望", "无聊", "拖沓", "敷衍", "讲错", "看不下去", "不通", "标题党",
                 "糊", "太差", "垃圾", "烂", "水", "尴尬", "浪费",
                 "boring", "bad", "terrible", "worst")


def lexicon_scorer(positive: tuple[str, ...] = POSITIVE_CUES,
                   negative: tuple[str, ...] = NEGATIVE_CUES, slope: float = 1.0):
    """A native (JVM-side) scorer: sigmoid(slope * (positive hits - negative hits))."""
    import re

    pos = "|".join(re.escape(w) for w in positive)
    neg = "|".join(re.escape(w) for w in negative)

    def score(message: Column) -> Column:
        m = F.lower(message)
        diff = F.regexp_count(m, F.lit(pos)) - F.regexp_count(m, F.lit(neg))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(slope) * diff))

    return score


def model_scorer(make_predict_fn, batch_size: int = 64):
    """Wrap a caller-supplied model as a scorer via ``predict_batch_udf``.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from a numpy array of texts to a numpy array of positive-class
    probabilities; Spark feeds it Arrow batches of ``batch_size`` rows.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    udf = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size)

    def score(message: Column) -> Column:
        return udf(message)

    return score


def score_comments(comments: DataFrame, scorer, model_id: str, chunk: int | Column = 0) -> DataFrame:
    """Probability rows (rpid, model_id, bvid, probs, chunk, scored_at) for comments."""
    p = scorer(F.col("message"))
    chunk_col = chunk if isinstance(chunk, Column) else F.lit(chunk)
    return (comments.where(F.col("message").isNotNull() & (F.col("message") != ""))
            .select("rpid", F.lit(model_id).alias("model_id"), "bvid", p.alias("_p"))
            .select("rpid", "model_id", "bvid",
                    F.array(F.round(1 - F.col("_p"), 6), F.round(F.col("_p"), 6)).alias("probs"),
                    chunk_col.cast("int").alias("chunk"),
                    F.current_timestamp().alias("scored_at")))
