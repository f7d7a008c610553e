"""Engagement scores: log min-max norms, static and quality-adjusted dynamic score.

The corpus bounds are one global aggregate (a single row by construction),
attached to every video with a broadcast cross join; nothing is collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.config import DEFAULT_SCORING, METRICS, ScoringConfig
from engagelens.functions.numeric import clamp01, log_weight


def _count(m: str) -> Column:
    return F.col(f"{m}_count")


def bounds_row(videos: DataFrame) -> DataFrame:
    """One row: lo_<m>, hi_<m> of ln(1 + count) over the corpus, null as 0."""
    aggs = []
    for m in METRICS:
        x = log_weight(_count(m))
        aggs += [F.min(x).alias(f"lo_{m}"), F.max(x).alias(f"hi_{m}")]
    return videos.agg(*aggs)


def frozen_bounds_row(corpus: DataFrame) -> DataFrame:
    """Bounds of a stored corpus for scoring new videos: ln(1 + max(count, 1)).

    Null counts are skipped rather than counted as zero.
    """
    aggs = []
    for m in METRICS:
        c = _count(m)
        x = F.when(c.isNotNull(), F.log1p(F.greatest(c, F.lit(1)).cast("double")))
        aggs += [F.min(x).alias(f"lo_{m}"), F.max(x).alias(f"hi_{m}")]
    return corpus.agg(*aggs)


def corpus_bounds(videos: DataFrame) -> DataFrame:
    """Bounds in long form: one row per metric (also for an empty corpus)."""
    pairs = ", ".join(f"'{m}', lo_{m}, hi_{m}" for m in METRICS)
    return bounds_row(videos).select(F.expr(f"stack({len(METRICS)}, {pairs}) as (metric, lo, hi)"))


def with_norms(videos: DataFrame, bounds: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING,
               clamp: bool = False) -> DataFrame:
    """Add n_<m> = (ln(1 + count) - lo) / (hi - lo) for each metric.

    A range of at most ``cfg.flat_range`` divides by 1 (batch) or gives 0
    (``clamp=True``, scoring against a frozen corpus, where values beyond
    the corpus range are also clamped to [0, 1]).
    """
    out = videos.crossJoin(F.broadcast(bounds))
    for m in METRICS:
        lo, hi = F.col(f"lo_{m}"), F.col(f"hi_{m}")
        x = log_weight(_count(m))
        rng = hi - lo
        if clamp:
            n = F.when(rng > cfg.flat_range, clamp01((x - lo) / rng)).otherwise(
                F.when(rng.isNotNull(), F.lit(0.0)))
        else:
            n = (x - lo) / F.when(rng > cfg.flat_range, rng).otherwise(F.lit(1.0))
        out = out.withColumn(f"n_{m}", n)
    return out.drop(*[f"{b}_{m}" for m in METRICS for b in ("lo", "hi")])


def log_minmax_norms(videos: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    return with_norms(videos, bounds_row(videos), cfg).select(
        "bvid", *[f"n_{m}" for m in METRICS])


def static_score(cfg: ScoringConfig = DEFAULT_SCORING) -> Column:
    total = F.lit(0.0)
    for m in METRICS:
        total = total + F.lit(cfg.base_weights[m]) * F.col(f"n_{m}")
    return total


def dynamic_score(q: Column, cfg: ScoringConfig = DEFAULT_SCORING) -> Column:
    """Quality-shifted weights renormalised, plus a quadratic quality term."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    for m in METRICS:
        w = F.lit(cfg.base_weights[m]) * (1 + F.lit(cfg.sensitivity[m]) * q)
        num = num + w * F.col(f"n_{m}")
        den = den + w
    qw = F.lit(cfg.quality_weight)
    return (num + qw * q * q) / (den + qw * q)


def with_scores(normed: DataFrame, q_col: str = "quality_q",
                cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Add score_static and score_dynamic; a missing Q counts as neutral."""
    q = F.coalesce(F.col(q_col), F.lit(cfg.neutral_quality))
    return (normed.withColumn("score_static", static_score(cfg))
            .withColumn("score_dynamic", dynamic_score(q, cfg)))


def static_dynamic_scores(videos: DataFrame, quality: DataFrame,
                          cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Both scores for every clean video; quality is joined on bvid (left)."""
    metric_cols = [f"{m}_count" for m in METRICS]
    base = videos.select("bvid", *metric_cols).join(quality, "bvid", "left")
    return with_scores(with_norms(base, bounds_row(videos), cfg), cfg=cfg)


def score_against_corpus(new_videos: DataFrame, corpus: DataFrame,
                         cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Score new videos against the frozen bounds of a stored corpus.

    new_videos needs the five ``<m>_count`` columns and ``quality_q``.
    """
    normed = with_norms(new_videos, frozen_bounds_row(corpus), cfg, clamp=True)
    return with_scores(normed, cfg=cfg)
