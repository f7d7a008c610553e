"""Global ranks without a single-partition window over the entity rows.

A plain ``dense_rank().over(Window.orderBy(score))`` moves every row into one
task.  Instead the distinct (rounded) scores are bucketed by
``floor(score * BUCKETS_PER_UNIT)``.  Because scores are rounded to 9
decimals, one bucket holds at most 1,000 distinct values, so the per-bucket
window is bounded; the running offset is a window over the bucket table,
whose size is bounded by the score range times BUCKETS_PER_UNIT, not by the
number of rows.  The ranks are joined back to the rows on the score value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.config import DEFAULT_SCORING

BUCKETS_PER_UNIT = 1_000_000
_BUCKET_LIMIT = 9.0e15


def _bucket(v: F.Column) -> F.Column:
    return F.floor(F.least(F.greatest(v * BUCKETS_PER_UNIT, F.lit(-_BUCKET_LIMIT)),
                           F.lit(_BUCKET_LIMIT)))


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str,
                    decimals: int = DEFAULT_SCORING.rank_decimals) -> DataFrame:
    """Add ``out_col``: dense rank (1 = highest) of ``value_col`` rounded to ``decimals``."""
    rv = F.round(F.col(value_col), decimals)
    vals = (df.select(rv.alias("_v")).where(F.col("_v").isNotNull())
            .distinct().withColumn("_b", _bucket(F.col("_v"))))
    local = vals.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_b").orderBy(F.desc("_v"))))
    sizes = vals.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranks = local.join(offsets, "_b").select("_v", (F.col("_off") + F.col("_local")).alias(out_col))
    return df.withColumn("_v", rv).join(ranks, "_v", "left").drop("_v")


def value_ranks(stacked: DataFrame) -> DataFrame:
    """Dense rank ``_r`` (1 = highest) of each distinct value ``_v`` within its ``_k``."""
    vals = (stacked.where(F.col("_v").isNotNull()).distinct()
            .withColumn("_b", _bucket(F.col("_v"))))
    local = vals.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_k", "_b").orderBy(F.desc("_v"))))
    sizes = vals.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_k").orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_k", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, ["_k", "_b"]).select(
        "_k", "_v", (F.col("_off") + F.col("_local")).alias("_r"))


def dense_ranks_desc(df: DataFrame, columns: dict[str, str],
                     decimals: int = DEFAULT_SCORING.rank_decimals) -> DataFrame:
    """Dense ranks of several columns at once: {value column: rank column}.

    The (column, rounded value) pairs are stacked so that all ranks share one
    distinct pass, one bucket window and one offset window (partitioned by
    column); each rank is then joined back on its own rounded value.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("_k"), F.round(F.col(k), decimals).alias("_v"))
        for k in columns])).alias("_s")).select("_s.*")
    ranks = value_ranks(stacked)
    out = df
    for k, rank_col in columns.items():
        one = ranks.filter(F.col("_k") == k).select(F.col("_v").alias("_v"),
                                                    F.col("_r").alias(rank_col))
        out = out.withColumn("_v", F.round(F.col(k), decimals)).join(one, "_v", "left").drop("_v")
    return out


def dual_rank(scores: DataFrame) -> DataFrame:
    """rank_static, rank_dynamic and rank_change = static - dynamic (positive: rises)."""
    ranked = dense_ranks_desc(scores, {"score_static": "rank_static",
                                       "score_dynamic": "rank_dynamic"})
    return ranked.withColumn("rank_change", F.col("rank_static") - F.col("rank_dynamic"))


def count_strictly_greater(probe: DataFrame, stored: DataFrame,
                           columns: dict[str, str]) -> DataFrame:
    """Add, per {value column: output column}, how many stored values are strictly greater.

    Stored values are counted per distinct (column, value); probe values are
    interleaved into the same buckets, ordered before stored values of equal
    value, so a running sum over each bucket plus the stored total of all
    higher buckets gives the count.  All columns share one pass: the pairs
    are stacked under a column key.  Stored ties count once each; probes do
    not count each other.
    """
    def stacked(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("_k"), F.col(k).alias("_v")) for k in columns])).alias("_s")
        ).select("_s.*").where(F.col("_v").isNotNull())

    counts = (stacked(stored).groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_p", F.lit(0)))
    probes = (stacked(probe).distinct().withColumn("_cnt", F.lit(0).cast("bigint"))
              .withColumn("_p", F.lit(1)))
    both = counts.unionByName(probes).withColumn("_b", _bucket(F.col("_v")))
    inside = Window.partitionBy("_k", "_b").orderBy(F.desc("_v"), F.desc("_p")).rowsBetween(
        Window.unboundedPreceding, -1)
    within = (both.withColumn("_in", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
              .filter(F.col("_p") == 1).select("_k", "_v", "_b", "_in"))
    buckets = both.groupBy("_k", "_b").agg(F.sum("_cnt").alias("_cnt"))
    higher = Window.partitionBy("_k").orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = buckets.select("_k", "_b", F.coalesce(F.sum("_cnt").over(higher), F.lit(0)).alias("_off"))
    above = within.join(offsets, ["_k", "_b"]).select(
        "_k", "_v", (F.col("_off") + F.col("_in")).alias("_above"))
    out = probe
    for k, out_col in columns.items():
        one = above.filter(F.col("_k") == k).select(F.col("_v"), F.col("_above").alias(out_col))
        out = out.withColumn("_v", F.col(k)).join(one, "_v", "left").drop("_v")
    return out


def rank_estimate(new_scores: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """1 + the number of stored scores strictly greater, for both score kinds."""
    out = count_strictly_greater(new_scores, stored_scores,
                                 {"score_static": "_gs", "score_dynamic": "_gd"})
    return (out.withColumn("est_rank_static", (F.col("_gs") + 1).cast("bigint"))
            .withColumn("est_rank_dynamic", (F.col("_gd") + 1).cast("bigint"))
            .drop("_gs", "_gd"))


def rerank(stored_scores: DataFrame) -> DataFrame:
    """Recompute ranks of stored scores; flag rows whose stored ranks differ."""
    old = stored_scores.select(
        "bvid", "score_static", "score_dynamic",
        F.col("rank_static").alias("_old_static"), F.col("rank_dynamic").alias("_old_dynamic"),
        F.col("rank_change").alias("_old_change"))
    ranked = dual_rank(old)
    changed = (~F.col("rank_static").eqNullSafe(F.col("_old_static"))
               | ~F.col("rank_dynamic").eqNullSafe(F.col("_old_dynamic"))
               | ~F.col("rank_change").eqNullSafe(F.col("_old_change")))
    return ranked.withColumn("changed", changed)
