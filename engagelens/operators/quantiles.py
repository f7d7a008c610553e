"""Exact order statistics without gathering the values in one task.

Spark's exact ``percentile`` buffers every value of a group in one task.
Here values are counted per distinct value and bucketed by
``floor(value * BUCKETS_PER_UNIT)``; a running sum over the (bounded) bucket
table locates the bucket holding each wanted rank, and only those buckets
are ranked value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_UNIT = 10_000


def values_at_ranks(values: DataFrame, value_col: str, targets: DataFrame) -> DataFrame:
    """For each target row (``measure``, ``r``: 1-based ascending rank) the value there.

    ``values`` has columns ``measure`` and ``value_col``; nulls are ignored.
    """
    v = F.col(value_col)
    counts = (values.where(v.isNotNull())
              .groupBy("measure", v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", F.floor(F.col("_v") * BUCKETS_PER_UNIT)))
    buckets = counts.groupBy("measure", "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy("measure").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("_end", F.sum("_bc").over(upto)).withColumn(
        "_start", F.col("_end") - F.col("_bc"))
    # The wanted ranks are few (a handful per measure), so they are broadcast.
    hit = buckets.join(F.broadcast(targets), "measure").where(
        (F.col("r") > F.col("_start")) & (F.col("r") <= F.col("_end")))
    inside = counts.join(hit.select("measure", "_b", "_start").distinct(), ["measure", "_b"])
    w = Window.partitionBy("measure", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cend", F.col("_start") + F.sum("_c").over(w)).withColumn(
        "_cstart", F.col("_cend") - F.col("_c"))
    found = inside.join(hit.select("measure", "_b", "r"), ["measure", "_b"]).where(
        (F.col("r") > F.col("_cstart")) & (F.col("r") <= F.col("_cend")))
    return found.select("measure", "r", F.col("_v").alias("value"))


def interpolated_quantiles(values: DataFrame, value_col: str, probs: list[float]) -> DataFrame:
    """Quantiles by linear interpolation at position p*(n-1) between order statistics.

    Returns one row per (measure, p) with column ``value``.
    """
    spark = values.sparkSession
    n = values.where(F.col(value_col).isNotNull()).groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"))
    ps = spark.createDataFrame([(float(p),) for p in probs], "p double")
    pos = n.crossJoin(F.broadcast(ps)).withColumn("_pos", F.col("p") * (F.col("n") - 1))
    pos = (pos.withColumn("_lo", F.floor("_pos") + 1).withColumn("_hi", F.ceil("_pos") + 1)
           .withColumn("_frac", F.col("_pos") - F.floor("_pos")))
    targets = (pos.select("measure", F.col("_lo").alias("r"))
               .unionByName(pos.select("measure", F.col("_hi").alias("r"))).distinct())
    at = values_at_ranks(values, value_col, targets)
    lo = at.select("measure", F.col("r").alias("_lo"), F.col("value").alias("_vlo"))
    hi = at.select("measure", F.col("r").alias("_hi"), F.col("value").alias("_vhi"))
    out = pos.join(lo, ["measure", "_lo"], "left").join(hi, ["measure", "_hi"], "left")
    return out.select("measure", "p",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"))
