"""Sub-category id to (category, sub-category), and category backfill.

The taxonomy is data: an exact table (``tid_category``) and half-open id
ranges (``tid_range``).  Ids are resolved once per distinct tid, a table
bounded by the number of sub-categories rather than by the data volume, and
the result is joined back to the rows on tid (an equi-join that AQE
broadcasts by its measured size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens import config


def _range_label(tid: Column) -> Column:
    return F.format_string(config.UNKNOWN_SUBCATEGORY_FORMAT.replace("{tid}", "%d"), tid)


def resolve_tids(tids: DataFrame, exact: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct non-null tid: the exact entry and the first range holding it."""
    distinct = tids.select("tid").where(F.col("tid").isNotNull()).distinct()
    with_exact = distinct.join(
        exact.select("tid", F.col("category").alias("exact_category"),
                     F.col("sub_category").alias("exact_sub")), "tid", "left")
    r = ranges.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                      F.col("category").alias("_rc"))
    hits = (with_exact.join(r, (F.col("tid") >= F.col("_lo")) & (F.col("tid") < F.col("_hi")), "left")
            .groupBy("tid", "exact_category", "exact_sub")
            .agg(F.min_by("_rc", F.struct("_lo", "_hi", "_rc")).alias("range_category")))
    return hits


def with_taxonomy(videos: DataFrame, exact: DataFrame, ranges: DataFrame) -> DataFrame:
    """All columns, with category and sub_category by exact id, id range, tname, or none."""
    rows = videos.join(resolve_tids(videos, exact, ranges), "tid", "left")
    has_tname = F.col("tname").isNotNull() & (F.col("tname") != "")
    category = (F.when(F.col("exact_category").isNotNull(), F.col("exact_category"))
                .when(F.col("range_category").isNotNull(), F.col("range_category"))
                .when(has_tname, F.col("tname"))
                .otherwise(F.lit(config.UNCATEGORISED)))
    sub = (F.when(F.col("exact_category").isNotNull(), F.col("exact_sub"))
           .when(F.col("range_category").isNotNull(), _range_label(F.col("tid")))
           .when(has_tname, F.col("tname"))
           .otherwise(F.lit("")))
    return (rows.withColumns({"category": category, "sub_category": sub})
            .drop("exact_category", "exact_sub", "range_category"))


def taxonomy_lookup(videos: DataFrame, exact: DataFrame, ranges: DataFrame) -> DataFrame:
    """Category and sub-category of each video."""
    return with_taxonomy(videos, exact, ranges).select("bvid", "tid", "category", "sub_category")


def repair_categories(video_raw: DataFrame, exact: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every raw record with its repair status and (possibly backfilled) category.

    Status, first that applies: no_tid, already_set (any non-empty category,
    whitespace included), fixed (exact or range match; category and tname
    are set), unknown_tid.  All other columns are unchanged.
    """
    resolved = resolve_tids(video_raw, exact, ranges)
    rows = video_raw.join(resolved, "tid", "left")
    is_set = F.col("category").isNotNull() & (F.col("category") != "")
    found = F.col("exact_category").isNotNull() | F.col("range_category").isNotNull()
    status = (F.when(F.col("tid").isNull(), "no_tid").when(is_set, "already_set")
              .when(found, "fixed").otherwise("unknown_tid"))
    rows = rows.withColumn("status", status)
    fixed = F.col("status") == "fixed"
    new_category = F.when(fixed, F.coalesce("exact_category", "range_category")).otherwise(
        F.col("category"))
    new_tname = F.when(fixed, F.when(F.col("exact_category").isNotNull(), F.col("exact_sub"))
                       .otherwise(_range_label(F.col("tid")))).otherwise(F.col("tname"))
    return (rows.withColumn("category", new_category).withColumn("tname", new_tname)
            .drop("exact_category", "exact_sub", "range_category"))


STATUSES = ("fixed", "already_set", "no_tid", "unknown_tid")


def repair_report(repaired: DataFrame) -> DataFrame:
    """Rows per status (all four, zeros included), per new category, per unknown tid."""
    spark = repaired.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "value string")
    per_status = repaired.groupBy(F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    status_rows = (statuses.join(per_status, "value", "left")
                   .select(F.lit("status").alias("report"), "value",
                           F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    fixed = (repaired.filter(F.col("status") == "fixed")
             .groupBy(F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("fixed_category").alias("report"), "value", "n"))
    unknown = (repaired.filter(F.col("status") == "unknown_tid")
               .groupBy(F.col("tid").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("unknown_tid").alias("report"), "value", "n"))
    return status_rows.unionByName(fixed).unionByName(unknown)
