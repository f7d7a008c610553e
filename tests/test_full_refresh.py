"""The refresh of everything against DuckDB over tables that DuckDB has merged."""

from __future__ import annotations

from pathlib import Path

import duckdb

from compare import assert_same_rows, duckdb_rows
from engagelens.plans import refresh_jobs
from engagelens.plans.analyze_jobs import ServingStore
from engagelens.plans.reference_sql import SQL_DIR, reference_sql

REFRESHED = """
, filled AS (
    SELECT bvid, arg_max({'c': coalesce(r.category, '')}, crawled_at).c AS category
    FROM repaired r SEMI JOIN valid_videos USING (bvid, crawled_at) GROUP BY bvid
)
SELECT bvid, v.title, f.category, v.view_count, quality_q, comment_count_used, score_static, score_dynamic,
       rank_static, rank_dynamic, rank_static - rank_dynamic AS rank_change
FROM scored JOIN serving_videos v USING (bvid) JOIN filled f USING (bvid)
"""


def merged_tables(data: str, folder: Path) -> str:
    """The data folder with landed videos and comments added to the crawled ones."""
    for table in Path(data).glob("*.parquet"):
        if table.stem not in ("video_raw", "comment_raw"):
            (folder / table.name).symlink_to(table)
    sql = reference_sql()
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name, landed in (("video_raw", "land_raw_videos"), ("comment_raw", "land_raw_comments")):
        db.register("rows", duckdb_rows(sql[landed], data))
        crawled = f"read_parquet('{data}/{name}.parquet')"
        when = "fetched_at" if name == "video_raw" else f"(SELECT max(crawled_at) + INTERVAL 1 DAY FROM {crawled})"
        db.execute(f"CREATE TABLE {name} AS FROM {crawled}")
        columns = [c for c, in db.execute(f"SELECT column_name FROM (DESCRIBE {name})").fetchall() if c != "crawled_at"]
        listed = ", ".join(f'"{c}"' for c in columns)
        db.execute(f"INSERT INTO {name} ({listed}, crawled_at) SELECT {listed}, {when} FROM rows")
        db.execute(f"COPY {name} TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return str(folder)


def test_refresh_equals_scoring_the_merged_tables(spark, sf001, tmp_path):
    (tmp_path / "merged").mkdir()
    want = duckdb_rows((SQL_DIR / "_corpus.sql").read_text() + REFRESHED, merged_tables(sf001, tmp_path / "merged"))
    got = refresh_jobs.full_corpus_refresh_job(spark, sf001, str(tmp_path / "store")).toPandas()
    assert_same_rows(got, want)
    store = ServingStore(spark, str(tmp_path / "store"))
    assert store.videos.count() == store.video_scores.count() == len(got)
    assert store.comments.join(store.videos, "bvid", "left_anti").isEmpty()
