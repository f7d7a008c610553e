SELECT v.category, CAST(row_number() OVER (PARTITION BY v.category ORDER BY s.score_dynamic DESC, v.bvid) AS INTEGER) AS position,
       v.bvid, v.title, s.score_dynamic, s.rank_dynamic, s.quality_q
FROM serving_videos v JOIN serving_scores s USING (bvid)
QUALIFY position <= 10
