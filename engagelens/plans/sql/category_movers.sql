SELECT v.category, 'up' AS direction,
       CAST(row_number() OVER (PARTITION BY v.category ORDER BY s.rank_change DESC, v.bvid) AS INTEGER) AS position,
       v.bvid, s.rank_change, s.quality_q
FROM serving_videos v JOIN serving_scores s USING (bvid)
QUALIFY position <= 5
UNION ALL
SELECT v.category, 'down',
       CAST(row_number() OVER (PARTITION BY v.category ORDER BY s.rank_change, v.bvid) AS INTEGER) AS position,
       v.bvid, s.rank_change, s.quality_q
FROM serving_videos v JOIN serving_scores s USING (bvid)
QUALIFY position <= 5
