SELECT 'up' AS direction, count(*) AS n, avg(quality_q) AS avg_q
FROM (SELECT s.quality_q FROM serving_videos v JOIN serving_scores s USING (bvid)
      ORDER BY s.rank_change DESC, v.bvid LIMIT 10)
UNION ALL
SELECT 'down', count(*), avg(quality_q)
FROM (SELECT s.quality_q FROM serving_videos v JOIN serving_scores s USING (bvid)
      ORDER BY s.rank_change, v.bvid LIMIT 10)
