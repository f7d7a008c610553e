SELECT category, q_tier, n, n / sum(n) OVER (PARTITION BY category) AS share
FROM (SELECT v.category,
             CASE WHEN coalesce(s.quality_q, 0) >= 0.7 THEN 'high'
                  WHEN coalesce(s.quality_q, 0) >= 0.55 THEN 'medium' ELSE 'low' END AS q_tier,
             count(*) AS n
      FROM serving_videos v LEFT JOIN serving_scores s USING (bvid) GROUP BY ALL)
