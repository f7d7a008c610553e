SELECT v.category,
       CASE WHEN s.rank_change > 30 THEN '反流量党 · 被低估的优质内容'
            WHEN s.rank_change < -30 THEN '流量党 · 评分被高估' ELSE '评分相对稳定' END AS verdict,
       count(*) AS n
FROM serving_videos v LEFT JOIN serving_scores s USING (bvid) GROUP BY ALL
