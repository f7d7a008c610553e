SELECT v.bvid,
       CASE WHEN coalesce(quality_q, 0) >= 0.7 THEN 'high' WHEN coalesce(quality_q, 0) >= 0.55 THEN 'medium' ELSE 'low' END AS q_tier,
       CAST(round(coalesce(quality_q, 0) * 100) AS BIGINT) AS q_percent,
       CASE WHEN rank_change > 30 THEN '反流量党 · 被低估的优质内容' WHEN rank_change < -30 THEN '流量党 · 评分被高估' ELSE '评分相对稳定' END AS verdict,
       CASE WHEN rank_change > 0 THEN '↑ ' || rank_change WHEN rank_change < 0 THEN '↓ ' || (-rank_change) ELSE '— 0' END AS rank_move,
       (coalesce(s_score, 0) + 1) / 2 AS profile_s, coalesce(c_score, 0) AS profile_c, coalesce(d_score, 0) AS profile_d
FROM serving_videos v LEFT JOIN serving_scores s USING (bvid)
