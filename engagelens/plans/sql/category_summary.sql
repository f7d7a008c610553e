SELECT v.category, count(*) AS video_count, avg(s.quality_q) AS avg_q, avg(s.score_dynamic) AS avg_score
FROM serving_videos v LEFT JOIN serving_scores s USING (bvid)
GROUP BY v.category
