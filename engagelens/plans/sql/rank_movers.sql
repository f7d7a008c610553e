SELECT v.bvid, v.title, v.category, v.owner_name, v.view_count, s.quality_q, s.rank_static, s.rank_dynamic,
       s.rank_change, s.score_static, s.score_dynamic
FROM serving_videos v JOIN serving_scores s USING (bvid)
ORDER BY s.rank_change DESC, v.bvid
LIMIT 20
