SELECT v.bvid, v.title, v.category, v.owner_name, v.view_count, v.like_count, v.coin_count, v.favorite_count,
       s.quality_q, s.score_static, s.score_dynamic, s.rank_static, s.rank_dynamic, s.rank_change,
       s.rank_dynamic AS current_rank,
       row_number() OVER (ORDER BY s.score_dynamic DESC, v.bvid) AS list_position,
       count(*) OVER () AS total
FROM serving_videos v JOIN serving_scores s USING (bvid)
ORDER BY s.score_dynamic DESC, v.bvid
LIMIT 20
