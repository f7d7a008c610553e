SELECT bvid, s_score, c_score, d_score, quality_q, comment_count_used, score_static, score_dynamic,
       rank_static, rank_dynamic, rank_change, (SELECT max(crawled_at) FROM video_raw) AS updated_at
FROM serving_scores
