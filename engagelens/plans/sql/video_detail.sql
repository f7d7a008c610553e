SELECT v.*, s.s_score, s.c_score, s.d_score, s.quality_q, s.comment_count_used, s.score_static,
       s.score_dynamic, s.rank_static, s.rank_dynamic, s.rank_change
FROM serving_videos v LEFT JOIN serving_scores s USING (bvid)
WHERE v.bvid IN (SELECT regexp_extract(text, 'BV[A-Za-z0-9]{10}') FROM analyze_request)
