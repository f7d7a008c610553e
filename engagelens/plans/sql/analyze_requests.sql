SELECT w.bvid,
       CASE WHEN w.bvid IN (SELECT bvid FROM serving_videos) THEN 'cached'
            WHEN f.bvid IS NULL THEN 'failed' ELSE 'analyzed' END AS status,
       f.comment_count_used, f.quality_q, f.score_static, f.score_dynamic,
       CASE WHEN f.bvid IS NOT NULL THEN 1 + (SELECT count(*) FROM serving_scores s WHERE s.score_static > f.score_static) END AS est_rank_static,
       CASE WHEN f.bvid IS NOT NULL THEN 1 + (SELECT count(*) FROM serving_scores s WHERE s.score_dynamic > f.score_dynamic) END AS est_rank_dynamic
FROM (SELECT DISTINCT regexp_extract(text, 'BV[A-Za-z0-9]{10}') AS bvid FROM analyze_request
      WHERE regexp_extract(text, 'BV[A-Za-z0-9]{10}') <> '') w
LEFT JOIN frozen_scores f USING (bvid)
