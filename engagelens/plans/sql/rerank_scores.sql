SELECT bvid, rank_static, rank_dynamic, rank_static - rank_dynamic AS rank_change,
       (rank_static IS DISTINCT FROM old_static) OR (rank_dynamic IS DISTINCT FROM old_dynamic)
       OR (rank_static - rank_dynamic IS DISTINCT FROM old_change) AS changed
FROM (
    SELECT bvid, old_static, old_dynamic, old_change,
           CAST(dense_rank() OVER (ORDER BY round(score_static, 9) DESC) AS BIGINT) AS rank_static,
           CAST(dense_rank() OVER (ORDER BY round(score_dynamic, 9) DESC) AS BIGINT) AS rank_dynamic
    FROM (
        SELECT bvid, score_static, score_dynamic, rank_static AS old_static, rank_dynamic AS old_dynamic,
               rank_change AS old_change
        FROM serving_scores
        UNION ALL
        SELECT f.bvid, f.score_static, f.score_dynamic, e.est_static, e.est_dynamic,
               e.est_static - e.est_dynamic
        FROM frozen_scores f
        JOIN (SELECT f2.bvid,
                     1 + (SELECT count(*) FROM serving_scores s WHERE s.score_static > f2.score_static) AS est_static,
                     1 + (SELECT count(*) FROM serving_scores s WHERE s.score_dynamic > f2.score_dynamic) AS est_dynamic
              FROM frozen_scores f2) e USING (bvid)
        WHERE f.bvid IN (SELECT regexp_extract(text, 'BV[A-Za-z0-9]{10}') FROM analyze_request)
    )
)
