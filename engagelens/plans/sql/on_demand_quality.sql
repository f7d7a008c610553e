SELECT v.bvid, coalesce(q.s_score, 0.0e0) AS s_score, coalesce(q.c_score, 1.0e0) AS c_score,
       coalesce(q.d_score, 0.0e0) AS d_score, coalesce(q.quality_q, 0.5e0) AS quality_q,
       coalesce(q.comment_count_used, 0) AS comment_count_used
FROM clean_videos v LEFT JOIN (
    SELECT bvid, s_score, c_score, d_score,
           least(greatest(0.5e0 / (1 + exp(-2 * s_score)) + 0.25e0 * c_score + 0.25e0 * d_score, 0), 1) AS quality_q,
           comment_count_used
    FROM (SELECT bvid,
                 CASE WHEN sum(ln(1 + coalesce(like_count, 0))) > 1e-9
                      THEN sum(ln(1 + coalesce(like_count, 0)) * sentiment_score) / sum(ln(1 + coalesce(like_count, 0)))
                      ELSE 0.0e0 END AS s_score,
                 least(greatest(1 - coalesce(stddev_pop(sentiment_score), 0), 0), 1) AS c_score,
                 avg(CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END) AS d_score,
                 count(rpid) AS comment_count_used
          FROM analyzed GROUP BY bvid)) q USING (bvid)
