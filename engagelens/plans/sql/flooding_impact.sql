, flooding AS (
    SELECT uid, message FROM clean_comments WHERE uid IS NOT NULL AND message IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT bvid) >= 10
),
kept AS (SELECT a.* FROM analyzed a ANTI JOIN flooding USING (uid, message)),
parts AS (
    SELECT bvid, sum(ln(1 + coalesce(like_count, 0)) * sentiment_score) AS ws, sum(ln(1 + coalesce(like_count, 0))) AS w,
           least(greatest(1 - coalesce(stddev_samp(sentiment_score), 0), 0), 1) AS c,
           avg(CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END) AS d
    FROM kept GROUP BY bvid
),
after AS (
    SELECT n.*, q, coalesce(q, 0.5e0) AS qq
    FROM norms n LEFT JOIN (SELECT bvid, least(greatest(0.5e0 / (1 + exp(-2 * CASE WHEN w > 1e-9 THEN ws / w ELSE 0 END))
                                                        + 0.25e0 * c + 0.25e0 * d, 0), 1) AS q FROM parts) USING (bvid)
),
ranked AS (
    SELECT bvid, q, CAST(dense_rank() OVER (ORDER BY round(
        (0.30e0 * (1 - 0.30e0 * qq) * n_view + 0.25e0 * (1 + 0.10e0 * qq) * n_like
         + 0.20e0 * (1 + 0.20e0 * qq) * n_coin + 0.15e0 * (1 + 0.15e0 * qq) * n_favorite
         + 0.10e0 * (1 + 0.15e0 * qq) * n_share + 0.20e0 * qq * qq) / (1 + 0.2125e0 * qq), 9) DESC) AS BIGINT) AS place
    FROM after
)
SELECT s.bvid, (SELECT count(*) FROM analyzed a SEMI JOIN flooding USING (uid, message) WHERE a.bvid = s.bvid) AS comments_dropped,
       s.quality_q AS quality_q_before, r.q AS quality_q_after, s.rank_dynamic AS rank_dynamic_before, r.place AS rank_dynamic_after
FROM scored s JOIN ranked r USING (bvid)
