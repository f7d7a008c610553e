, rest AS (
    SELECT bvid, count(*) OVER others AS n, sum(w * s) OVER others AS ws, sum(w) OVER others AS w,
           stddev_samp(s) OVER others AS dev, avg(d) OVER others AS d
    FROM (SELECT bvid, ln(1 + coalesce(like_count, 0)) AS w, sentiment_score AS s,
                 CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END AS d FROM analyzed)
    WINDOW others AS (PARTITION BY bvid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
),
errors AS (
    SELECT bvid, sqrt((count(*) - 1) * var_pop(q)) AS e FROM (
        SELECT bvid, least(greatest(0.5e0 / (1 + exp(-2 * CASE WHEN w > 1e-9 THEN ws / w ELSE 0 END))
                                    + 0.25e0 * least(greatest(1 - coalesce(dev, 0), 0), 1) + 0.25e0 * d, 0), 1) AS q
        FROM rest WHERE n > 0)
    GROUP BY bvid
),
ends AS (
    SELECT s.bvid, s.comment_count_used, s.quality_q, CASE WHEN e < 1e-9 THEN 0 ELSE e END AS q_error,
           CASE WHEN e IS NOT NULL THEN least(greatest(s.quality_q - 1.96e0 * q_error, 0), 1) END AS q_low,
           CASE WHEN e IS NOT NULL THEN least(greatest(s.quality_q + 1.96e0 * q_error, 0), 1) END AS q_high,
           s.rank_dynamic, n.* EXCLUDE (bvid)
    FROM scored s JOIN norms n USING (bvid) LEFT JOIN errors USING (bvid)
),
moved AS (
    SELECT bvid, side, round((0.30e0 * (1 - 0.30e0 * q) * n_view + 0.25e0 * (1 + 0.10e0 * q) * n_like
         + 0.20e0 * (1 + 0.20e0 * q) * n_coin + 0.15e0 * (1 + 0.15e0 * q) * n_favorite
         + 0.10e0 * (1 + 0.15e0 * q) * n_share + 0.20e0 * q * q) / (1 + 0.2125e0 * q), 9) AS score
    FROM (SELECT *, 'low' AS side, q_low AS q FROM ends UNION ALL SELECT *, 'high', q_high FROM ends) WHERE q IS NOT NULL
),
places AS (
    SELECT m.bvid, m.side, 1 + count(DISTINCT round(o.score_dynamic, 9)) AS place
    FROM moved m LEFT JOIN scored o ON o.bvid <> m.bvid AND round(o.score_dynamic, 9) > m.score GROUP BY ALL
)
SELECT bvid, comment_count_used, quality_q, q_error, q_low, q_high, rank_dynamic,
       CASE WHEN q_error = 0 THEN rank_dynamic ELSE l.place END AS rank_at_low,
       CASE WHEN q_error = 0 THEN rank_dynamic ELSE h.place END AS rank_at_high
FROM ends LEFT JOIN (FROM places WHERE side = 'low') l USING (bvid) LEFT JOIN (FROM places WHERE side = 'high') h USING (bvid)
