, measures AS (
    SELECT 'A' AS part, unnest([{'m': 's', 'x': 1 / (1 + exp(-2 * s_score))}, {'m': 'c', 'x': c_score}, {'m': 'd', 'x': d_score}], recursive := true)
    FROM scored WHERE s_score IS NOT NULL
    UNION ALL
    SELECT 'B', unnest([{'m': 'view', 'x': n_view}, {'m': 'like', 'x': n_like}, {'m': 'coin', 'x': n_coin},
                        {'m': 'favorite', 'x': n_favorite}, {'m': 'share', 'x': n_share}], recursive := true) FROM norms
),
shares AS (SELECT part, m, x / sum(x) OVER (PARTITION BY part, m) AS p, count(*) OVER (PARTITION BY part, m) AS n FROM measures),
spread AS (SELECT part, m, 1 + sum(CASE WHEN p > 0 THEN p * ln(p) ELSE 0 END) / ln(any_value(n)) AS v FROM shares GROUP BY part, m),
weights AS (SELECT m, v / sum(v) OVER (PARTITION BY part) AS w FROM spread),
wide AS (SELECT max(w) FILTER (m = 's') AS ws, max(w) FILTER (m = 'c') AS wc, max(w) FILTER (m = 'd') AS wd, max(w) FILTER (m = 'view') AS wv,
                max(w) FILTER (m = 'like') AS wl, max(w) FILTER (m = 'coin') AS wo, max(w) FILTER (m = 'favorite') AS wf, max(w) FILTER (m = 'share') AS wh
         FROM weights),
judged AS (
    SELECT n.*, wide.*, q, coalesce(q, 0.5e0) AS qq
    FROM norms n CROSS JOIN wide LEFT JOIN (
        SELECT bvid, least(greatest(ws / (1 + exp(-2 * s_score)) + wc * c_score + wd * d_score, 0), 1) AS q FROM quality CROSS JOIN wide) USING (bvid)
),
valued AS (
    SELECT bvid, q AS quality_q, wv * n_view + wl * n_like + wo * n_coin + wf * n_favorite + wh * n_share AS score_static,
           (wv * (1 - 0.30e0 * qq) * n_view + wl * (1 + 0.10e0 * qq) * n_like + wo * (1 + 0.20e0 * qq) * n_coin
            + wf * (1 + 0.15e0 * qq) * n_favorite + wh * (1 + 0.15e0 * qq) * n_share + 0.20e0 * qq * qq)
           / (wv * (1 - 0.30e0 * qq) + wl * (1 + 0.10e0 * qq) + wo * (1 + 0.20e0 * qq) + wf * (1 + 0.15e0 * qq)
              + wh * (1 + 0.15e0 * qq) + 0.20e0 * qq) AS score_dynamic
    FROM judged
)
SELECT v.*, CAST(dense_rank() OVER (ORDER BY round(v.score_static, 9) DESC) AS BIGINT) AS rank_static,
       CAST(dense_rank() OVER (ORDER BY round(v.score_dynamic, 9) DESC) AS BIGINT) AS rank_dynamic, s.rank_dynamic AS rank_dynamic_default
FROM valued v JOIN scored s USING (bvid)
