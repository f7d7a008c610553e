, weights AS (
    SELECT a / 8e0 AS alpha, b / 8e0 AS beta, (8 - a - b) / 8e0 AS gamma
    FROM range(9) x(a), range(9) y(b) WHERE a + b <= 8
),
weighted AS (
    SELECT alpha, beta, gamma, bvid, q, coalesce(q, 0.5e0) AS qq, n_view, n_like, n_coin, n_favorite, n_share
    FROM (SELECT w.*, n.*, CASE WHEN k.s_score IS NOT NULL THEN least(greatest(
                     alpha / (1 + exp(-2 * k.s_score)) + beta * k.c_score + gamma * k.d_score, 0), 1) END AS q
          FROM norms n LEFT JOIN quality k USING (bvid) CROSS JOIN weights w)
),
placed AS (
    SELECT alpha, beta, gamma, bvid, q, dense_rank() OVER (PARTITION BY alpha, beta ORDER BY round(
        (0.30e0 * (1 - 0.30e0 * qq) * n_view + 0.25e0 * (1 + 0.10e0 * qq) * n_like
         + 0.20e0 * (1 + 0.20e0 * qq) * n_coin + 0.15e0 * (1 + 0.15e0 * qq) * n_favorite
         + 0.10e0 * (1 + 0.15e0 * qq) * n_share + 0.20e0 * qq * qq)
        / (0.30e0 * (1 - 0.30e0 * qq) + 0.25e0 * (1 + 0.10e0 * qq) + 0.20e0 * (1 + 0.20e0 * qq)
           + 0.15e0 * (1 + 0.15e0 * qq) + 0.10e0 * (1 + 0.15e0 * qq) + 0.20e0 * qq), 9) DESC) AS place
    FROM weighted
)
SELECT p.alpha, p.beta, p.gamma, avg(p.q) AS mean_q, avg(abs(p.place - d.place)) AS mean_shift,
       CASE WHEN min(p.place) < max(p.place) AND min(d.place) < max(d.place) THEN corr(p.place, d.place) END AS rank_corr,
       count(*) FILTER (p.place <= 100 AND d.place <= 100) AS kept_top100
FROM placed p JOIN (SELECT bvid, place FROM placed WHERE alpha = 0.5 AND beta = 0.25) d USING (bvid)
GROUP BY ALL
