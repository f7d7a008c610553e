SELECT model_id, count(*) AS n,
       avg(CASE WHEN label = 'negative' THEN 1.0e0 ELSE 0.0e0 END) AS negative_share,
       avg(CASE WHEN label = 'positive' THEN 1.0e0 ELSE 0.0e0 END) AS positive_share,
       avg(CASE WHEN label = 'neutral' THEN 1.0e0 ELSE 0.0e0 END) AS neutral_share,
       avg(2 * p - 1) AS mean_score, stddev_samp(2 * p - 1) AS score_stddev
FROM (SELECT model_id, p,
             CASE WHEN greatest(p, 1 - p) < (CASE WHEN model_id = 'v1' THEN 0.6e0 ELSE 0.65e0 END) THEN 'neutral'
                  WHEN p > 0.5 THEN 'positive' ELSE 'negative' END AS label
      FROM clean_comments c
      JOIN (SELECT rpid, model_id, arg_max(probs, scored_at)[2] AS p FROM comment_probs
            WHERE probs IS NOT NULL GROUP BY rpid, model_id) q USING (rpid))
GROUP BY model_id
