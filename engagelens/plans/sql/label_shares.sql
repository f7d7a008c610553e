SELECT scope, bvid, sentiment_label, n, round(n / sum(n) OVER (PARTITION BY scope, bvid), 3) AS share
FROM (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS bvid, sentiment_label, count(*) AS n
      FROM analyzed GROUP BY sentiment_label
      UNION ALL
      SELECT 'liked', NULL, sentiment_label, count(*) FROM analyzed WHERE like_count > 100 GROUP BY sentiment_label
      UNION ALL
      SELECT 'video', bvid, sentiment_label, count(*) FROM analyzed GROUP BY bvid, sentiment_label)
