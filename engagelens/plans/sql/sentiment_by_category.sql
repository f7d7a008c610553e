SELECT category, sentiment_label, n, mean_score, n / sum(n) OVER (PARTITION BY category) AS share
FROM (SELECT v.category, a.sentiment_label, count(*) AS n, avg(a.sentiment_score) AS mean_score
      FROM analyzed a JOIN clean_videos v USING (bvid) GROUP BY ALL)
