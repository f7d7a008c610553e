SELECT bvid, sentiment_label, count(*) AS n, avg(sentiment_score) AS avg_score
FROM serving_comments GROUP BY bvid, sentiment_label
