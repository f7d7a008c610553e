SELECT bvid, CAST(floor((sentiment_score + 1) * 5) AS BIGINT) AS bucket, count(*) AS n
FROM serving_comments WHERE sentiment_score IS NOT NULL GROUP BY ALL
