SELECT 'quality_q' AS measure, count(quality_q) AS n, avg(quality_q) AS mean, stddev_samp(quality_q) AS stddev,
       min(quality_q) AS min, max(quality_q) AS max, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50,
       CAST(NULL AS DOUBLE) AS p75
FROM scored
UNION ALL
SELECT 'sentiment_score', count(sentiment_score), avg(sentiment_score), stddev_samp(sentiment_score),
       min(sentiment_score), max(sentiment_score), quantile_cont(sentiment_score, 0.25),
       quantile_cont(sentiment_score, 0.5), quantile_cont(sentiment_score, 0.75)
FROM analyzed
UNION ALL
SELECT 'confidence', count(confidence), avg(confidence), stddev_samp(confidence), min(confidence),
       max(confidence), quantile_cont(confidence, 0.25), quantile_cont(confidence, 0.5),
       quantile_cont(confidence, 0.75)
FROM analyzed
