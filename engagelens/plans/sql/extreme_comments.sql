SELECT * FROM (
    SELECT 'positive' AS side, CAST(row_number() OVER (ORDER BY sentiment_score DESC, rpid) AS INTEGER) AS position,
           rpid, bvid, sentiment_score, message
    FROM analyzed QUALIFY position <= 5)
UNION ALL
SELECT * FROM (
    SELECT 'negative', CAST(row_number() OVER (ORDER BY sentiment_score, rpid) AS INTEGER) AS position,
           rpid, bvid, sentiment_score, message
    FROM analyzed QUALIFY position <= 5)
