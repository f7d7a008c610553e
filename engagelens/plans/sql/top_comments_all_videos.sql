SELECT bvid, CAST(row_number() OVER (PARTITION BY bvid ORDER BY like_count DESC, rpid) AS INTEGER) AS position,
       rpid, like_count, message, sentiment_label
FROM serving_comments
QUALIFY position <= 5
