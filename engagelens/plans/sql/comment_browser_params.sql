, calls AS (
    SELECT * FROM (VALUES (1, 'latest', NULL, 5, 10), (2, 'sentiment_pos', 'negative', 0, 10),
                          (3, 'sentiment_neg', 'positive', 4, 20), (4, 'hot', 'neutral', 2, 10),
                          (5, 'hot', NULL, 3, 1000)) t(call, sort, label, skipped, size)
),
placed AS (
    SELECT call, skipped, size,
           row_number() OVER (PARTITION BY call ORDER BY
               CASE WHEN sort = 'hot' THEN like_count END DESC NULLS LAST,
               CASE WHEN sort = 'latest' THEN ctime END DESC NULLS LAST,
               CASE WHEN sort = 'sentiment_pos' THEN sentiment_score END DESC NULLS LAST,
               CASE WHEN sort = 'sentiment_neg' THEN sentiment_score END ASC NULLS FIRST, rpid) AS position,
           rpid, uname, user_level, ctime, like_count, message, sentiment_label, sentiment_score, confidence,
           count(*) OVER (PARTITION BY call) AS total
    FROM calls JOIN serving_comments ON label IS NULL OR label = sentiment_label
    WHERE bvid = (SELECT bvid FROM serving_comments GROUP BY bvid ORDER BY count(*) DESC, bvid LIMIT 1)
)
SELECT * EXCLUDE (skipped, size) FROM placed WHERE position > skipped AND position <= skipped + size
