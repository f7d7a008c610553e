SELECT rpid, uname, user_level, ctime, like_count, message, sentiment_label, sentiment_score, confidence,
       count(*) OVER () AS total
FROM serving_comments
WHERE bvid = (SELECT bvid FROM serving_comments GROUP BY bvid ORDER BY count(*) DESC, bvid LIMIT 1)
ORDER BY like_count DESC, rpid
LIMIT 20
