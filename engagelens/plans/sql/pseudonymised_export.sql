SELECT 'R_' || substr(sha256(CAST(rpid AS VARCHAR)), 1, 8) AS rpid_p, bvid,
       CASE WHEN uid IS NOT NULL THEN 'U_' || substr(sha256(CAST(uid AS VARCHAR)), 1, 8) END AS uid_p,
       user_level, ctime, like_count, reply_count, message, sentiment_label, sentiment_score, confidence
FROM serving_comments
