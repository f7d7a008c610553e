SELECT rpid, bvid, message FROM clean_comments
WHERE rpid NOT IN (SELECT rpid FROM comment_probs WHERE model_id = 'v2' AND probs IS NOT NULL AND rpid IS NOT NULL)
