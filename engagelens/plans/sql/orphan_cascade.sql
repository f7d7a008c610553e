SELECT 'comment' AS kind, CAST(rpid AS VARCHAR) AS id, bvid FROM clean_comments
WHERE bvid NOT IN (SELECT bvid FROM clean_videos)
