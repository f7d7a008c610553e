SELECT 'video' AS dataset, 'read' AS stage, 1 AS stage_order, count(*) AS row_count FROM video_raw
UNION ALL SELECT 'video', 'valid', 2, count(*) FROM valid_videos
UNION ALL SELECT 'video', 'deduplicated', 3, count(*) FROM clean_videos
UNION ALL SELECT 'comment', 'exploded', 1, count(*) FROM prepared
UNION ALL SELECT 'comment', 'valid', 2, count(*) FROM prepared WHERE rpid IS NOT NULL AND length(message) BETWEEN 3 AND 500
UNION ALL SELECT 'comment', 'distinct_rpid', 3, count(*) FROM by_rpid
UNION ALL SELECT 'comment', 'deduplicated', 4, count(*) FROM clean_comments
