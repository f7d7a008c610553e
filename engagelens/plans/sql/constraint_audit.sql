SELECT 'videos' AS table_name, check_name, violations FROM (
    SELECT count(*) - count(DISTINCT bvid) AS duplicate_key,
           count(*) FILTER (WHERE aid IS NULL) AS null_aid,
           count(*) FILTER (WHERE category IS NULL) AS null_category,
           count(*) FILTER (WHERE title IS NULL) AS null_title,
           count(*) FILTER (WHERE length(bvid) > 20) AS width_bvid,
           count(*) FILTER (WHERE length(category) > 20) AS width_category,
           count(*) FILTER (WHERE length(title) > 255) AS width_title,
           count(*) FILTER (WHERE length(tname) > 50) AS width_tname,
           count(*) FILTER (WHERE length(owner_name) > 100) AS width_owner_name
    FROM clean_videos) UNPIVOT (violations FOR check_name IN (duplicate_key, null_aid, null_category, null_title,
        width_bvid, width_category, width_title, width_tname, width_owner_name))
UNION ALL
SELECT 'video_scores', check_name, violations FROM (
    SELECT count(*) - count(DISTINCT bvid) AS duplicate_key,
           count(*) FILTER (WHERE bvid NOT IN (SELECT bvid FROM clean_videos)) AS orphan
    FROM scored) UNPIVOT (violations FOR check_name IN (duplicate_key, orphan))
UNION ALL
SELECT 'comments', check_name, violations FROM (
    SELECT count(*) - count(DISTINCT rpid) AS duplicate_key,
           count(*) FILTER (WHERE message IS NULL) AS null_message,
           count(*) FILTER (WHERE bvid NOT IN (SELECT bvid FROM clean_videos)) AS orphan,
           count(*) FILTER (WHERE length(uname) > 100) AS width_uname,
           count(*) FILTER (WHERE length(sentiment_label) > 10) AS width_label
    FROM (SELECT c.*, a.sentiment_label FROM clean_comments c JOIN analyzed a USING (rpid)))
    UNPIVOT (violations FOR check_name IN (duplicate_key, null_message, orphan, width_uname, width_label))
