, dated AS (SELECT a.*, CAST(c.ctime AS DATE) AS day FROM analyzed a JOIN clean_comments c USING (rpid) WHERE c.ctime IS NOT NULL),
spans AS (
    SELECT d.bvid, d.day, true AS alone, x.* EXCLUDE (bvid, day) FROM (SELECT DISTINCT bvid, day FROM dated) d JOIN dated x USING (bvid, day)
    UNION ALL
    SELECT d.bvid, d.day, false, x.* EXCLUDE (bvid, day) FROM (SELECT DISTINCT bvid, day FROM dated) d JOIN dated x ON x.bvid = d.bvid AND x.day <= d.day
),
parts AS (
    SELECT bvid, day, alone, count(*) AS n, sum(ln(1 + coalesce(like_count, 0)) * sentiment_score) AS ws,
           sum(ln(1 + coalesce(like_count, 0))) AS w, least(greatest(1 - coalesce(stddev_samp(sentiment_score), 0), 0), 1) AS c,
           avg(CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END) AS d
    FROM spans GROUP BY ALL
),
valued AS (SELECT *, least(greatest(0.5e0 / (1 + exp(-2 * CASE WHEN w > 1e-9 THEN ws / w ELSE 0 END)) + 0.25e0 * c + 0.25e0 * d, 0), 1) AS q FROM parts)
SELECT a.bvid, a.day, a.n AS new_comments, a.q AS quality_q_day, b.n AS comment_count_so_far, b.q AS quality_q_so_far
FROM valued a JOIN valued b USING (bvid, day) WHERE a.alone AND NOT b.alone
