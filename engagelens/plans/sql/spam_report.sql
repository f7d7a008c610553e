SELECT uid, sum(copies - 1) AS removed, count(DISTINCT CASE WHEN copies > 1 THEN bvid END) AS videos,
       count(*) AS kept
FROM (SELECT bvid, uid, message, count(*) AS copies FROM by_rpid GROUP BY bvid, uid, message)
GROUP BY uid HAVING sum(copies - 1) > 0
