SELECT v.bvid, v.tid,
       CASE WHEN e.tid IS NOT NULL THEN e.category
            WHEN r.category IS NOT NULL THEN r.category
            WHEN v.tname IS NOT NULL AND v.tname <> '' THEN v.tname ELSE '未分类' END AS category,
       CASE WHEN e.tid IS NOT NULL THEN e.sub_category
            WHEN r.category IS NOT NULL THEN '未知子分区(tid=' || CAST(v.tid AS VARCHAR) || ')'
            WHEN v.tname IS NOT NULL AND v.tname <> '' THEN v.tname ELSE '' END AS sub_category
FROM clean_videos v
LEFT JOIN tid_category e ON e.tid = v.tid
LEFT JOIN (SELECT DISTINCT v2.tid, first(t.category ORDER BY t.lo, t.hi, t.category) OVER (PARTITION BY v2.tid) AS category
           FROM (SELECT DISTINCT tid FROM clean_videos) v2 JOIN tid_range t ON v2.tid >= t.lo AND v2.tid < t.hi) r
       ON r.tid = v.tid
