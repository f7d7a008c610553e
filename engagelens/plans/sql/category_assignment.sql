SELECT v.bvid, v.aid,
       CASE WHEN e.tid IS NOT NULL THEN e.category
            WHEN r.category IS NOT NULL THEN r.category
            WHEN v.tname <> '' THEN v.tname ELSE '未分类' END AS category,
       v.title, v.description, v.tname, v.tid, v.duration, v.pubdate, v.owner_uid,
       substring(v.owner_name, 1, 100) AS owner_name, v.view_count, v.like_count, v.coin_count, v.favorite_count,
       v.share_count, v.reply_count, v.danmaku_count
FROM serving_videos v
LEFT JOIN tid_category e ON e.tid = v.tid
LEFT JOIN (SELECT DISTINCT v2.tid, first(t.category ORDER BY t.lo, t.hi, t.category) OVER (PARTITION BY v2.tid) AS category
           FROM (SELECT DISTINCT tid FROM clean_videos) v2 JOIN tid_range t ON v2.tid >= t.lo AND v2.tid < t.hi) r
       ON r.tid = v.tid
