SELECT bvid, aid, coalesce(category, '') AS category, coalesce(substring(title, 1, 250), '') AS title,
       coalesce(substring("desc", 1, 5000), '') AS description, coalesce(tname, '') AS tname, tid, duration,
       CASE WHEN pubdate BETWEEN -62135596800 AND 253402300799
            THEN timezone('Asia/Shanghai', to_timestamp(pubdate)) END AS pubdate,
       CASE WHEN regexp_full_match(owner.mid, '[+-]?[0-9]+') THEN TRY_CAST(owner.mid AS BIGINT) END AS owner_uid,
       coalesce(owner."name", '') AS owner_name,
       stat."view" AS view_count, stat."like" AS like_count, stat.coin AS coin_count,
       stat.favorite AS favorite_count, stat."share" AS share_count, stat.reply AS reply_count,
       stat.danmaku AS danmaku_count
FROM landed_videos
WHERE bvid IS NOT NULL AND title IS NOT NULL AND coalesce(stat."view" > 0, false)
  AND bvid NOT IN (SELECT bvid FROM serving_videos)
