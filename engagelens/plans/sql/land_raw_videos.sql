SELECT bvid, aid, category, title, "desc", pubdate, duration, owner, stat, tname, tid, _source, fetched_at
FROM landed_videos
